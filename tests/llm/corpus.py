"""Small corpora. All texts here are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string"
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "Two  WORDS"),
    (9005, "two words"),
    (9006, "naïve 🙂 文字 \0 İstanbul x y " * 4),
    (
        9007,
        "a row that is repeated in full and is long enough to hold a window of fifty bytes",
    ),
    (
        9007,
        "a row that is repeated in full and is long enough to hold a window of fifty bytes",
    ),
    (9007, "another text under the same id"),
    (
        None,
        "a row without an id; a row that is repeated in full and is long enough to hold a window",
    ),
    (None, None),
    (-5, "a negative id"),
]
# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "bytes copy end group ids leaks n_rows node position rank rejected repeats row score secrets shard spans start "
    "text_key tie"
).split()


def random_words(rng: random.Random, n_words: int, vocabulary: int = 400) -> list[str]:
    """Return `n_words` random words drawn from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(10**6)}"], [], [words[index], "extra"]]
        )
    return words


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples, sorted by `repr` so that rows containing nulls can be ordered."""
    return sorted(map(tuple, rows), key=repr)
