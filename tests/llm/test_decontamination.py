"""Test benchmark leak detection against a full edit-distance matrix."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm.decontamination import best_alignment, find_leaks
from tabwright.runtime import shared_folder
from tests.llm.corpus import EDGE_CASE_ROWS, edited, to_sorted_tuples, random_words

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.lists(st.integers(0, 2), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_alignment(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(("error_rate", "block_bytes"), [(0.2, 1 << 20), (0.4, 700)])
def test_leaks_match_brute_force(table, documents, error_rate, block_bytes):
    rng = random.Random(8)
    items = [
        random_words(rng, n, vocabulary=rng.choice([4, 400]))
        for n in (7, 8, 10, 14, 15, 25, 70)
    ]
    texts = [
        random_words(rng, rng.randrange(9), 4)
        + edited(rng, item, rng.randrange(len(item) // 2))
        + random_words(rng, rng.randrange(9))
        for item in items * 12
    ]
    texts += [
        random_words(rng, 40),
        random_words(rng, 3000) + items[3],
        items[0] + items[1] + items[2],
    ]
    rows = [
        (i, rng.choice([" ", ",\n", " – "]).join(words).upper())
        for i, words in enumerate(texts)
    ] + EDGE_CASE_ROWS
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)]
    benchmark += [benchmark[0], (90, None), (91, ""), (None, "two words")]
    actual = find_leaks(
        documents(rows),
        table(benchmark, ITEMS_SCHEMA),
        error_rate,
        block_bytes=block_bytes,
    ).collect()

    def find_expected_leaks(text):
        words = re.findall(r"\w+", (text or "").lower())
        indexed_items = [(None, ["two", "words"]), *enumerate(items)]
        alignments = [
            (i, *reference_edit_distance(item, words), len(item))
            for i, item in indexed_items
        ]
        return [
            leak
            for leak in alignments
            if leak[1] <= (error_rate * leak[3] if leak[3] >= 8 else 0)
        ]

    expected = [(doc_id, find_expected_leaks(text)) for doc_id, text in rows]
    assert 30 < sum(bool(doc_leaks) for _, doc_leaks in expected) < len(texts)
    assert to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.leaks))) for row in actual
    ) == to_sorted_tuples(expected)


def test_empty_inputs_produce_no_leaks(table, documents):
    assert [
        row.leaks
        for row in find_leaks(
            documents(EDGE_CASE_ROWS), table([], ITEMS_SCHEMA)
        ).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert (
        find_leaks(
            documents([]), table([(1, "a b c d e f g h")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_multi_block_run_persists_only_leaks_and_preserves_conflicting_columns(
    spark, table
):
    items = table(
        [(i, f"item {i} is asked in these words") for i in range(3)], ITEMS_SCHEMA
    )
    rows = [
        (
            1,
            "So item 2 is asked in these words. Item 0 is asked in these words.",
            "d",
            "p",
        ),
        (2, None, "e", "q"),
    ]
    docs = table(rows + rows, "doc_id long, text string, digest string, place string")
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(shared_dir.glob("leaks-*"))
    multi_block_rows = find_leaks(docs, items, block_bytes=100).collect()
    assert to_sorted_tuples(multi_block_rows) == to_sorted_tuples(
        find_leaks(docs, items).collect()
    )
    assert (
        sorted((*row[:4], len(row.leaks)) for row in multi_block_rows)
        == [(*rows[0], 2)] * 2 + [(*rows[1], 0)] * 2
    )
    (leaks_path,) = set(shared_dir.glob("leaks-*")) - existing_paths
    assert pq.read_table(leaks_path).shape == (1, 2) and not list(
        shared_dir.glob("hits-*")
    )
