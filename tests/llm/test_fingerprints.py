"""Test that signature collision rates match the generalised Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pytest

from tabwright.llm.fingerprints import (
    compare_revisions,
    fingerprint_texts,
    weighted_signatures,
)
from tabwright.llm.frames import Corpus, text_key
from tabwright.llm.succession import CircularDocumentOrder
from tests.llm.corpus import EDGE_CASE_ROWS, edited, to_sorted_tuples, random_words

TERMS_SCHEMA = "document long, term string, weight double"


def test_collision_rate_matches_generalised_jaccard_similarity(table):
    pairs = [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([9, 1, 2, 4], [3, 1, 8, 4]),
        ([0.2, 0.5, 1.5, 0], [0.6, 0.1, 1.0, 0.3]),
    ]
    rows = [
        (2 * (100 * case + trial) + side, f"{trial}-{term}", float(weight))
        for case, pair in enumerate(pairs)
        for trial in range(100)
        for side, weights in enumerate(pair)
        for term, weight in enumerate(weights)
    ]
    signatures = [
        signature
        for _, signature in sorted(
            weighted_signatures(table(rows, TERMS_SCHEMA), 32).collect()
        )
    ]
    for pair, pair_signatures in zip(
        pairs, np.reshape(signatures, (len(pairs), 100, 2, 32))
    ):
        similarity = np.minimum(*pair).sum() / np.maximum(*pair).sum()
        assert (pair_signatures[:, 0] == pair_signatures[:, 1]).mean() == pytest.approx(
            similarity, abs=0.03
        )


def test_text_fingerprints_are_weighted_by_word_counts(table, documents):
    rng = random.Random(7)
    rows = [
        (i, " ".join(random_words(rng, n)))
        for i, n in enumerate([1, 5, 80, 900, 50_000])
    ] + EDGE_CASE_ROWS
    distinct_rows = list(dict.fromkeys(rows))
    counts = [
        Counter((text or "").lower().encode().split()) for _, text in distinct_rows
    ]
    terms = [
        (i, word.decode(), float(n))
        for i, word_counts in enumerate(counts)
        for word, n in word_counts.items()
    ]
    hashed_df = table(terms, TERMS_SCHEMA).selectExpr(
        "document", "xxhash64(term) AS term", "weight"
    )
    signatures = dict(weighted_signatures(hashed_df, 16).collect())
    expected = [
        (doc_id, signatures.get(i, [0] * 16))
        for i, (doc_id, _) in enumerate(distinct_rows)
    ]
    assert to_sorted_tuples(
        fingerprint_texts(documents(rows), n_samples=16).collect()
    ) == to_sorted_tuples(expected)


def test_revision_similarity_approximates_generalised_jaccard(documents):
    def compute_jaccard(left, right):
        return (Counter(left) & Counter(right)).total() / (
            Counter(left) | Counter(right)
        ).total()

    rng = random.Random(8)
    texts = [random_words(rng, 100, vocabulary=150) for _ in range(60)]
    revisions = [edited(rng, words, n_edits) for n_edits, words in enumerate(texts)]
    rows = [
        (i, " ".join(words), " ".join(revision))
        for i, (words, revision) in enumerate(zip(texts, revisions))
    ]
    docs = documents(
        [*rows, (None, None, "")], "doc_id long, text string, edited string"
    )
    result_df = compare_revisions(
        docs.withColumn("text_key", text_key()),
        CircularDocumentOrder.of(Corpus.of(docs), block_rows=8),
    )
    null_row, *actual = result_df.orderBy("doc_id").collect()
    assert (
        null_row.near_edited,
        null_row.near_next,
        null_row.start,
        actual[0].near_edited,
    ) == (1, 0, "mine", 1)
    for column, other_texts in (
        ("near_edited", revisions),
        ("near_next", [*texts[1:], []]),
    ):
        assert (
            np.mean(
                [
                    abs(row[column] - compute_jaccard(*pair))
                    for row, *pair in zip(actual, texts, other_texts)
                ]
            )
            < 0.06
        )


def test_empty_input_returns_no_rows(documents):
    assert fingerprint_texts(documents([]), n_samples=16).collect() == []
