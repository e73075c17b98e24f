"""Tests that each document's successor by id matches a sorted list, for any id distribution."""

import random

import pytest

from tabwright.llm.frames import MAX_DOC_ID, Corpus
from tabwright.llm.succession import CircularDocumentOrder
from tabwright.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS

_RANDOM = random.Random(3)
TABLES = {
    "empty": [],
    "single": [(7, "alone")],
    "dense": [(i, f"text {i}") for i in range(-100, 200)],
    "hashed": [
        (_RANDOM.randint(-MAX_DOC_ID, MAX_DOC_ID), f"text {i}") for i in range(300)
    ],
    "a third without id": [(None if i % 3 == 0 else i, f"text {i}") for i in range(300)]
    + EDGE_CASE_ROWS * 2,
}


def reference_successors(corpus):
    rows = sorted(
        corpus.texts.collect(),
        key=lambda row: (row.doc_id is None, row.doc_id or 0, row.text_key),
    )
    return {
        (row.doc_id, row.text): next_row.text
        for row, next_row in zip(rows, rows[1:] + rows[:1])
    }


@pytest.mark.parametrize("name", TABLES)
def test_successors_match_sorted_order(documents, name):
    corpus = Corpus.of(documents(TABLES[name]))
    order = CircularDocumentOrder.of(corpus, block_rows=16)
    actual = order.with_next(corpus.texts, "text").collect()
    expected = reference_successors(corpus)
    assert (
        len(actual) == len(expected)
        and {(row.doc_id, row.text): row.next for row in actual} == expected
    )
    assert 16 * order.heads.table.count() >= len(expected)


def test_successors_match_sorted_order_without_broadcast(documents, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    corpus = Corpus.of(documents(TABLES["dense"]))
    order = CircularDocumentOrder.of(corpus, block_rows=32)
    actual = order.with_next(corpus.texts, "text").collect()
    assert not order.heads.is_small and {
        (row.doc_id, row.text): row.next for row in actual
    } == reference_successors(corpus)
