"""Test suffix arrays against naive sorting, and repeated passage removal against a brute-force index of all windows."""

import math
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.repeats import Sharding, remove_repeats
from tabwright.llm.suffix_array import SuffixArray, common_prefix_lengths
from tests.llm.corpus import EDGE_CASE_ROWS, edited, to_sorted_tuples, random_words

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes)


@settings(deadline=None, max_examples=60)
@given(SMALL_ALPHABET_BYTES, SMALL_ALPHABET_BYTES, st.sampled_from([8, 11, 50]))
def test_suffix_array_order_lcp_and_search_match_reference(repeated, query, width):
    text = repeated + query[:9] + repeated
    data = np.frombuffer(text, np.uint8)
    windows = [text[i : i + width].ljust(width, b"\0") for i in range(len(text))]
    index = SuffixArray.of(data, width)
    ordered_windows = [windows[i] for i in index.order]
    assert ordered_windows == sorted(windows)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *ordered_windows], ordered_windows)
    ]
    assert (
        common_prefix_lengths(data, index.order, np.arange(len(data)), width).tolist()
        == expected_lcp
    )
    group_by_window = dict(zip(windows, index.group))
    expected_groups = [
        group_by_window.get(query[i : i + width].ljust(width, b"\0"), -1)
        for i in range(len(query))
    ]
    assert (
        index.find(np.frombuffer(query, np.uint8), np.arange(len(query))).tolist()
        == expected_groups
    )


def brute_force(rows, width=50):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, data in sorted(texts):
        for i in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[i : i + width], doc_id)
    for row, (doc_id, data) in zip(rows, texts):
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if first_doc_by_window[data[i : i + width]] < doc_id:
                removed_mask[i : i + width] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield row[0], spans.tolist(), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


@pytest.mark.parametrize(
    "sharding",
    [Sharding(), Sharding(shard_bytes=6000, max_guests=3, salt_passages=8, fan_in=8)],
)
def test_remove_repeats_matches_brute_force(documents, sharding, monkeypatch):
    monkeypatch.setattr("tabwright.llm.tally.FAN_IN", 8)
    rng, texts = random.Random(4), []
    passage = random_words(rng, 30)
    for _ in range(25):
        base = random_words(rng, rng.randrange(5, 90), vocabulary=rng.choice([2, 400]))
        texts += [
            base,
            edited(rng, base, 2),
            base[: len(base) // 2] + passage + random_words(rng, 5),
        ]
    texts += [long_text := random_words(rng, 15_000), edited(rng, long_text, 50)]
    texts += [["a" * 900], ["a" * 49], ["a" * 50], ["é" * 40], ["è" + "é" * 40]]
    rng.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + EDGE_CASE_ROWS
    actual = remove_repeats(documents(rows), sharding=sharding).collect()
    assert {(row.start, row.text_key) for row in actual} == {("mine", "mine")}
    actual = [
        (row.doc_id, list(map(list, row.removed)), bytes(row.kept)) for row in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(rows))


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).collect() == []
