"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from tabwright.llm import jaccard, tally
from tabwright.llm.components import connected_components
from tabwright.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, edited, to_sorted_tuples, random_words


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        if words
        else frozenset()
    )


def is_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for n_words in (8, 30, 60, 60, 200):
        base = random_words(rng, n_words)
        texts += [edited(rng, base, rng.randrange(4)) for _ in range(14)]
    chain = random_words(rng, 400)
    texts += [chain[start : start + 80] for start in range(0, 300, 9)]
    passage = random_words(rng, 60)
    texts += [passage + random_words(rng, rng.randrange(25)) for _ in range(30)]
    # One pair exactly at the similarity threshold (3 of 4 shingles shared) and one just below it.
    texts += [list("abcdefg"), list("abcdefgh"), list("ijklmn"), list("ijklmno")]
    texts += [long_text := random_words(rng, 30_000), edited(rng, long_text, 300)]
    rng.shuffle(texts)
    return [(i, " ".join(words)) for i, words in enumerate(texts)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def join(rows, documents):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tally, "BUCKET_HASHES", 10_000)
        patch.setattr(tally, "FAN_IN", 4)
        patch.setattr(jaccard, "POSTINGS_PER_SALT", 8)
        yield JaccardJoin.of(documents(rows), shard_bytes=50_000)


def test_components_match_brute_force(rows, join):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if groups[i] is not groups[j] and is_similar(shingle_sets[i], shingle_sets[j]):
            groups[i] |= groups[j]
            for member in groups[i]:
                groups[member] = groups[i]
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    expected = [
        (row[0], len(shingle_set), min_id, len(group))
        for row, shingle_set, min_id, group in zip(rows, shingle_sets, min_ids, groups)
    ]
    actual = (
        join.components()
        .select("n_rows", "doc_id", "n_shingles", "component_id", "component_size")
        .collect()
    )
    assert to_sorted_tuples(
        row[1:] for row in actual for _ in range(row.n_rows)
    ) == to_sorted_tuples(expected)


def test_each_similar_pair_of_distinct_sets_is_emitted_once(rows, join):
    distinct_sets = {shingles(text) for _, text in rows}
    expected = [
        len(a & b) / len(a | b)
        for a, b in combinations(distinct_sets, 2)
        if is_similar(a, b)
    ]
    assert sorted(link.similarity for link in join.links().collect()) == pytest.approx(
        sorted(expected)
    )


def test_large_near_duplicate_cluster_needs_few_verifications(documents, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = JaccardJoin._verified
    base = random_words(rng, 300)
    docs = documents(
        [(i, " ".join(edited(rng, base, 2))) for i in range(300)] + EDGE_CASE_ROWS
    )

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [0, 9001, 9002, 9003, 9004, 9006, 9007, 9007, None, None, -5]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "repeats").collect()
    ) == to_sorted_tuples((i, "mine") for i in expected)
    assert sum(pair_counts) < 3 * 300


def test_shared_passage_below_threshold_produces_no_candidate_pairs(documents):
    rng = random.Random(3)
    passage = random_words(rng, 84)
    join = JaccardJoin.of(
        documents(
            [(i, " ".join(passage + random_words(rng, 20, 10**6))) for i in range(200)]
        )
    )
    assert (
        join.sets.count() == 200
        and jaccard._shared_postings(join._postings()).count() == 0
    )


def test_permuted_path_graph_forms_one_component(table):
    nodes = random.Random(3).sample(range(30), 30)
    roots_df = connected_components(
        table([*zip(nodes, nodes[1:]), (70, 71)], "a long, b long")
    )
    assert dict(roots_df.collect()) == {**dict.fromkeys(range(1, 30), 0), 71: 70}


def test_empty_input_has_no_components(documents):
    assert JaccardJoin.of(documents([])).components().count() == 0
