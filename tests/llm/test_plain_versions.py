"""Test the hash ring, language vectors and quality trees against naive reference implementations on synthetic data."""

import bisect
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tabwright.llm.language import LanguageModel
from tabwright.llm.quality import BoostingParams, QualityModel
from tabwright.llm.sharding import HashRing, assign_shards
from tests.llm.test_models import LABELLED_SCHEMA, make_synthetic_text


def test_shard_assignment_matches_row_by_row_ring_traversal(spark):
    actual = assign_shards(
        spark.range(200).withColumn("hash", xxhash64("id")), 5, ["id"], virtual_nodes=3
    ).collect()
    ring = HashRing.of(5, 3)
    loads = Counter()
    expected = {}
    for hops in range(len(ring.points)):
        for row in sorted(actual, key=lambda row: row.hash):
            shard = ring.owners[
                (bisect.bisect_left(ring.points, row.hash) + hops) % len(ring.points)
            ]
            if row.id not in expected and loads[shard] < 40:
                expected[row.id] = shard, loads[shard], hops
                loads[shard] += 1
    assert {
        row.id: (row.shard, row.slot, row.hops) for row in actual
    } == expected and max(row.hops for row in actual) > 1


def test_language_scores_match_tfidf_cosine_and_ties_break_alphabetically(documents):
    def count_ngrams(text: str) -> Counter:
        ngrams = (
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def compute_tfidf(text: str) -> Counter:
        idf = {
            ngram: 1
            + math.log(4 / (1 + sum(ngram in counts for counts in train_counts)))
            for ngram in count_ngrams(text)
        }
        weights = {
            ngram: (1 + math.log(n)) * idf[ngram]
            for ngram, n in count_ngrams(text).items()
        }
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    rng = random.Random(2)
    train_texts = dict.fromkeys(["b", "a"], make_synthetic_text(rng, "xyz", 12)) | {
        "c": make_synthetic_text(rng, "wxy", 12)
    }
    train_counts = list(map(count_ngrams, train_texts.values()))
    texts = [
        make_synthetic_text(rng, alphabet, 5) for alphabet in ("xyz", "wx", "wxyz")
    ]
    model = LanguageModel.fit(
        documents(
            [(0, text, lang) for lang, text in train_texts.items()], LABELLED_SCHEMA
        )
    )
    actual = model.identify(documents(enumerate(texts))).collect()
    assert {row.lang_pred for row in actual} == {"a", "c"} and {
        row.rank for row in actual
    } == {"mine"}
    for row in actual:
        centroids = {
            lang: compute_tfidf(train_texts[lang]) for lang in sorted(train_texts)
        }
        cosines = {
            lang: sum(
                centroid[ngram] * x for ngram, x in compute_tfidf(row.text).items()
            )
            for lang, centroid in centroids.items()
        }
        assert row.lang_pred == max(cosines, key=cosines.get)
        assert row.score == pytest.approx(cosines[row.lang_pred], abs=1e-4)


def test_quality_trees_match_exhaustive_split_search():
    def fit_leaf_values(row_mask: np.ndarray, depth: int) -> np.ndarray:
        def score_node(node_mask: np.ndarray) -> float:
            return residuals[node_mask].sum() ** 2 / (hessians[node_mask].sum() + 1)

        splits = [
            (row_mask & (column <= threshold), row_mask & (column > threshold))
            for column in values.T
            for threshold in range(5)
        ]
        valid_splits = [
            split
            for split in splits
            if min(hessians[child].sum() for child in split) >= 0.5
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if depth and sum(map(score_node, best_split)) > score_node(row_mask) + 1e-9:
            return sum(fit_leaf_values(child, depth - 1) for child in best_split)
        return row_mask * residuals[row_mask].sum() / (hessians[row_mask].sum() + 1)

    rng = np.random.default_rng(5)
    values = rng.integers(6, size=(400, 3)).astype(np.float32)
    labels = 1.0 * (values[:, 0] * values[:, 1] + rng.normal(0, 4, 400) > 6)
    margins = np.full(400, math.log((labels.sum() + 0.5) / (400.5 - labels.sum())))
    for _ in range(6):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        margins += 0.1 * fit_leaf_values(np.ones(400, bool), 3)
    model = QualityModel.boost(values, labels, BoostingParams(n_trees=6, depth=3))
    np.testing.assert_allclose(model.predict(values), 1 / (1 + np.exp(-margins)))
