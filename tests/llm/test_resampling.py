"""Tests for importance resampling against a pure Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from tabwright.llm.queries import importance_draw
from tabwright.llm.resampling import HashedNgrams, ImportanceModel, importance_resample
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, to_sorted_tuples, random_words

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def brute_force(rows, targets, max_ngram, n_buckets, percent, min_words):
    def split_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = split_words(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, max_ngram + 1)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source = source_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    results, candidates = [], []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * n_source
            / ((source_counts[bucket] + 1) * n_target)
            for bucket in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        if len(split_words(text)) >= min_words:
            candidates.append(
                (-score, doc_id is None, doc_id, len(ratios), len(results))
            )
        results.append([doc_id, len(ratios), weight, score, None])
    for rank, candidate in enumerate(
        sorted(candidates)[: len(candidates) * percent // 100], 1
    ):
        results[candidate[-1]][-1] = rank
    return to_sorted_tuples(results)


@pytest.mark.parametrize(
    ("longest", "n_buckets", "percent", "min_words"),
    [(1, 10_000, 40, 20), (3, 97, 100, 0)],
)
def test_weights_and_ranks_match_reference(
    table, documents, longest, n_buckets, percent, min_words
):
    rng = random.Random(longest)
    rows = [
        (
            i,
            rng.choice([" ", "_-", "\n"])
            .join(random_words(rng, rng.randrange(60)))
            .title(),
        )
        for i in range(150)
    ]
    rows += [
        (500, " ".join(random_words(rng, 250_000))),
        *EDGE_CASE_ROWS,
        *[(501, " ".join(random_words(rng, 25, 40)))] * 80,
    ]
    targets = [" ".join(random_words(rng, 300, 40)), None, "", "two words"]
    docs_df = documents(rows)
    model = ImportanceModel.fit(
        docs_df, table(enumerate(targets), SCHEMA), HashedNgrams(longest, n_buckets)
    )
    result_df = importance_resample(model.weigh(docs_df), percent, min_words=min_words)
    expected = brute_force(rows, targets, longest, n_buckets, percent, min_words)
    assert to_sorted_tuples(result_df.select(*RESULT_COLUMNS).collect()) == expected
    assert result_df.select("row", "tie").distinct().collect() == [("mine", "mine")]
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows)


def test_ties_at_cutoff_are_broken_by_doc_id(spark):
    df = spark.range(40).selectExpr("id AS doc_id", "30L AS n_words", "0L AS weight")
    tied_df = importance_resample(df, 0).selectExpr(
        "doc_id", "n_words", "-score AS weight"
    )
    ranks = dict(importance_resample(tied_df, 25).select("doc_id", "rank").collect())
    assert ranks == {
        doc_id: doc_id + 1 if doc_id < 10 else None for doc_id in range(40)
    }


def test_sample_is_biased_towards_target_distribution(table):
    rng = random.Random(3)
    docs_df = table(
        [
            (i, " ".join(random_words(rng, 40, 4000 if i % 5 else 30)))
            for i in range(500)
        ],
        SCHEMA,
    )
    model = ImportanceModel.fit(
        docs_df, table([(0, " ".join(random_words(rng, 50_000, 30)))], SCHEMA)
    )
    sampled_rows = (
        importance_resample(model.weigh(docs_df), 10)
        .where("rank IS NOT NULL")
        .collect()
    )
    assert (
        len(sampled_rows) == 50
        and sum(row.doc_id % 5 == 0 for row in sampled_rows) > 40
    )


def test_empty_tables(table, documents):
    model = ImportanceModel.fit(documents([]), table([], SCHEMA))
    assert (
        not model.gains.any()
        and importance_resample(model.weigh(documents([])), 10).collect() == []
    )


def test_importance_draw_samples_ten_percent_of_corpus(spark, folders):
    docs_pdf, benchmark_pdf = (
        pd.read_parquet(f"{folders['tiny']}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = brute_force(
        list(zip(docs_pdf.doc_id, docs_pdf.text)), benchmark_pdf.text, 1, 10_000, 10, 20
    )
    result_df = importance_draw(spark, folders["tiny"])
    assert (
        result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
        and to_sorted_tuples(result_df.collect()) == expected
    )
