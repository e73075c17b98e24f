"""Samples and splits have exact sizes, are unbiased, and do not depend on partitioning."""

import math

import pytest

from tabwright.operators.sampling import folds, holdout, sample_rows


def assert_proportion_close(observed: float, expected: float, n: int) -> None:
    assert abs(observed - expected) <= 5 * math.sqrt(expected * (1 - expected) / n)


@pytest.mark.parametrize("n", [0, 1, 10, 300_001])
def test_stratified_holdout_has_exact_size(spark, n):
    df = spark.range(n).selectExpr("id", "IF(id % 10 = 0, NULL, id % 3) AS label")
    counts = (
        df.groupBy("label", holdout(df, "id", 0.3, by="label").alias("tag"))
        .count()
        .toPandas()
    )
    holdout_counts = counts[counts.tag == "Test"]
    assert holdout_counts["count"].sum() == -(-3 * n // 10)
    for _, group in counts.groupby("label", dropna=False):
        expected_count = group["count"].sum() * holdout_counts["count"].sum() / n
        assert abs(group[group.tag == "Test"]["count"].sum() - expected_count) < 1


def test_fold_assignments_depend_on_seed_not_partitioning(spark):
    ids_df = spark.range(500).selectExpr("string(id) AS id")

    def collect_folds(df, seed):
        return sorted(df.select("id", folds(df, "id", 4, seed=seed)).collect())

    assert (
        collect_folds(ids_df, 1)
        == collect_folds(ids_df.repartition(5), 1)
        != collect_folds(ids_df, 2)
    )
    assert [sample_rows(ids_df, "id", size).count() for size in (0, 499, 501)] == [
        0,
        499,
        500,
    ]


def test_stratified_holdout_rejects_too_many_classes(spark):
    with pytest.raises(ValueError, match="classes"):
        holdout(spark.range(1000), "id", 0.3, by="id")
