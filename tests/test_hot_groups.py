"""Tests that ranking, aggregations and joins stay exact when a hot key spans multiple partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit

from tabwright.operators.choosing import is_best_in_group, select_best_index
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import (
    FAN_IN,
    RANGE_PARTITION_ID,
    expand_range,
    number_rows,
    running_sums,
    scan_parts,
    range_partition,
    sum_parts,
)


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN string(id % 23) END AS key"
    return spark.range(1000).selectExpr(key_expr, "id * 7919 % 1009 AS x")


def test_rows_are_numbered_within_groups(skewed):
    result_pdf = (
        number_rows(skewed, ["key"], ["x"], "position", "size")
        .toPandas()
        .sort_values("x")
    )
    groups = result_pdf.groupby("key", dropna=False).x
    assert result_pdf.position.tolist() == groups.cumcount().tolist()
    assert result_pdf["size"].tolist() == groups.transform("size").tolist()


def test_row_numbers_are_stable_after_shuffle_file_loss(spark, skewed):
    numbered_df = number_rows(skewed, ["key"], ["x"], "position").select(
        "x", "position"
    )
    expected = sorted(numbered_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == expected


def test_running_sums_continue_across_partitions(skewed):
    order_by = [desc("x")]
    result_pdf = running_sums(
        range_partition(skewed, ["key"], order_by), ["key"], order_by, {"x": col("x")}
    ).toPandas()
    result_pdf = result_pdf.sort_values("x", ascending=False)
    assert result_pdf[result_pdf.key == "hot"][RANGE_PARTITION_ID].nunique() > 1
    assert (
        result_pdf.running_x.tolist()
        == result_pdf.groupby("key", dropna=False).x.cumsum().tolist()
    )


@pytest.mark.parametrize(("limit", "is_small"), [(10_000, True), (10, False)])
def test_lookup_respects_broadcast_threshold_and_returns_same_rows(
    skewed, table, limit, is_small
):
    rates = {"hot": 1.0, "3": 2.0, None: 3.0, "unused": 4.0}
    lookup = LookupTable.of(
        table(rates.items(), "key string, rate double"), ["key"], limit
    )
    rows = lookup.join(skewed, {"rate": -1.0}).collect()
    assert lookup.is_small == is_small
    assert len(rows) == 1000 and all(
        row.rate == rates.get(row.key, -1.0) for row in rows
    )


def test_large_ranges_are_fully_expanded(table):
    expanded_df = expand_range(table([(0,), (1,), (200_000,)], "n long"), col("n"), "i")
    assert sorted(
        expanded_df.groupBy("n").agg(count_distinct("i"), F.max("i")).collect()
    ) == [(1, 1, 0), (200_000, 200_000, 199_999)]


def test_multilevel_aggregation_sums_arrays(spark):
    n_parts = 10 * FAN_IN
    parts_df = spark.range(n_parts).selectExpr(
        "0L AS item", "id AS part", "array(double(id), 1D) AS numbers"
    )
    assert sum_parts(parts_df, n_parts)[0].tolist() == [sum(range(n_parts)), n_parts]


def test_multilevel_prefix_scan_matches_sequential_recurrence(spark):
    n_parts, state, expected = FAN_IN**2 + 40, 0.0, []
    for part in range(n_parts):
        expected.append(state := 0.999 * state + part % 7)
    parts_df = spark.range(n_parts).selectExpr(
        "1 AS key", "id AS part", "array(double(id % 7)) AS numbers"
    )
    result_pdf = scan_parts(
        parts_df, ["key"], n_parts, lambda values, span: 0.999**span * values
    ).toPandas()
    assert np.concatenate(
        result_pdf.sort_values("part").numbers.tolist()
    ) == pytest.approx(expected)


def test_later_candidate_requires_minimum_improvement(table):
    scores = [0.7, None, 0.7008, 0.7012, 0.7019]
    scores_df = table(enumerate(scores), "place int, score double").withColumn(
        "key", lit(1)
    )
    assert select_best_index(scores) == 3 and select_best_index([0.0005]) is None
    assert (
        scores_df.withColumn("best", is_best_in_group(["key"], "place", "score"))
        .where("best")
        .first()
        .place
        == 3
    )
