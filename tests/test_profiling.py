"""Tests for profiling against hand-computed results, and for profiling jobs with no SQL equivalent."""

import numpy as np
import pandas as pd
import pytest

from tabwright.operators.cleaning import (
    clean_for_classification,
    drop_id_like_columns,
    drop_sparse,
)
from tabwright.operators.distributions import Distribution
from tabwright.operators.profiling import find_possible_leaks, variable_profile


def test_profile_infers_variable_types_and_counts_implicit_missing_values(table):
    rows = [
        (1, "1", "2024-01-01", "unknown", 7, None),
        (2, "2", "2024-01-02", "UNKNOWN ", 7, None),
        (1, "3.5", "01/03/2024 01:00:00 PM", "?", 7, None),
        (None, None, None, None, 7, None),
    ]
    profile = variable_profile(
        table(rows, "a int, b string, c string, d string, e int, f string")
    ).toPandas()
    profile = profile.sort_values("variable")
    assert profile.kind.tolist() == [
        "binary",
        "numeric",
        "date",
        "symbolic",
        "numeric",
        "numeric",
    ]
    assert profile.n_implicit.tolist() == [0, 0, 0, 2, 0, 0]


def test_quartiles_are_interpolated_and_iqr_and_stddev_outliers_differ(table):
    groups = {
        "even": [1, 2, 3, 4],
        "spike": [1, 2, 3, 4, 100],
        "constant": [0.1] * 7,
        "empty": [None],
    }
    df = table(
        [(name, value) for name, values in groups.items() for value in values],
        "name string, x double",
    )
    stats = {
        row.name: row
        for row in Distribution.of(df, "x", ["name"]).box_stats({"far": 2}).collect()
    }
    assert (stats["even"].q1, stats["even"].q2, stats["even"].q3) == (1.75, 2.5, 3.25)
    assert (
        stats["spike"].iqr_outliers,
        stats["spike"].far,
        stats["spike"].whisker_high,
    ) == (1, 0, 4)
    assert (stats["constant"].mean, stats["constant"].std, stats["constant"].far) == (
        0.1,
        0,
        0,
    )
    assert (
        stats["empty"].n_rows,
        stats["empty"].n,
        stats["empty"].q2,
        stats["empty"].iqr_outliers,
    ) == (1, 0, None, 0)


def test_integer_histogram_uses_equal_width_bins_for_high_cardinality(spark):
    bins = (
        Distribution.of_columns(spark.range(-5, 91), ["id"])
        .integer_histogram()
        .toPandas()
        .sort_values("bin_no")
    )
    assert bins.n.tolist() == [3] * 29 + [4]
    assert (bins.bin_low.iloc[0], bins.bin_high.iloc[-1]) == (0, 90)


def test_drops_id_like_columns_and_flags_possible_target_leakage(table):
    df = table(
        [(i, i % 2, 0) for i in range(10)], "serial int, crash_id int, not_evident int"
    )
    assert drop_id_like_columns(df).columns == ["crash_id", "not_evident"]
    assert drop_id_like_columns(df, by_name=True).columns == ["serial", "not_evident"]
    assert find_possible_leaks(df, "Evident") == ["not_evident"]


def test_drop_sparse_row_threshold_uses_original_column_count(table):
    df = table([(1, 1.0, None), (2, float("nan"), None)], "a int, b double, c int")
    assert drop_sparse(df).count() == 2
    assert drop_sparse(df, row_share=0.5).collect() == [(1, 1.0)]


def test_cleaning_warns_when_target_column_is_missing(table, caplog):
    assert clean_for_classification(
        table([(1, "x"), (2, "")], "a int, b string"), "label"
    ).collect() == [(1,)]
    assert "'label' is absent" in caplog.text
