"""End-to-end jobs produce usable results, pass files between stages, and reuse only up-to-date outputs on resume."""

import numpy as np
import pandas as pd
import pytest
from tabwright.sources.output import Output


def expected_indicator_names(train: pd.Series, new: pd.Series) -> list[str | None]:
    """Return the one-hot column name for each value in ``new``, or None if it has no column.

    Rare and unseen categories map to OTHER. The first sorted category in ``train`` is dropped as the reference level.
    """
    train, new = train.fillna("UNKNOWN"), new.fillna("UNKNOWN")
    frequencies = train.value_counts(normalize=True)
    frequent = frequencies.index[frequencies >= 0.005]
    levels = sorted(set(train.where(train.isin(frequent), "OTHER")))[1:]
    return [
        f"{new.name}_{value}" if value in levels else None
        for value in new.where(new.isin(frequent), "OTHER")
    ]


def test_stage_is_recomputed_when_input_files_or_settings_change(spark, tmp_path):
    path = f"{tmp_path}/table.parquet"
    compute_calls = []

    def count_rows(settings) -> int:
        def compute():
            compute_calls.append(settings)
            return spark.read.parquet(path)

        return (
            Output.resumable(spark, f"{tmp_path}/out", "job", path, settings)
            .stage("copy.parquet", compute)
            .count()
        )

    spark.range(3).write.parquet(path)
    assert [count_rows({"depth": 1}), count_rows({"depth": 1}), len(compute_calls)] == [
        3,
        3,
        1,
    ]
    spark.range(4).write.mode("append").parquet(path)
    assert [count_rows({"depth": 1}), len(compute_calls)] == [7, 2]
    for settings in ({"depth": 2}, lambda x: x + 1, lambda x: x + 2, lambda x: x + 2):
        count_rows(settings)
    assert len(compute_calls) == 5
