"""Small test cases with hand-calculated expected results."""

import datetime as dt
import math

import pytest
from tabwright.operators.metrics import roc_curves
from tabwright.plans.forecasting.horizon import forecast_leaderboard
from tabwright.plans.series.profiles import (
    kernel_density,
    seasonal_decomposition,
    split_drift_report,
)
from tabwright.sources.files import read_table
from tabwright.sources.tables import SCHEMAS


@pytest.fixture
def readings(table, tmp_path):
    """Return a function that writes hourly totals for one counter and returns the table path."""

    def write_readings(totals) -> str:
        timestamps = [
            dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
            for hour in range(len(totals))
        ]
        rows = [
            (reading_id, 1, ts, ts, total, 0, 0, 0, 0)
            for reading_id, (ts, total) in enumerate(zip(timestamps, totals))
        ]
        table(rows, SCHEMAS["counter_readings"]).write.parquet(
            f"{tmp_path}/readings.parquet"
        )
        return f"{tmp_path}/readings.parquet"

    return write_readings


def test_tied_scores_share_one_roc_point(table):
    scores_df = table([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "risk double, y int")
    points = (
        roc_curves(scores_df, ["risk"], "y")
        .sort("point_no")
        .select("threshold", "tpr", "fpr", "auc")
        .collect()
    )
    assert points == [
        (0.9, 0.5, 0.0, 0.875),
        (0.5, 1.0, 0.5, 0.875),
        (0.1, 1.0, 1.0, 0.875),
    ]


def test_linear_trend_with_daily_peak_decomposes_with_zero_residuals(spark, readings):
    totals = [100 + hour + 24 * (hour % 24 == 8) for hour in range(72)]
    rows = seasonal_decomposition(spark, readings(totals)).sort("hour_start").collect()
    assert [row.trend for row in rows] == [
        *[None] * 12,
        *map(pytest.approx, range(113, 161)),
        *[None] * 12,
    ]
    assert [row.seasonal for row in rows] == pytest.approx(
        [23 if hour % 24 == 8 else -1 for hour in range(72)]
    )
    assert [row.residual for row in rows[12:60]] == pytest.approx([0] * 48, abs=1e-9)


def test_kernel_density_of_two_values(spark, readings):
    midpoint = (
        kernel_density(spark, readings([0, 2]), points=3).where("point_no = 1").first()
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    density = math.exp(-0.5 / bandwidth**2) / (bandwidth * math.sqrt(2 * math.pi))
    assert (midpoint.x, midpoint.bandwidth, midpoint.density) == pytest.approx(
        (1, bandwidth, density)
    )


def test_linear_trend_ranks_first_on_linear_series(spark, readings):
    leaderboard = {
        row.model: row
        for row in forecast_leaderboard(spark, readings([0, 4, 8, 12])).collect()
    }
    actual = [
        (leaderboard[model].mae, leaderboard[model].mae_rank)
        for model in ("linear_trend", "persistence", "ses_0.5")
    ]
    assert actual == [(0, 1), (4, 2), (7, 5)] and leaderboard[
        "persistence"
    ].mape == pytest.approx(1 / 3)


def test_split_drift_is_reported_in_standard_deviations(spark, readings, tmp_path):
    split_drift_report(
        spark, readings([0, 0, 0, 0, 2, 4, 4, 4, 4, 7, 9]), f"{tmp_path}/out"
    )
    assert read_table(spark, f"{tmp_path}/out/shift_in_std.csv").collect() == [
        (1, pytest.approx(3))
    ]
