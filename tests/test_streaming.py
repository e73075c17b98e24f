"""Streaming jobs resume from checkpoints and correctly handle late, duplicate and updated records."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.sources.output import Output
from tabwright.sources.tables import SCHEMAS
from tabwright.streaming.changelog import ChangeLog
from tabwright.streaming.feeds import DatePartitionedTable, process_available, read_feed
from tabwright.streaming.flights import stream_daily_flight_quality
from tabwright.streaming.readings import (
    CurrentReadings,
    HourlyTotals,
    OneStepErrors,
    RollingMeans,
)
from tests.brute_force import series_by_counter


def day(day_of_month: int) -> dt.datetime:
    return dt.datetime(2024, 1, day_of_month)


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Provide a helper that appends one file of ``(reading_id, ts, total)`` messages and returns the input stream.

    Each message is written once for each of the given counters.
    """

    def append_messages(*messages, counters=(1,)):
        rows = [
            (msg_id, counter, ts, ts, total, 0, 0, 0, 0)
            for msg_id, ts, total in messages
            for counter in counters
        ]
        table(rows, SCHEMAS["counter_readings"]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/feed")
        return read_feed(
            spark, f"{tmp_path}/feed", SCHEMAS["counter_readings"], files_per_batch=1
        )

    return append_messages


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, f"{tmp_path}/out")


def test_batch_retry_after_post_write_failure_is_idempotent(deliver, output):
    view = CurrentReadings(output)
    view.follow(deliver((5, day(1), 50)))
    stream_df = deliver((4, day(1), 40), (5, day(1), 50), (6, day(2), 60))

    def write_then_fail(batch_df, batch_id):
        view.absorb(batch_df, batch_id)
        raise RuntimeError("made up for the test")

    with pytest.raises(StreamingQueryException):
        process_available(view.resolve(stream_df), write_then_fail, output)
    result_df = (
        CurrentReadings(output).follow(stream_df).select("ts", "total", "n_versions")
    )
    assert sorted(result_df.collect()) == [(day(1), 50, 2), (day(2), 60, 1)]


def test_corrections_update_and_retract_hourly_totals(deliver, output):
    view = HourlyTotals(output, compact_every=2)
    assert view.follow(deliver((1, day(1), 10), (2, day(2), 20))).count() == 2
    assert view.follow(deliver((3, day(1), None), (4, day(2), 25))).collect() == [
        (1, day(2), 1, 25, 25.0)
    ]
    assert view.follow(deliver((2, day(2), 20))).collect() == [(1, day(2), 1, 25, 25.0)]
    assert view.table.files.read().count() == 2 + 1


def test_late_or_retracted_reading_updates_next_forecast_error(deliver, output):
    def collect_daily_mae(stream_df):
        return {
            row.reading_date.day: row.mae
            for row in OneStepErrors(output).follow(stream_df).collect()
        }

    assert collect_daily_mae(deliver((1, day(1), 10), (3, day(9), 40))) == {9: 30}
    assert collect_daily_mae(deliver((2, day(5), 35))) == {5: 25, 9: 5}
    assert collect_daily_mae(deliver((4, day(1), None))) == {9: 5}


def test_directory_stream_picks_up_new_files(spark, table, tmp_path):
    for flight_id in (1, 2):
        flight = {
            "flight_id": flight_id,
            "flight_date": day(1).date(),
            "airline": "A",
            "cancelled": flight_id == 1,
        }
        table([flight], SCHEMAS["flights"]).write.mode("append").parquet(
            f"{tmp_path}/flights.parquet"
        )
        (profile,) = stream_daily_flight_quality(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
        assert (profile.n, profile.cancelled_share) == (flight_id, 1 / flight_id)


def test_rolling_means_match_batch_result_and_write_only_changed_rows(
    deliver, output, tmp_path
):
    def run_batch(*messages, counters=(1,)) -> int:
        """Process messages in a new view to simulate a restart, check the result, and count the row versions added."""
        view = RollingMeans(output, [2, 5])
        n_versions_before = view.table.files.read().count()
        actual = (
            view.follow(deliver(*messages, counters=counters))
            .toPandas()
            .sort_values(["counter_id", "ts"])
        )
        totals = [
            pdf.total
            for pdf in series_by_counter(pd.read_parquet(tmp_path / "feed")).values()
        ]
        expected = pd.concat(
            pd.concat([s, s.rolling(2).mean(), s.rolling(5).mean()], axis=1)
            for s in totals
        )
        np.testing.assert_allclose(actual[["total", "smooth_2", "smooth_5"]], expected)
        assert actual.ts.tolist() == expected.index.tolist()
        return view.table.files.read().count() - n_versions_before

    dense_times = [
        day(day_of_month) + dt.timedelta(minutes=15 * step)
        for day_of_month in (1, 20)
        for step in range(96)
    ]
    times = [*dense_times, day(4), day(9), day(15)]
    assert run_batch(
        *((10, ts, i**2 % 31) for i, ts in enumerate(times)), counters=(1, 2, 3)
    ) == 3 * len(times)
    # Retracting a day's only reading shifts four windows on two later days. Duplicate and stale messages are no-ops.
    assert (
        run_batch((11, day(9), None), (10, dense_times[0], 0), (9, dense_times[1], 99))
        == 1 + 5
    )
    assert (
        run_batch(
            (12, dense_times[94], 7),
            (1, day(21) - dt.timedelta(minutes=20), 3),
            (10, day(9), 5),
        )
        == 5 + 2
    )
    with pytest.raises(ValueError, match="laid out"):
        RollingMeans(output, [2, 6])


def test_compaction_merges_multi_revision_partitions_and_recovers_from_partial_write(
    table, output, monkeypatch
):
    changelog = ChangeLog(output, "log", "key long", "value long")
    day1 = day(1).date()
    day2 = day(2).date()
    for revision, rows in enumerate(
        [[(day1, 1, 10), (day1, 2, 20), (day2, 1, 30)], [(day1, 1, None)]]
    ):
        changelog.append(table(rows, "period date, key long, value long"), revision)
    expected = [(day1, 1, None), (day1, 2, 20), (day2, 1, 30)]
    original_replace = DatePartitionedTable.replace
    with monkeypatch.context() as patch:
        # Simulate an interrupted overwrite by dropping a row.
        patch.setattr(
            DatePartitionedTable,
            "replace",
            lambda self, df: original_replace(self, df.where("key = 1")),
        )
        changelog.compact(1, min_revisions=2)
    changelog.compact(1, min_revisions=2)
    assert sorted(changelog.read().collect()) == expected
    assert sorted(changelog.files.read().select("period", "revision").collect()) == [
        (day1, 1),
        (day1, 1),
        (day2, 0),
    ]


def test_resume_raises_when_source_file_has_changed(spark, table, tmp_path):
    def write_source_and_run(n_flights: int):
        rows = [
            {"flight_id": i, "flight_date": day(1).date(), "airline": "A"}
            for i in range(n_flights)
        ]
        pq.write_table(
            table(rows, SCHEMAS["flights"]).toArrow(), tmp_path / "flights.parquet"
        )
        return stream_daily_flight_quality(
            spark, str(tmp_path), f"{tmp_path}/out", batches=1
        )

    assert write_source_and_run(2).first().n == 2
    with pytest.raises(ValueError, match="has changed"):
        write_source_and_run(4)


def test_empty_stream_produces_empty_table(deliver, output):
    assert HourlyTotals(output).follow(deliver()).collect() == []
