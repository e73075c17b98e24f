"""Materialised views over the counter stream, which includes late, duplicate and corrected messages."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, count, desc, expr, least, lit, max_by, when

from tabwright.operators.series.frame import Series
from tabwright.plans.datasets import COUNTER, COUNTS, TOTAL
from tabwright.sources.output import Output
from tabwright.streaming.changelog import ChangeLog
from tabwright.streaming.feeds import PERIOD, read_table_as_stream
from tabwright.streaming.state import hourly_totals, latest_messages, revised_days
from tabwright.streaming.views import COMPACT_EVERY, KeyedView

_DAY_KEYS = [*COUNTER, PERIOD]
_INTERVAL_SCHEMA = "counter_id long, ts timestamp_ntz"


class CurrentReadings(KeyedView):
    """The latest message and number of distinct versions for each counter and interval."""

    name, keys = "readings", _INTERVAL_SCHEMA
    values = ", ".join(
        [
            "reading_id long, received_at timestamp_ntz",
            *(f"{col} long" for col in (*COUNTS, "n_versions")),
        ]
    )
    resolve = staticmethod(latest_messages)


class HourlyTotals(KeyedView):
    """The count, sum and mean of each counter's totals per clock hour."""

    name, keys = "hourly", "counter_id long, hour_start timestamp_ntz"
    values, exists = "n long, total_sum long, total_mean double", "n > 0"
    resolve = staticmethod(hourly_totals)


class _SlidingView(KeyedView):
    """A sliding-window view where each total affects the next ``reach`` values, regardless of gaps in time.

    Auxiliary changelogs store the current totals and their count per counter and day. The counts determine each
    value's row index in its series, and which other days a batch must read.
    """

    resolve = staticmethod(revised_days)

    def __init__(self, output: Output, reach: int, compact_every: int = COMPACT_EVERY):
        super().__init__(output, compact_every)
        self.reach = reach
        self.totals = ChangeLog(output, "totals", _INTERVAL_SCHEMA, "total long")
        self.days = ChangeLog(output, "days", "counter_id long", "n_values long")
        self.logs += [self.totals, self.days]

    @abstractmethod
    def over_window(self, window: WindowSpec) -> dict[str, Column]:
        """Return window expressions looking back at most ``reach`` row indices. Frames may contain null totals."""

    @abstractmethod
    def revise(self, df: DataFrame) -> DataFrame:
        """Return the rows to upsert, given full days of values with the window columns and ``stale`` flag."""

    def changes(
        self, updates_df: DataFrame, scratch: Output
    ) -> Mapping[ChangeLog, DataFrame]:
        counts_df = updates_df.groupBy(*_DAY_KEYS).agg(count("total").alias("n_values"))
        days_df = scratch.keep("days.parquet", self._days_in_reach(counts_df))
        nearby_days_df = days_df.where("NOT touched")
        context_df = self.totals.read(self.totals.files.cells_of(nearby_days_df)).join(
            nearby_days_df, _DAY_KEYS, "semi"
        )
        df = updates_df.unionByName(context_df.withColumn("changed", lit(False))).join(
            days_df, _DAY_KEYS
        )
        # A retracted value shares its row index with the next value, the first one affected by the retraction.
        preceding_window = (
            Window.partitionBy(*_DAY_KEYS)
            .orderBy("ts")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = df.withColumn(
            "row_index", F.col("start") + count("total").over(preceding_window)
        )

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                "stale": F.max("changed").over(window.rangeBetween(-self.reach, 0)),
                **self.over_window(window),
            }

        series = Series(
            df.withColumn("n", F.col("row_index") + self.reach + 1), COUNTER, TOTAL
        )
        upserts_df = self.revise(
            series.with_window(build_window_columns, self.reach).rows
        )
        return {
            self.table: upserts_df,
            self.totals: updates_df.where("changed"),
            self.days: counts_df,
        }

    def _days_in_reach(self, counts_df: DataFrame) -> DataFrame:
        """Return ``touched`` days and days with a value within ``reach`` rows of one, with their ``start`` offsets."""
        stored_df = (
            self.days.read()
            .join(counts_df, list(COUNTER), "semi")
            .withColumn("touched", lit(False))
        )
        days = stored_df.unionByName(
            counts_df.withColumn("touched", lit(True))
        ).groupBy(*_DAY_KEYS)
        days = days.agg(
            max_by("n_values", "touched").alias("n_values"),
            F.max("touched").alias("touched"),
        )
        # Each counter has one row per calendar day, so window partitions stay small regardless of message volume.
        asc_window, desc_window = (
            Window.partitionBy(*COUNTER).orderBy(order(PERIOD)) for order in (asc, desc)
        )
        days = days.withColumn("end", F.sum("n_values").over(asc_window)).withColumn(
            "start", expr("end - n_values")
        )
        gap_before = F.col("start") - F.max(expr("IF(touched, end, NULL)")).over(
            asc_window
        )
        gap_after = F.min(expr("IF(touched, start, NULL)")).over(desc_window) - F.col(
            "end"
        )
        in_range_df = days.withColumn("gap", least(gap_before, gap_after)).where(
            f"touched OR n_values > 0 AND gap < {self.reach}"
        )
        return in_range_df.select(*_DAY_KEYS, "touched", "start")


class RollingMeans(_SlidingView):
    """Current totals with a trailing mean for each window size in ``lengths``, null until that window is full."""

    name, keys, exists = "smoothed", _INTERVAL_SCHEMA, "total IS NOT NULL"

    def __init__(
        self, output: Output, lengths: Sequence[int], compact_every: int = COMPACT_EVERY
    ):
        if min(lengths, default=0) < 1:
            raise ValueError(
                "There must be a window, and each needs at least one value."
            )
        self.lengths = list(dict.fromkeys(lengths))
        self.values = ", ".join(
            ["total long", *(f"smooth_{length} double" for length in self.lengths)]
        )
        super().__init__(output, max(lengths) - 1, compact_every)

    def over_window(self, window: WindowSpec) -> dict[str, Column]:
        means = {
            length: avg("total").over(window.rangeBetween(1 - length, 0))
            for length in self.lengths
        }
        return {
            f"smooth_{length}": when(F.col("row_index") >= length - 1, mean)
            for length, mean in means.items()
        }

    def revise(self, df: DataFrame) -> DataFrame:
        return df.where("changed OR stale AND total IS NOT NULL")


class OneStepErrors(_SlidingView):
    """Daily error metrics per counter for the naive (previous-value) one-step forecast."""

    name, keys = "errors", "counter_id long, reading_date date"
    values, exists = "n long, mae double, rmse double, max_abs_error long", "n > 0"

    def __init__(self, output: Output, compact_every: int = COMPACT_EVERY):
        super().__init__(output, 1, compact_every)

    def over_window(self, window: WindowSpec) -> dict[str, Column]:
        return {
            "error": F.abs(
                F.col("total") - F.max("total").over(window.rangeBetween(-1, -1))
            )
        }

    def revise(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            "count(error) AS n",
            "avg(error) AS mae",
            "sqrt(avg(pow(error, 2))) AS rmse",
        ]
        agg_exprs += [
            "max(error) AS max_abs_error",
            "any(changed OR stale AND total IS NOT NULL) AS stale",
        ]
        return (
            df.groupBy(*_DAY_KEYS, F.col(PERIOD).alias("reading_date"))
            .agg(*map(expr, agg_exprs))
            .where("stale")
        )


def stream_upsert_readings(
    spark: SparkSession, source: str, output_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Upsert streamed readings into a deduplicated time series table, applying late rows and corrections."""
    return _backfill(
        CurrentReadings(Output.of(spark, output_dir, "stream_upsert_readings")),
        source,
        batches,
    )


def stream_hourly_totals(
    spark: SparkSession, source: str, output_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain hourly sums per counter, updating the hours affected by late rows or corrections."""
    return _backfill(
        HourlyTotals(Output.of(spark, output_dir, "stream_hourly_totals")),
        source,
        batches,
    )


def stream_rolling_means(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    lengths: Sequence[int] = (25, 50),
    batches: int = 3,
) -> DataFrame:
    """Maintain trailing means per counter, recomputing the windows affected by late rows."""
    return _backfill(
        RollingMeans(Output.of(spark, output_dir, "stream_rolling_means"), lengths),
        source,
        batches,
    )


def stream_one_step_errors(
    spark: SparkSession, source: str, output_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Monitor the stream with daily errors of the previous-value forecast, updated as late rows arrive."""
    return _backfill(
        OneStepErrors(Output.of(spark, output_dir, "stream_one_step_errors")),
        source,
        batches,
    )


def _backfill(view: KeyedView, source: str, batches: int) -> DataFrame:
    return view.follow(
        read_table_as_stream(
            view.output.spark,
            source,
            "counter_readings",
            "received_at",
            view.output,
            batches,
        )
    )
