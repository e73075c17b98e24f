"""A DataFrame wrapper for multiple time series, with each row indexed within its series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    max_by,
    row_number,
    when,
)

from tabwright.functions.columns import column, alias_columns
from tabwright.operators.cleaning import drop_incomplete_rows
from tabwright.operators.joins import LookupTable, stack, union_all
from tabwright.operators.ordering import number_rows
from tabwright.operators.sampling import TAG, TEST, TRAIN, exact_share
from tabwright.runtime import materialize, task_count

BLOCK_ROWS = 16_384
IS_TRAIN = "row_index < n_train"
INDEX_IN_SET = f"IF({IS_TRAIN}, row_index, row_index - n_train)"
SET_TAG = f"IF({IS_TRAIN}, '{TRAIN}', '{TEST}')"


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Rows tied on version must be identical."""
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[max_by(column(name), version).alias(name) for name in non_key_cols]
    )


def replicate_per_block(
    summary_df: DataFrame, block_rows: int, block_col: str
) -> DataFrame:
    """Replicate each per-series row once per block, based on the series length ``n``; drop ``n`` and ``n_train``."""
    return summary_df.withColumn(
        block_col, expr(f"explode(sequence(0, (n - 1) div {block_rows}))")
    ).drop("n", "n_train")


class SizeBounds(NamedTuple):
    """Upper bounds on the total row count and the length of the longest series."""

    rows: int
    longest: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SizeBounds:
        """Compute the bounds, scanning only the key columns."""
        n_rows, max_length = (
            df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        return cls(n_rows or 0, max_length or 1)


@dataclass(frozen=True)
class Series:
    """Time series with the schema ``(keys..., ts, values..., row_index, n, n_train)``; keys are never null.

    ``row_index`` is the 0-based position in a series, ``n`` is its length and the first ``n_train`` rows are
    its train split. Windows and joins never group more than a block of ``block_rows`` consecutive rows plus overlap.
    When ``volume`` shows that every series fits in one block, all steps reuse a single shuffle.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    values: tuple[str, ...]
    block_rows: int = BLOCK_ROWS
    volume: SizeBounds | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        values: Sequence[str],
        order: Sequence[str] = ("ts",),
        version: str | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> Series:
        """Build indexed series from ``df``, dropping rows with a missing timestamp or value.

        ``order`` must be unique within a series, unless a ``version`` column is given to deduplicate ties.
        Series are counted first: short ones are hash-partitioned by key and long ones are range-partitioned.
        """
        df = df.withColumn("ts", col("ts").cast("timestamp_ntz"))
        bounds = SizeBounds.of(df, keys)

        def clean_rows(raw_df: DataFrame) -> DataFrame:
            raw_df = (
                latest_versions(raw_df, [*keys, *order], version) if version else raw_df
            )
            return drop_incomplete_rows(
                raw_df.select(*dict.fromkeys([*keys, "ts", *order, *values]))
            )

        short_df, long_df = (
            (df, None)
            if bounds.longest <= block_rows
            else _split_by_length(df, keys, block_rows)
        )
        parts = []
        if short_df is not None:
            repartitioned = short_df.repartition(
                task_count(df.sparkSession, bounds.rows), *keys
            )
            parts.append(_number_short_series(clean_rows(repartitioned), keys, order))
        if long_df is not None:
            parts.append(
                number_rows(clean_rows(long_df), keys, order, "row_index", "n")
            )
            # Recompute the bound: a series may have exceeded the block size only because of superseded versions.
            bounds = SizeBounds(
                bounds.rows, max(SizeBounds.of(parts[-1], keys).longest, block_rows)
            )
        indexed = union_all(parts)
        return cls(
            indexed.withColumn("n_train", col("n")),
            tuple(keys),
            tuple(values),
            block_rows,
            bounds,
        )

    @classmethod
    def of_sets(
        cls,
        train_df: DataFrame,
        test_df: DataFrame,
        keys: Sequence[str],
        values: Sequence[str],
    ) -> Series:
        """Build series from existing splits, ordering each series' test rows after its train rows."""
        combined = stack({TRAIN: train_df, TEST: test_df}, TAG).withColumn(
            "_is_test", col(TAG) == TEST
        )
        series = cls.of(combined, keys, values, order=["_is_test", "ts", *values])
        series = series.with_summary({"_n_train": count_if(~col("_is_test"))})
        return replace(
            series,
            rows=series.rows.withColumn("n_train", col("_n_train")).drop(
                "_is_test", "_n_train"
            ),
        )

    @property
    def single_blocks(self) -> bool:
        """Whether every series is known to fit in one block."""
        return self.volume is not None and self.volume.longest <= self.block_rows

    @property
    def target(self) -> str:
        """The first value column, used as the target for diagnostics and forecasting."""
        return self.values[0]

    def split(self, train_share: float = 0.9) -> Series:
        """Assign the first ``train_share`` of each series (rounded down) to train and the rest to test."""
        share = exact_share(train_share)
        return self.with_columns(
            {"n_train": expr(f"n * {share.numerator} div {share.denominator}")}
        )

    def train_part(self, train_share: float = 0.9) -> Series:
        """Keep only the train rows and split them again, for validation without leaking test data."""
        return (
            self.where(IS_TRAIN).with_columns({"n": col("n_train")}).split(train_share)
        )

    def tagged(self) -> DataFrame:
        """Return the rows with a ``set_tag`` column identifying their split."""
        return self.rows.withColumn(TAG, expr(SET_TAG))

    def where(self, condition: Column | str) -> Series:
        """Filter entire series by a condition on their keys or sizes."""
        return replace(self, rows=self.rows.where(condition))

    def varying(self) -> Series:
        """Keep series whose target has at least two distinct values in each of the train and test splits."""
        train, test = (
            when(expr(in_split), column(self.target))
            for in_split in (IS_TRAIN, f"NOT {IS_TRAIN}")
        )
        is_non_constant = (F.min(train) < F.max(train)) & (F.min(test) < F.max(test))
        return self.beside(
            self.summarise({"_varies": is_non_constant}).where("_varies"), "left_semi"
        )

    def only(self, values: Sequence[str]) -> Series:
        """Drop all value columns except ``values``."""
        return replace(
            self,
            rows=self.rows.drop(*set(self.values) - set(values)),
            values=tuple(values),
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add or replace columns."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def drop_keys(self, *cols: str) -> Series:
        """Drop key columns that are no longer needed to identify a series."""
        return replace(
            self,
            rows=self.rows.drop(*cols),
            keys=tuple(key for key in self.keys if key not in cols),
        )

    def materialized(self) -> Series:
        """Materialize the underlying DataFrame to avoid recomputation."""
        return replace(self, rows=materialize(self.rows))

    def summarise(self, aggs: Mapping[str, Column]) -> DataFrame:
        """Return one row per series with its keys, ``n``, ``n_train`` and the given aggregates."""
        return self.rows.groupBy(*self.keys, "n", "n_train").agg(*alias_columns(aggs))

    def beside(self, summary_df: DataFrame, how: str = "left") -> Series:
        """Join a per-series ``summary_df``, which must include ``n``, replicating it per block to avoid skew."""
        if self.single_blocks:
            return replace(
                self,
                rows=self.rows.join(
                    summary_df.drop("n", "n_train"), list(self.keys), how
                ),
            )
        replicated = replicate_per_block(summary_df, self.block_rows, "_block")
        with_block = self.rows.withColumn(
            "_block", expr(f"row_index div {self.block_rows}")
        )
        return replace(
            self,
            rows=with_block.join(replicated, [*self.keys, "_block"], how).drop(
                "_block"
            ),
        )

    def with_summary(self, aggs: Mapping[str, Column]) -> Series:
        """Compute per-series aggregates and join them back to the rows."""
        return self.beside(self.summarise(aggs))

    def overlapping_blocks(self, preceding: int, following: int = 0) -> DataFrame:
        """Assign each row to its ``block`` and replicate it into any other block whose window frames include it."""
        first_block = f"greatest(row_index - {following}, 0) div {self.block_rows}"
        last_block = f"least(row_index + {preceding}, n - 1) div {self.block_rows}"
        return self.rows.withColumn(
            "block", expr(f"explode(sequence({first_block}, {last_block}))")
        )

    def with_window(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        preceding: int,
        following: int = 0,
        tasks: int | None = None,
    ) -> Series:
        """Add window expressions that read at most ``preceding`` rows back and ``following`` rows ahead.

        Setting ``tasks`` makes the partitioning and the order within partitions deterministic for the same rows.
        """
        window = Window.partitionBy(*self.keys, "block").orderBy("row_index")
        blocks = self.overlapping_blocks(preceding, following)
        blocks = blocks.repartition(tasks, *self.keys, "block") if tasks else blocks
        windowed = blocks.withColumns(dict(build_columns(window)))
        return replace(
            self,
            rows=windowed.where(f"block = row_index div {self.block_rows}").drop(
                "block"
            ),
        )


def _number_short_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``n`` and ``row_index`` to series known to fit in one block, using one window partition per series."""
    window = Window.partitionBy(*keys).orderBy(*order)
    length = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {"n": length, "row_index": (row_number().over(window) - 1).cast("long")}
    )


def _split_by_length(
    df: DataFrame, keys: Sequence[str], block_rows: int
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``df`` into series that fit in one block and longer series.

    If there are too many long series to broadcast their keys, all series are treated as long.
    """
    long_keys = LookupTable.of(
        df.groupBy(*keys).count().where(f"count > {block_rows}").select(*keys), keys
    )
    if not long_keys.is_small:
        return None, df
    broadcast_keys = broadcast(long_keys.table)
    return df.join(broadcast_keys, list(keys), "left_anti"), df.join(
        broadcast_keys, list(keys), "left_semi"
    )
