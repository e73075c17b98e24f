"""A keyed Parquet changelog to which a stream appends only changed rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import StructType

from tabwright.operators.series.frame import latest_versions
from tabwright.sources.output import Output
from tabwright.streaming.feeds import PERIOD, DatePartitionedTable


class ChangeLog:
    """Versioned rows, partitioned by day or month. The row with the highest ``revision`` per key is current.

    The batch ID is used as the revision, so a replayed batch appends identical rows that are deduplicated on read.
    """

    def __init__(self, output: Output, name: str, keys: str, values: str) -> None:
        self.files = DatePartitionedTable(
            output, name, f"{keys}, {values}, revision long"
        )
        self.keys = [PERIOD, *StructType.fromDDL(keys).names]
        self.columns = [*self.keys, *StructType.fromDDL(values).names]

    def append(self, df: DataFrame, revision: int) -> None:
        """Append rows with the given revision."""
        self.files.append(self._stamped(df, revision))

    def read(self, partitions: Sequence[tuple[dt.date]] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the given partitions."""
        return latest_versions(self.files.read(partitions), self.keys, "revision").drop(
            "revision"
        )

    def compact(self, revision: int, min_revisions: int) -> None:
        """Rewrite partitions with at least ``min_revisions`` revisions, keeping only the latest row per key.

        No stored row may be newer than ``revision``. The compacted rows are staged under that revision before any
        partition is overwritten, so a retry cannot lose data.
        """

        def merge_versions() -> DataFrame:
            counts_df = (
                self.files.read()
                .groupBy(PERIOD)
                .agg(count_distinct("revision").alias("n"))
            )
            return self._stamped(
                self.read(
                    self.files.cells_of(counts_df.where(col("n") >= min_revisions))
                ),
                revision,
            )

        staging = replace(self.files.output, origin=f"revision-{revision}")
        self.files.replace(
            staging.stage(f"{self.files.name}_merged.parquet", merge_versions)
        )

    def _stamped(self, df: DataFrame, revision: int) -> DataFrame:
        return df.select(*self.columns, lit(revision).cast("long").alias("revision"))
