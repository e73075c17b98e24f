"""Parquet file stream sources and the date-partitioned tables used as streaming sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tabwright.runtime import collect_bounded, small_table
from tabwright.sources.files import exists, is_folder
from tabwright.sources.origin import fingerprint_source
from tabwright.sources.output import Output
from tabwright.sources.tables import SCHEMAS, load, table_path

PERIOD = "period"
# Upper bound on the number of distinct dates through the year 9999.
_MAX_CELLS = 4_000_000
_ARCHIVE = "archive.parquet"

BatchHandler = Callable[[DataFrame, int], None]


def read_feed(
    spark: SparkSession, path: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_table_as_stream(
    spark: SparkSession,
    source: str,
    name: str,
    arrival_col: str,
    output: Output,
    batches: int,
) -> DataFrame:
    """Stream an input table, splitting its existing data into roughly ``batches`` micro-batches.

    A directory is read in place, and files added later are picked up by the next run. A batch contains at least
    one file, so a single archive file is first range-partitioned by ``arrival_col``. New rows in a modified archive
    cannot be identified, so resuming from one raises ``ValueError``.
    """
    path = table_path(source, name)
    df = load(spark, source, name, declared=True)
    if not is_folder(spark, path):
        staging = replace(output, origin=fingerprint_source(spark, path))
        if exists(spark, output.path("progress")) and not staging.has(_ARCHIVE):
            raise ValueError(
                f"{path} has changed since {output.folder} was started. Use a new output, or a folder."
            )
        path = staging.path(_ARCHIVE)
        df = staging.stage(
            _ARCHIVE,
            partial(df.repartitionByRange, batches, arrival_col, df.columns[0]),
        )
    return read_feed(
        spark, path, SCHEMAS[name], max(math.ceil(len(df.inputFiles()) / batches), 1)
    )


def process_available(
    stream_df: DataFrame, handler: BatchHandler, output: Output
) -> None:
    """Process all available data and stop. The next call with the same ``output`` resumes from the checkpoint."""
    writer = stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", output.path("progress")
    )
    writer.outputMode("update").trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table with the given ``columns``, partitioned by the date column ``period``."""

    output: Output
    name: str
    columns: str

    def cells_of(self, df: DataFrame) -> list[Row]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            collect_bounded(df.select(PERIOD).distinct(), _MAX_CELLS, "dates")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing so that large partitions are split into evenly sized files."""
        df.hint("rebalance", PERIOD).write.partitionBy(PERIOD).parquet(
            self.output.path(self.name), mode="append"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = (
            df.hint("rebalance", PERIOD)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(PERIOD)
        )
        writer.parquet(self.output.path(self.name), mode="overwrite")

    def read(self, partitions: Sequence[Sequence] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        spark = self.output.spark
        path = self.output.path(self.name)
        schema = f"{self.columns}, {PERIOD} date"
        requested_dirs = (
            [path]
            if partitions is None
            else [f"{path}/{PERIOD}={period}" for (period,) in partitions]
        )
        existing_dirs = [
            directory for directory in requested_dirs if exists(spark, directory)
        ]
        if not existing_dirs:
            return small_table(spark, [], schema)
        return (
            spark.read.schema(schema).option("basePath", path).parquet(*existing_dirs)
        )
