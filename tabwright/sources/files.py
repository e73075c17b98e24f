"""Table I/O and file system helpers for CSV, JSON and Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from pathlib import PurePosixPath

from pyspark import RDD, StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from tabwright.functions.columns import column
from tabwright.runtime import new_shared_path, shared_folder

# RFC 4180 quoting with no trimming or rounding, so values are preserved on a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def is_parquet(path: str) -> bool:
    """Return whether a file or directory path has a Parquet suffix; all other paths are read as CSV."""
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read Parquet, or CSV with a header. Empty CSV fields are read as null.

    Without a schema, CSV types are inferred at the cost of a second scan. ``multi_line`` allows line
    breaks inside quoted fields, but each CSV file is then read by a single task.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        if is_parquet(path):
            return reader.parquet(path)
        return reader.csv(
            path,
            inferSchema=schema is None,
            enforceSchema=False,
            multiLine=multi_line,
            **_CSV_OPTIONS,
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Input not found: {path}") from None
        raise


def read_series(
    spark: SparkSession,
    path: str,
    time_column: str,
    value_columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Read ``(keys..., ts, values...)`` from a file, casting the time column to a timezone-naive ``ts``."""
    table = (
        read_table(spark, path)
        if is_parquet(path)
        else spark.read.csv(path, **_CSV_OPTIONS)
    )
    value_exprs = [column(name).cast("double").alias(name) for name in value_columns]
    return table.select(
        *map(column, keys),
        column(time_column).cast("timestamp_ntz").alias("ts"),
        *value_exprs,
    )


def write_table(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write a directory of Parquet, JSON Lines or CSV with a header, depending on the path's suffix."""
    writer = df.write.mode(mode).partitionBy(*partition_by)
    if is_parquet(path):
        writer.parquet(path)
    elif path.rstrip("/").endswith(".json"):
        writer.option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(
            path, ignoreNullFields=False
        )
    else:
        writer.option("timestampNTZFormat", _TIMESTAMP_FORMAT).csv(path, **_CSV_OPTIONS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line; ``split_start`` and ``serial`` give the order within ``file_name``."""
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small byte string to a new file, failing if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark would resolve it, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a snapshot of a file to all executors and return its unique ``SparkFiles`` name."""
    snapshot = new_shared_path(spark, "shipped") + PurePosixPath(path).suffix
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *_resolve_hadoop_path(spark, path),
        *_resolve_hadoop_path(spark, snapshot),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    spark.sparkContext.addFile(snapshot)
    return PurePosixPath(snapshot).name


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique temporary path in the shared directory and delete it on exit."""
    path = new_shared_path(spark, purpose)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def rolling_checkpoint(spark: SparkSession) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that caches and checkpoints each iteration's state, then deletes the previous checkpoint.

    The final checkpoint is deleted on exit.
    """
    checkpoints: list[RDD] = []

    def prune_checkpoints(n_retained: int) -> None:
        while len(checkpoints) > n_retained:
            file_system, hadoop_path = _resolve_hadoop_path(
                spark, checkpoints.pop(0).unpersist().getCheckpointFile()
            )
            file_system.delete(hadoop_path, True)

    def checkpoint_state(state: RDD) -> RDD:
        snapshot = state.mapPartitions(iter).persist(StorageLevel.MEMORY_AND_DISK)
        snapshot.checkpoint()
        snapshot.count()
        checkpoints.append(snapshot)
        prune_checkpoints(1)
        return snapshot

    shared_folder(spark)
    try:
        yield checkpoint_state
    finally:
        prune_checkpoints(0)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
