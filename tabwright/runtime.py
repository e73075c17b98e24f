"""Cluster-safe utilities for shared storage, reliable checkpoints, bounded collects and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8
ROWS_PER_TASK = 500_000
MAX_TASKS = 100_000
_ROWS_PER_SCAN_TASK = 200_000


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so later steps can reuse it even after executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as class labels; raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as fitted values or scores, from tuples or mappings keyed by column name."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for compute-heavy work: at least one per core, scaling with the row count."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(n_rows / ROWS_PER_TASK), MAX_TASKS),
    )


def spread(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition small inputs, whose scans have few partitions, across all cores; skip the shuffle for large ones."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if n_rows < cores * _ROWS_PER_SCAN_TASK else df


def repartition_for_explode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before an explode, as Spark would otherwise size tasks by the smaller input."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Submit independent Spark actions concurrently and return their results in input order."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(len(items), CONCURRENT_ACTIONS)) as pool:
        # Each action gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
