"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tabwright.operators.joins import align_join
from tabwright.operators.ordering import expand_range
from tabwright.runtime import new_shared_path
from tabwright.sources.files import scratch_folder

DOC_KEY_COLUMNS = ("doc_id", "text_key")
MAX_DOC_ID = (1 << 63) - 1
TASK_BYTES = 32 << 20
_ROW_BYTES = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_key() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64("text")


def doc_key_columns() -> list[Column]:
    """Return the expressions for ``DOC_KEY_COLUMNS``. Rows with the same key are duplicates of one document."""
    return [col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")]


@dataclass(frozen=True)
class Corpus:
    """Deduplicated documents (``DOC_KEY_COLUMNS``, ``text`` and ``n_rows``) and the total size of all input rows.

    A heavily duplicated row would skew any work partitioned by document key. Keys are therefore counted first, and the
    texts are deduplicated only if duplicates exist.
    """

    texts: DataFrame
    n_bytes: int
    has_repeats: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Compute the corpus size and check for duplicates, shuffling only document keys and sizes."""
        keyed = docs.select(*doc_key_columns(), "text")
        n_rows = count("*").alias("n_rows")
        sizes = keyed.groupBy(*DOC_KEY_COLUMNS).agg(n_rows, _size().alias("n_bytes"))
        n_bytes, max_rows_per_key = sizes.agg(F.sum("n_bytes"), F.max("n_rows")).first()
        if (max_rows_per_key or 0) > 1:
            return cls(
                keyed.groupBy(*DOC_KEY_COLUMNS, "text").agg(n_rows), n_bytes, True
            )
        return cls(keyed.withColumn("n_rows", lit(1).cast("long")), n_bytes or 0, False)

    def all_rows(self) -> DataFrame:
        """Expand back to one row per input row, with a ``copy`` index that distinguishes duplicates."""
        if self.has_repeats:
            return expand_range(self.texts, col("n_rows"), "copy").drop("n_rows")
        return self.texts.withColumn("copy", lit(0).cast("long")).drop("n_rows")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def attach(docs: DataFrame, annotations: DataFrame, how: str = "left") -> DataFrame:
    """Join ``annotations`` to the documents on ``DOC_KEY_COLUMNS``. It must have at most one row per key."""
    join_key = unused_column_name(docs, "text_key")
    added_columns = [
        name for name in annotations.columns if name not in DOC_KEY_COLUMNS
    ]
    keyed = docs.drop(*added_columns).withColumn(join_key, text_key())
    return align_join(
        keyed,
        annotations.withColumnRenamed("text_key", join_key),
        ["doc_id", join_key],
        how,
    ).drop(join_key)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add every field of a struct as a column, evaluating the struct once."""
    name = unused_column_name(df, "_fields")
    df = df.withColumn(name, fields)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents on the columns added by ``annotate``, returning their original columns unchanged."""
    return (
        annotate(docs.select("doc_id", "text", struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )


class _StagedWrites:
    """Track this process's active staged writes. This state is dropped when code is pickled for executors."""

    def __init__(self) -> None:
        self.working_tables: ContextVar[ExitStack | None] = ContextVar(
            "working_tables", default=None
        )
        self._lock = threading.Lock()
        self._own_settings: dict[SparkSession, list[str]] = {}

    def __reduce__(self) -> tuple:
        return object, ()

    @contextmanager
    def releasing_shuffles(self, spark: SparkSession) -> Iterator[None]:
        """Enable shuffle file cleanup for completed writes. The last thread to exit restores the original setting."""
        with self._lock:
            saved_settings = self._own_settings.setdefault(spark, [])
            saved_settings.append(
                saved_settings[0]
                if saved_settings
                else spark.conf.get(_SHUFFLE_CLEANUP)
            )
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            yield
        finally:
            with self._lock:
                original_setting = saved_settings.pop()
                if not saved_settings:
                    spark.conf.set(_SHUFFLE_CLEANUP, original_setting)
                    del self._own_settings[spark]


_STAGED_WRITES = _StagedWrites()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the staged copy supports column pruning,
    and its upstream shuffle files are released immediately.
    """
    spark = df.sparkSession
    cleanup_stack = _STAGED_WRITES.working_tables.get()
    path = (
        cleanup_stack.enter_context(scratch_folder(spark, label))
        if cleanup_stack
        else new_shared_path(spark, label)
    )
    with _STAGED_WRITES.releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute`` with :func:`stage`, then delete its intermediate staged tables."""
    with ExitStack() as cleanup_stack:
        token = _STAGED_WRITES.working_tables.set(cleanup_stack)
        try:
            result = compute()
        finally:
            _STAGED_WRITES.working_tables.reset(token)
        return stage(result, label)


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a fixed per-row overhead so that empty texts also count."""
    return docs.agg(_size()).first()[0] or 0


def count_partitions(total_size: float, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / partition_size))


def count_shuffle_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Return the partition count for a shuffle of ``n_bytes``, with at least one partition per core."""
    return max(
        spark.sparkContext.defaultParallelism, count_partitions(n_bytes, TASK_BYTES)
    )


def bisect_array(
    items: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count matches in an array of ``size`` items by binary search. ``predicate`` must hold only for a prefix."""
    steps = array(
        *[lit(1 << bit) for bit in reversed(range(max(size, 1).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(predicate(get(items, n + step - 1)), n + step).otherwise(
            n
        ),
    )


def _size() -> Column:
    return F.sum(octet_length(text_or_empty()).cast("long") + _ROW_BYTES)
