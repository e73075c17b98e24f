"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from tabwright.functions.columns import column
from tabwright.runtime import materialize

BROADCAST_BYTES = 64 << 20
SALT_BUCKETS = 1024
_ROW_OVERHEAD_BYTES = 64


def stack(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables with the same columns, recording each row's source table name in ``source_col``."""
    return union_all(
        [
            table.select(lit(name).alias(source_col), "*")
            for name, table in tables.items()
        ]
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def align_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, dropping the right side's key columns."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed lookup table with one row per key. ``is_small`` indicates whether it can be broadcast."""

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], broadcast_bytes: int | None = None
    ) -> LookupTable:
        """Materialize the table and check its estimated size against the broadcast threshold."""
        table = materialize(table)
        threshold = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        row_bytes = _size_in_bytes(struct("*"), table.schema) + _ROW_OVERHEAD_BYTES
        return cls(
            table, keys, (table.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold
        )

    def join(
        self, rows: DataFrame, defaults: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Left-join the lookup table to ``rows``, using ``defaults`` for unmatched keys and other nulls.

        Small tables are broadcast; otherwise hot keys are salted.
        """
        if self.is_small:
            joined = align_join(rows, broadcast(self.table), self.keys)
        else:
            joined = _salted_join(rows, self.table, self.keys)
        return joined.withColumns(
            {
                name: coalesce(column(name), lit(x))
                for name, x in (defaults or {}).items()
            }
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join ``table`` to ``rows`` through a single-use :class:`LookupTable`."""
    return LookupTable.of(table, keys).join(rows, defaults)


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_size_in_bytes(value[field.name], field.dataType) for field in data_type),
            lit(16),
        )
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda element: _size_in_bytes(element, data_type.elementType)
        )
        return coalesce(
            aggregate(sizes, lit(16), lambda total, size: total + size), lit(8)
        )
    if isinstance(data_type, NumericType | BooleanType):
        return lit(8)
    return coalesce(octet_length(value.cast("string")), lit(0)) + 16


def _salted_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_fraction = count("*") / max(rows.count(), 1)
    salt_counts = rows.groupBy(*map(column, keys)).agg(
        ceil(row_fraction * SALT_BUCKETS).alias("_salts")
    )
    # Safe to broadcast: fewer than SALT_BUCKETS keys can each hold more than 1 / SALT_BUCKETS of the rows.
    hot_keys = broadcast(materialize(salt_counts.where(col("_salts") > 1)))
    n_salts = coalesce("_salts", lit(1))
    hashable_cols = [
        column(name) for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    salted = align_join(rows, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(*hashable_cols), n_salts)
    )
    replicated = align_join(table, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return align_join(
        salted.drop("_salts"), replicated.drop("_salts").hint("merge"), [*keys, "_salt"]
    ).drop("_salt")
