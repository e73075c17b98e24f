"""One-hot encoding for variables of any cardinality, using a distributed vocabulary and sparse vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    col,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from tabwright.functions.columns import column, float_columns, alias_columns
from tabwright.operators.joins import LookupTable, union_all
from tabwright.operators.ordering import number_rows
from tabwright.runtime import map_concurrently, materialize
from tabwright.sources.files import read_table
from tabwright.sources.output import Output

_LEVELS = "levels.parquet"
_MANIFEST = "vocabulary.json"


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of ``size`` indicators, each with its ``position``, ``variable`` and ``level`` in ``levels``.

    A variable is a single column or a feature cross, and a level is an array of its column values as strings.
    A variable is missing if any of its columns is. Missing, dropped and unseen values set no indicator.
    """

    variables: Mapping[str, Sequence[str]]
    levels: DataFrame
    size: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        variables: Mapping[str, Sequence[str]],
        drop: str = "if_binary",
    ) -> Vocabulary:
        """Index all levels by variable, then by sorted column values. Only level counts are collected to the driver.

        ``drop`` omits the first level of every variable (``first``) or of binary variables only (``if_binary``).
        """
        if drop not in ("first", "if_binary"):
            raise ValueError(f"Unknown drop policy {drop!r}.")

        def index_levels(name: str) -> tuple[DataFrame, int]:
            part_cols = [f"part_{i}" for i in range(len(variables[name]))]
            distinct_values = (
                df.select(*map(column, variables[name]))
                .toDF(*part_cols)
                .dropna()
                .distinct()
            )
            levels = number_rows(
                distinct_values.withColumn("variable", lit(name)),
                ["variable"],
                part_cols,
                "place",
            )
            return (
                levels.select(
                    "place", "variable", _level(levels, part_cols).alias("level")
                ),
                levels.count(),
            )

        tables, size = [], 0
        for levels, n_levels in map_concurrently(
            df.sparkSession, index_levels, variables
        ):
            n_dropped = min(int(drop == "first" or n_levels == 2), n_levels)
            position = (col("place") + size - n_dropped).cast("int").alias("position")
            tables.append(
                levels.where(col("place") >= n_dropped).select(
                    position, "variable", "level"
                )
            )
            size += n_levels - n_dropped
        return cls(variables, union_all(tables), size)

    def save(self, output: Output) -> None:
        """Write the levels, then the manifest."""
        output.write({_LEVELS: self.levels})
        output.report(_MANIFEST, {"variables": self.variables, "size": self.size})

    @classmethod
    def load(cls, output: Output) -> Vocabulary:
        """Load a vocabulary written by :meth:`save`."""
        return cls(
            levels=read_table(output.spark, output.path(_LEVELS)),
            **output.read_report(_MANIFEST),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's active indicators as sorted ``positions`` and as a sparse vector, ``indicators``.

        Each variable takes one join: a broadcast join if its levels fit the size threshold, otherwise a salted join.
        """

        def build_lookup(name: str) -> LookupTable:
            levels = self.levels.where(col("variable") == name)
            return LookupTable.of(
                levels.selectExpr("level AS _level", "position AS _position"),
                ["_level"],
            )

        encoded = df.withColumn("_found", array().cast("array<int>"))
        for columns, lookup in zip(
            self.variables.values(),
            map_concurrently(df.sparkSession, build_lookup, self.variables),
        ):
            encoded = encoded.withColumn("_level", _level(df, columns))
            encoded = lookup.join(encoded if lookup.is_small else materialize(encoded))
            encoded = encoded.withColumn(
                "_found", array_append("_found", col("_position"))
            ).drop("_level", "_position")
        encoded = encoded.withColumn("positions", array_compact("_found")).drop(
            "_found"
        )
        metadata = {"ml_attr": {"num_attrs": self.size}}
        return encoded.withColumn(
            "indicators", sparse_indicator_vector(col("positions"), self.size)
        ).withMetadata("indicators", metadata)


def sparse_indicator_vector(positions: Column, size: int) -> Column:
    """Build a sparse MLlib vector with ones at ``positions``, which must be in ascending order.

    Uses Spark's JSON parser to avoid a Python UDF.
    """
    ones = array_repeat(lit(1.0), F.size(positions))
    vector = struct(
        *alias_columns(
            {"type": lit(0), "size": lit(size), "indices": positions, "values": ones}
        )
    )
    schema = StructType([StructField("flags", VectorUDT())])
    return from_json(to_json(struct(vector.alias("flags"))), schema)["flags"]


def _level(df: DataFrame, columns: Sequence[str]) -> Column:
    # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
    values = (
        column(name) + 0 if name in float_columns(df) else column(name)
        for name in columns
    )
    return array(*(value.cast("string") for value in values))
