"""Line-by-line CSV validation that flags malformed lines without affecting adjacent records.

A line table has the columns ``line_id``, ``file_name``, ``line_no`` (0 is the header) and ``line_text``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    when,
)
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StructType

from tabwright.functions.columns import column
from tabwright.functions.text import csv_fields, parse_strictly, unquote
from tabwright.operators.ordering import number_rows

# Candidate types from narrowest to widest; columns that match none fall back to string.
_INFERRED_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


def number_lines(text_lines: DataFrame) -> DataFrame:
    """Build a line table from the output of :func:`tabwright.sources.files.read_text_lines`."""
    numbered_df = number_rows(
        text_lines, ["file_name"], ["split_start", "serial"], "line_no"
    )
    return numbered_df.select(
        col("serial").alias("line_id"), "file_name", "line_no", "line_text"
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines, and split the remaining lines into ``_fields``."""
    data_df = lines.where((col("line_no") != 0) & (col("line_text") != ""))
    # A generator is evaluated once; a projection would be inlined into every filter that references it.
    return data_df.withColumn("_fields", explode(array(csv_fields(col("line_text")))))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines against a schema, adding its columns and a validation ``status``.

    ``bad_shape`` means malformed quoting or an incorrect field count; ``bad_value`` means a field cannot be
    parsed as its declared type. The parsed columns are null unless the status is ``ok``.
    """
    raw_cols = {f"_text_{i}": unquote(get("_fields", i)) for i in range(len(schema))}
    parsed_cols = {
        field.name: parse_strictly(col(raw), field.dataType)
        for raw, field in zip(raw_cols, schema)
    }
    has_valid_types = reduce(
        and_,
        [
            col(raw).isNull() | column(name).isNotNull()
            for raw, name in zip(raw_cols, parsed_cols)
        ],
    )
    has_valid_shape = array_size("_fields").eqNullSafe(len(schema))
    status = (
        when(~has_valid_shape, "bad_shape")
        .when(has_valid_types, "ok")
        .otherwise("bad_value")
    )
    validated_df = (
        _data_lines(lines)
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .withColumn("status", status)
    )
    output_cols = [
        when(col("status") == "ok", column(name)).alias(name) for name in parsed_cols
    ]
    return validated_df.select(*lines.columns, "status", *output_cols)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, using all lines whose field count matches the header's.

    Lines are aggregated by file and field count first, so headers are joined to aggregates rather than raw lines.
    """
    value = col("value")
    field_count = array_size("_fields").alias("width")
    fields_df = _data_lines(lines).select(
        "file_name", field_count, posexplode("_fields").alias("position", "field")
    )
    type_checks = [
        bool_and(value.isNull() | parse_strictly(value, data_type).isNotNull()).alias(
            name
        )
        for name, data_type in _INFERRED_TYPES.items()
    ]
    grouped = fields_df.withColumn("value", unquote(col("field"))).groupBy(
        "file_name", "width", "position"
    )
    stats_df = grouped.agg(
        count(value).alias("n_values"),
        count_if(value.isNull()).alias("n_empty"),
        *type_checks,
    )

    headers_by_file = lines.where(col("line_no") == 0).groupBy("file_name")
    headers_df = headers_by_file.agg(
        csv_fields(nullif(min_by("line_text", "line_id"), lit(""))).alias("_fields")
    )
    header_fields_df = headers_df.select(
        "file_name", field_count, posexplode("_fields").alias("position", "field")
    )

    n_values = coalesce("n_values", lit(0))
    matching_types = [when(col(name), name) for name in _INFERRED_TYPES]
    return header_fields_df.join(
        stats_df, ["file_name", "width", "position"], "left"
    ).select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        coalesce(unquote(col("field")), lit("")).alias("column_name"),
        coalesce(when(n_values == 0, "empty"), *matching_types, lit("string")).alias(
            "inferred_type"
        ),
        n_values.alias("n_values"),
        coalesce("n_empty", lit(0)).alias("n_empty"),
    )
