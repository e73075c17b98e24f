"""Ingest flight CSV exports. ``source`` contains a table of raw lines, or is a path or glob ending in ``.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.csv_lines import infer_types, number_lines, parse_lines
from tabwright.runtime import materialize
from tabwright.sources.files import is_parquet, read_table, read_text_lines
from tabwright.sources.output import Output
from tabwright.sources.tables import FLIGHT_EXPORT_SCHEMA, table_path


def ingest_flight_csv(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed table, quarantine malformed lines and return every line's parse status."""
    schema = StructType.fromDDL(FLIGHT_EXPORT_SCHEMA)
    parsed = materialize(parse_lines(_read_export_lines(spark, source), schema))
    Output.of(spark, output_dir, "ingest_flight_csv").write(
        {
            "flights.parquet": parsed.where("status = 'ok'").select(
                "line_id", *schema.names
            ),
            "quarantine.parquet": parsed.where("status != 'ok'").select(
                "file_name", "line_no", "status", "line_text"
            ),
        }
    )
    return parsed.select("line_id", "file_name", "status", *schema.names)


def infer_csv_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each export's column types from all its lines to detect schema mismatches between files."""
    return infer_types(_read_export_lines(spark, source))


def _read_export_lines(spark: SparkSession, source: str) -> DataFrame:
    path = table_path(source, "flight_csv")
    return (
        read_table(spark, path)
        if is_parquet(path)
        else number_lines(read_text_lines(spark, path))
    )
