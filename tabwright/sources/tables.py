"""Input table paths, and declared schemas for tables ingested from raw files or streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.files import read_table

_COUNTS = (
    "total long, car_count long, bike_count long, bus_count long, truck_count long"
)

SCHEMAS = {
    "count_sheets": f"sheet_id long, row_no int, day_of_month int, clock_text string, {_COUNTS}",
    "counter_readings": f"reading_id long, counter_id long, ts timestamp_ntz, received_at timestamp_ntz, {_COUNTS}",
    "flights": """
        flight_id long, flight_date date, airline string, origin string, dest string, origin_city_name string,
        origin_state_name string, tail_number string, cancelled boolean, diverted boolean, flight_year int,
        flight_quarter int, flight_month int, day_of_month int, day_of_week int, crs_dep_time int, crs_arr_time int,
        crs_elapsed_time double, distance double, dep_time double, dep_delay double, taxi_out double,
        wheels_off double, air_time double, wheels_on double, taxi_in double, arr_time double, arr_delay double,
        actual_elapsed_time double
    """,
    "flight_features": """
        case_id long, set_tag string, cancelled int, airline_enc double, origin_enc double, dest_enc double,
        crs_elapsed_time double, distance double, route_enc double, hub_airline_enc double,
        flight_month_sin double, flight_month_cos double, day_of_week_sin double, day_of_week_cos double,
        day_of_month_sin double, day_of_month_cos double, crs_dep_time_sin double, crs_dep_time_cos double,
        crs_arr_time_sin double, crs_arr_time_cos double
    """,
}

# Fields of a flight export record, in file order.
FLIGHT_EXPORT_SCHEMA = """
    flight_date date, airline string, origin string, dest string, origin_city_name string, cancelled boolean,
    crs_dep_time int, crs_arr_time int, crs_elapsed_time double, distance double, dep_delay double
"""


def table_path(source: str, name: str) -> str:
    """Return ``source`` if it ends in ``.parquet`` or ``.csv``, otherwise ``<source>/<name>.parquet``."""
    source = str(source).rstrip("/")
    return (
        source if source.endswith((".parquet", ".csv")) else f"{source}/{name}.parquet"
    )


def load(
    spark: SparkSession, source: str, name: str, declared: bool = False
) -> DataFrame:
    """Read an input table, using its schema from ``SCHEMAS`` if ``declared`` is true and inferring it otherwise."""
    return read_table(
        spark, table_path(source, name), SCHEMAS[name] if declared else None
    )
