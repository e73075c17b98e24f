"""Column definitions and loaders for the road crash, flight and traffic count datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.balancing import undersample
from tabwright.operators.cleaning import drop_columns
from tabwright.operators.labelled import LabelledDataset, PreparationStep
from tabwright.operators.series.frame import Series, latest_versions
from tabwright.sources.tables import load

RAW_IDS = {"crashes": "crash_id", "flights": "flight_id"}

# Label encoding for crash outcomes.
CRASH_LABELS = {"NO INJURY / DRIVE AWAY": 0, "INJURY AND / OR TOW DUE TO CRASH": 1}
# Categorical columns describing crash conditions.
CRASH_CONDITIONS = (
    "traffic_control_device",
    "weather_condition",
    "lighting_condition",
    "first_crash_type",
    "trafficway_type",
    "alignment",
    "roadway_surface_cond",
    "road_defect",
)
CRASH_INJURIES = (
    "injuries_total",
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "injuries_reported_not_evident",
    "injuries_no_indication",
)
# Recorded after the crash, so using these columns as features causes target leakage.
CRASH_POST_EVENT = ("damage", "most_severe_injury", *CRASH_INJURIES)
# The period of each cyclic crash column.
CRASH_CYCLES = {"crash_hour": 24, "crash_day_of_week": 7, "crash_month": 12}

# Available only after the flight has been completed or cancelled.
FLIGHT_POST_EVENT = (
    "diverted",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "air_time",
    "wheels_on",
    "taxi_in",
    "arr_time",
    "arr_delay",
    "actual_elapsed_time",
)
# The period of each cyclic flight column; clock times are encoded as HHMM.
FLIGHT_CYCLES = {
    "flight_month": 12,
    "day_of_week": 7,
    "day_of_month": 31,
    "crs_dep_time": 2400,
    "crs_arr_time": 2400,
}

COUNTER = ("counter_id",)
# Vehicle counts per 15-minute interval; the first column is the forecast target.
COUNTS = ("total", "car_count", "bike_count", "bus_count", "truck_count")
TOTAL = COUNTS[:1]
READING_SECONDS = 900


def crash_cases(spark: SparkSession, source: str) -> LabelledDataset:
    """Load the numeric crash feature table; label 1 indicates an injury or a tow."""
    return LabelledDataset.of(
        load(spark, source, "crash_features"), "crash_type_enc", "case_id"
    )


def flight_cases(spark: SparkSession, source: str) -> LabelledDataset:
    """Load the numeric flight feature table; label 1 indicates a cancellation.

    Also accepts newly encoded flights, which are keyed by ``flight_id`` instead of ``case_id``.
    """
    df = load(spark, source, "flight_features")
    return LabelledDataset.of(
        df, "cancelled", "case_id" if "case_id" in df.columns else RAW_IDS["flights"]
    )


def modelling_tables(spark: SparkSession, source: str) -> dict[str, LabelledDataset]:
    """Load the crash and flight feature tables, keyed by dataset name."""
    return {
        "crashes": crash_cases(spark, source),
        "flights": flight_cases(spark, source),
    }


def study_cases(
    spark: SparkSession, source: str, dataset: str, scale: PreparationStep | None = None
) -> LabelledDataset:
    """Load a feature table for a study, optionally scaled. Flights are undersampled because cancellations are rare."""
    if dataset not in RAW_IDS:
        raise ValueError(f"Unknown data set {dataset!r}; choose from {list(RAW_IDS)}.")
    data = (
        crash_cases(spark, source)
        if dataset == "crashes"
        else flight_cases(spark, source)
    )
    data = scale(data) if scale else data
    return data if dataset == "crashes" else undersample(data)


def raw_variables(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    """Load a raw table and drop its ID column."""
    return drop_columns(load(spark, source, dataset), RAW_IDS.values())


def load_current_readings(
    spark: SparkSession, source: str, values: Sequence[str] = COUNTS
) -> DataFrame:
    """Load the latest reading per counter and interval, dropping superseded versions and duplicates."""
    readings_df = load(spark, source, "counter_readings", declared=True).select(
        *COUNTER, "ts", "reading_id", *values
    )
    return latest_versions(readings_df, [*COUNTER, "ts"], "reading_id").drop(
        "reading_id"
    )


def traffic_series(
    spark: SparkSession, source: str, values: Sequence[str] = TOTAL
) -> Series:
    """Load one series per counter from the latest version of each reading, excluding rows missing any ``values``."""
    return Series.of(
        load(spark, source, "counter_readings", declared=True),
        COUNTER,
        values,
        version="reading_id",
    )
