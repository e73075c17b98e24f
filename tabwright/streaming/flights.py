"""Streaming scoring and data quality monitoring for flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc, try_divide

from tabwright.functions.columns import nan_to_null, null_count
from tabwright.operators.classifiers.bayes import fit_bayes
from tabwright.operators.classifiers.storage import MANIFEST, load_model, save_model
from tabwright.operators.sampling import TAG, TEST
from tabwright.plans.datasets import flight_cases
from tabwright.sources.files import read_table
from tabwright.sources.output import Output
from tabwright.streaming.feeds import PERIOD, read_table_as_stream
from tabwright.streaming.views import KeyedView

_QUALITY_COUNTS = {
    "n": "count(*)",
    "n_labelled": "count(cancelled)",
    "n_cancelled": "count_if(cancelled)",
    "missing_cells": "sum(gaps)",
    "incomplete_rows": "count_if(gaps > 0)",
}


class DailyQuality(KeyedView):
    """Quality metrics per flight date and airline, partitioned by month. State holds five running counts per key."""

    name, keys = "quality", "flight_date date, airline string"
    values = "n long, n_labelled long, n_cancelled long, cancelled_share double, missing_cells long, incomplete_rows long"

    @staticmethod
    def resolve(df: DataFrame) -> DataFrame:
        valid_df = nan_to_null(df.dropna(subset=["flight_date", "airline"]))
        enriched_df = valid_df.withColumns(
            {
                "gaps": null_count(valid_df.columns),
                PERIOD: trunc("flight_date", "month"),
            }
        )
        agg_exprs = [expr(f"{sql} AS {name}") for name, sql in _QUALITY_COUNTS.items()]
        counts_df = enriched_df.groupBy(PERIOD, "flight_date", "airline").agg(
            *agg_exprs
        )
        return counts_df.withColumn(
            "cancelled_share", try_divide("n_cancelled", "n_labelled")
        )


def stream_daily_flight_quality(
    spark: SparkSession, source: str, output_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain daily quality metrics per airline from the flight stream: volume, class balance and missing values."""
    output = Output.of(spark, output_dir, "stream_daily_flight_quality")
    return DailyQuality(output).follow(
        read_table_as_stream(spark, source, "flights", "flight_id", output, batches)
    )


def score_arrivals(features_df: DataFrame, output: Output) -> DataFrame:
    """Score new records with the model saved in ``output``, append them exactly once, and return all scores so far."""
    scores_df = (
        load_model(output.below("model"))
        .score(features_df)
        .select("case_id", "cancelled", "probability", "prediction")
    )
    writer = scores_df.writeStream.format("parquet").option(
        "checkpointLocation", output.path("progress")
    )
    writer.trigger(availableNow=True).start(
        output.path("scores.parquet")
    ).awaitTermination()
    return read_table(output.spark, output.path("scores.parquet"), scores_df.schema)


def stream_score_cancellations(
    spark: SparkSession, source: str, output_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Fit and save naive Bayes on the Train flights, then score the Test flights as they arrive."""
    output = Output.of(spark, output_dir, "stream_score_cancellations")
    if not output.below("model").has(MANIFEST):
        save_model(
            fit_bayes(flight_cases(spark, source), [{"variant": "gaussian"}])[0],
            output.below("model"),
        )
    features_df = read_table_as_stream(
        spark, source, "flight_features", "case_id", output, batches
    )
    return score_arrivals(features_df.where(col(TAG) == TEST), output)
