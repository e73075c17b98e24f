"""Export intermediate tables as CSV for downstream pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tabwright.functions.columns import column, melt_numeric, name_at, numeric_columns
from tabwright.operators.cleaning import clean_for_classification
from tabwright.operators.joins import stack
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.profiling import shape
from tabwright.operators.sampling import TAG
from tabwright.plans.datasets import modelling_tables
from tabwright.runtime import map_concurrently
from tabwright.sources.output import Output
from tabwright.sources.tables import load


def clean_crashes_baseline(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    target: str = "crash_type",
) -> DataFrame:
    """Drop empty columns and incomplete rows, label-encode the target and save the numeric columns.

    The result has a fixed schema: numeric columns that were dropped as empty are restored as nulls.
    """
    output = Output.of(spark, output_dir, "clean_crashes_baseline")
    crashes = load(spark, source, "crashes")
    cleaned = output.keep("cleaned.csv", clean_for_classification(crashes, target))
    output.report(
        "report.json",
        {
            "before": shape(crashes),
            "after": shape(cleaned),
            "kept_columns": cleaned.columns,
        },
    )
    numeric = numeric_columns(crashes)
    types = {
        name: dtype if name in numeric else "int"
        for name, dtype in crashes.dtypes
        if name in (target, *numeric)
    }
    return cleaned.select(
        [
            (
                column(name)
                if name in cleaned.columns
                else lit(None).cast(dtype).alias(name)
            )
            for name, dtype in types.items()
        ]
    )


def split_tagged_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write each modelling table as train and test files, read both back and return summary statistics."""
    output = Output.of(spark, output_dir, "split_tagged_table")
    tables = modelling_tables(spark, source)

    def export_and_summarise(name: str) -> DataFrame:
        data = tables[name]
        table_output = output.below(name)
        train = table_output.keep("train.csv", data.train.drop(TAG))
        test = table_output.keep("test.csv", data.test.drop(TAG))
        loaded = LabelledDataset.of_sets(train, test, data.label, data.id_column)
        table_output.report(
            "layout.json",
            {"features": loaded.features, "train_labels": list(loaded.class_sizes())},
        )
        melted = melt_numeric(loaded.rows, loaded.features, [TAG, loaded.label])
        groups = melted.groupBy(
            TAG, column(loaded.label).alias("class_value"), "variable"
        )
        return groups.agg(
            name_at(loaded.features).alias("feature"),
            (col("variable") + 1).alias("feature_no"),
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
        ).drop("variable")

    return stack(
        dict(zip(tables, map_concurrently(spark, export_and_summarise, tables))),
        "dataset",
    )
