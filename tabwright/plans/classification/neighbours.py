"""Nearest-neighbour joins from test flights to training flights on standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.neighbours import join
from tabwright.operators.neighbours.inverted_file import PROBES, InvertedFileIndex
from tabwright.operators.sampling import TEST, TRAIN
from tabwright.operators.scaling import standard_scale
from tabwright.plans.classification.studies import METRICS
from tabwright.plans.datasets import flight_cases


def knn_join(
    spark: SparkSession, source: str, *, k: int = 5, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Find the exact ``k`` nearest training samples for each test sample and distance metric."""
    data = standard_scale(flight_cases(spark, source))
    knn_df = join.knn_join(
        *_select_test_train_points(data),
        k,
        metrics,
        sizes=(data.size(TEST), data.size(TRAIN)),
    )
    return knn_df.selectExpr(
        "*", "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        f"id AS {data.id_column}",
        "metric",
        "place + 1 AS rank_no",
        "neighbour.id AS neighbour_id",
        "neighbour.distance AS neighbour_distance",
    )


def approx_knn_join(
    spark: SparkSession, source: str, *, k: int = 5, probes: int = PROBES
) -> DataFrame:
    """Find the approximate ``k`` nearest training samples for each test sample using an inverted file index.

    Only the nearest clusters are probed, which keeps the cost per query roughly constant.
    """
    data = standard_scale(flight_cases(spark, source))
    test_df, train_df = _select_test_train_points(data)
    knn_df = InvertedFileIndex.of(train_df, k).search(test_df, probes)
    return knn_df.withColumnsRenamed(
        {"id": data.id_column, "distance": "neighbour_distance"}
    )


def _select_test_train_points(data: LabelledDataset) -> list[DataFrame]:
    point_cols = [col(data.id_column).alias("id"), data.vector.alias("vector")]
    return [data.test.select(point_cols), data.train.select(point_cols)]
