"""k-nearest neighbours classification. A single join at the largest k is reused for all smaller values of k."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    col,
    size,
    struct,
    transform,
)

from tabwright.functions.columns import column, alias_columns, vector
from tabwright.operators.classifiers.model import Model, Hyperparameters
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.neighbours.join import knn_join
from tabwright.operators.sampling import TRAIN


@dataclass(frozen=True)
class KnnModel(Model):
    """Predicts by unweighted vote of the ``k`` nearest ``(id, vector, label)`` rows in ``pool``."""

    features: Sequence[str]
    pool: DataFrame
    pool_size: int
    metric: str
    k: int

    @classmethod
    def predict_all(
        cls, models: Sequence[Self], df: DataFrame, id_column: str, n_rows: int
    ) -> DataFrame:
        features = models[0].features
        pool = models[0].pool
        passthrough = struct(
            *[column(name) for name in df.columns if name not in features]
        )
        query_df = df.select(
            column(id_column).alias("id"),
            vector(features).alias("vector"),
            passthrough.alias("row"),
        )
        max_k = max(model.k for model in models)
        metrics = sorted({model.metric for model in models})
        neighbours_df = knn_join(
            query_df, pool, max_k, metrics, sizes=(n_rows, models[0].pool_size)
        )
        settings_sql = ", ".join(
            f"({i}, '{model.metric}', {model.k})" for i, model in enumerate(models)
        )
        labels_df = neighbours_df.selectExpr(
            "row",
            "metric",
            "neighbours.label AS labels",
            f"inline(array({settings_sql})) AS (model_no, model_metric, k)",
        )
        prediction = majority_vote(F.slice("labels", 1, col("k")))
        return labels_df.where("metric = model_metric").select(
            "row.*", "model_no", prediction.alias("prediction")
        )


def majority_vote(labels: Column) -> Column:
    """Return the most frequent label in an array, breaking ties by the smallest label."""
    mismatch_counts = transform(
        array_distinct(labels),
        lambda label: struct(
            size(array_remove(labels, label)).alias("others"), label.alias("label")
        ),
    )
    return array_min(mismatch_counts)["label"]


def fit_knn(
    data: LabelledDataset, settings: Sequence[Hyperparameters]
) -> list[KnnModel]:
    """Build one kNN model per setting. ``k`` is required and ``metric`` is optional."""
    projection = {
        "id": column(data.id_column),
        "vector": data.vector,
        "label": column(data.label),
    }
    pool = data.require_classes().train.select(alias_columns(projection))
    return [
        KnnModel(
            data.features, pool, data.size(TRAIN), s.get("metric", "euclidean"), s["k"]
        )
        for s in settings
    ]


def leave_one_out(pool: DataFrame, k: int, metric: str = "euclidean") -> DataFrame:
    """Predict each ``(id, vector, label)`` row from its ``k`` nearest other rows, dropping rows with no neighbours."""
    neighbours_df = knn_join(pool, pool, k, [metric], exclude_self=True)
    return neighbours_df.select(
        "id", "label", majority_vote(col("neighbours.label")).alias("prediction")
    ).dropna()
