"""Base class and shared helpers for fitted classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import product
from typing import Any, Self, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, posexplode_outer

from tabwright.functions.arrays import apply_to_matrix
from tabwright.functions.columns import vector
from tabwright.operators.labelled import LabelledDataset

T = TypeVar("T")
Hyperparameters = Mapping[str, Any]


class Model(ABC):
    """A fitted classifier over named feature columns. Ties are broken by the smallest label."""

    features: Sequence[str]

    @classmethod
    @abstractmethod
    def predict_all(
        cls, models: Sequence[Self], df: DataFrame, id_column: str, n_rows: int
    ) -> DataFrame:
        """Apply models from the same fit, replacing the feature columns with ``model_no`` and ``prediction``."""

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return ``df`` with the feature columns replaced by this model's ``prediction``."""
        return self.predict_all([self], df, id_column, df.count()).drop("model_no")


ModelFamily = Callable[[LabelledDataset, Sequence[Hyperparameters]], Sequence[Model]]


def build_param_grid(**param_values: Iterable) -> list[Hyperparameters]:
    """Return the Cartesian product of the parameter values, with the first parameter varying slowest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def group_indices_by(
    items: Iterable[T], key: Callable[[T], Hashable]
) -> dict[Hashable, list[int]]:
    """Group item indices by key, for example to find the settings that can share one fit."""
    indices_by_key = defaultdict(list)
    for i, item in enumerate(items):
        indices_by_key[key(item)].append(i)
    return dict(indices_by_key)


def best_class_sql(scores: Mapping[int, str]) -> str:
    """Build SQL that selects the highest-scoring label, breaking ties by the smallest label."""
    entries = ", ".join(
        f"named_struct('score', {score}, 'rank', {-label})"
        for label, score in scores.items()
    )
    return f"-array_max(array({entries})).rank"


def with_predictions(
    df: DataFrame, features: Sequence[str], predictions: Column
) -> DataFrame:
    """Explode an array of per-model predictions into the output format of :meth:`Model.predict_all`."""
    return df.select("*", posexplode(predictions).alias("model_no", "prediction")).drop(
        *features
    )


def predict_in_batches(
    df: DataFrame, features: Sequence[str], predict: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Like :func:`with_predictions`, for models that SQL cannot express. ``predict`` returns one column per model."""
    scored_df = df.withColumn(
        "_predictions", apply_to_matrix(predict, vector(features), "array<int>")
    )
    # posexplode_outer stops Spark from inferring a non-empty filter, which would evaluate the models twice.
    exploded_df = scored_df.select(
        "*", posexplode_outer("_predictions").alias("model_no", "prediction")
    )
    return exploded_df.drop("_predictions", *features)
