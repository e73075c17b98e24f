"""Naive Bayes. A single aggregation fits all variants and smoothing values; predictions are SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, var_pop

from tabwright.functions.columns import (
    column,
    melt_numeric,
    quoted,
    sql_number,
    sql_sum,
)
from tabwright.operators.classifiers.model import (
    Model,
    Hyperparameters,
    best_class_sql,
    group_indices_by,
)
from tabwright.operators.joins import union_all
from tabwright.operators.labelled import LabelledDataset
from tabwright.runtime import spread

# Gaussian smoothing is a fraction of the largest feature variance; the other variants use additive smoothing.
DEFAULT_SMOOTHING = {"gaussian": 1e-9, "multinomial": 1.0, "bernoulli": 1.0}


@dataclass(frozen=True)
class ClassStats:
    """Training set statistics as ``(n_classes, n_features)`` matrices. Counts treat negative values as 0."""

    classes: Sequence[int]
    sizes: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    positive_sum: np.ndarray
    positive_rows: np.ndarray

    @classmethod
    def of(cls, data: LabelledDataset) -> ClassStats:
        """Compute per-class feature statistics from the training set."""
        sizes, value = data.class_sizes(), col("value")
        grouped = melt_numeric(data.train, data.features, [data.label]).groupBy(
            column(data.label), "variable"
        )
        stats_df = grouped.agg(
            avg(value),
            var_pop(value),
            F.sum(greatest(value, lit(0))),
            count_if(value > 0),
        )
        stats = np.zeros((len(sizes), len(data.features), 4))
        for label, feature_idx, *aggregates in stats_df.collect():
            stats[list(sizes).index(label), feature_idx] = aggregates
        return cls(
            list(sizes),
            np.array(list(sizes.values()), dtype=float),
            *stats.transpose(2, 0, 1),
        )

    @property
    def priors(self) -> np.ndarray:
        """The fraction of training rows in each class."""
        return self.sizes / self.sizes.sum()

    @property
    def largest_variance(self) -> float:
        """The largest population variance of any feature over the whole training set."""
        return (
            self.priors @ (self.variance + (self.mean - self.priors @ self.mean) ** 2)
        ).max()


@dataclass(frozen=True)
class BayesModel(Model):
    """A ``gaussian``, ``multinomial`` or ``bernoulli`` model with unsmoothed empirical class priors."""

    features: Sequence[str]
    stats: ClassStats
    variant: str
    smoothing: float

    @classmethod
    def predict_all(
        cls, models: Sequence[Self], df: DataFrame, id_column: str, n_rows: int
    ) -> DataFrame:
        df = spread(df, n_rows) if len(models) > len(DEFAULT_SMOOTHING) else df
        prediction_dfs = []
        for indices in group_indices_by(models, lambda model: model.variant).values():
            model = models[indices[0]]
            settings_sql = ", ".join(
                f"({i}, {sql_number(models[i].smoothing)})" for i in indices
            )
            # Inline a single smoothing value as a literal so Spark can constant-fold the logarithms.
            scores = model._log_joint(
                "_smoothing" if len(indices) > 1 else sql_number(model.smoothing)
            )
            exploded_df = df.selectExpr(
                "*", f"inline(array({settings_sql})) AS (model_no, _smoothing)"
            )
            prediction_dfs.append(
                exploded_df.withColumn("prediction", F.expr(best_class_sql(scores)))
            )
        return union_all(prediction_dfs).drop("_smoothing", *models[0].features)

    def score(self, df: DataFrame, positive: int = 1) -> DataFrame:
        """Add the posterior ``probability`` of the ``positive`` class and the ``prediction``. Supports streaming."""
        log_joint = self._log_joint(sql_number(self.smoothing))
        score_cols = {label: f"_log_joint_{i}" for i, label in enumerate(log_joint)}
        normalizer = sql_sum(
            f"exp({name} - {score_cols[positive]})" for name in score_cols.values()
        )
        scored_df = df.withColumns(
            {score_cols[label]: F.expr(expr) for label, expr in log_joint.items()}
        )
        scored_df = scored_df.selectExpr(
            "*",
            f"1 / {normalizer} AS probability",
            f"{best_class_sql(score_cols)} AS prediction",
        )
        return scored_df.drop(*score_cols.values())

    def _log_joint(self, smoothing: str) -> dict[int, str]:
        """Build SQL for each class's log prior plus log likelihood, up to a constant shared by all classes."""
        feature_cols = [quoted(name) for name in self.features]
        log_joint = {}
        for class_idx, (label, prior) in enumerate(
            zip(self.stats.classes, self.stats.priors)
        ):
            terms = _LOG_LIKELIHOODS[self.variant](
                self.stats, class_idx, feature_cols, smoothing
            )
            log_joint[label] = f"{sql_number(math.log(prior))} + {sql_sum(terms)}"
        return log_joint


def _gaussian_terms(
    stats: ClassStats, place: int, values: Sequence[str], smoothing: str
) -> Iterator[str]:
    epsilon = f"{smoothing} * {sql_number(stats.largest_variance)}"
    for x, mean, class_variance in zip(
        values, stats.mean[place], stats.variance[place]
    ):
        variance = f"{sql_number(class_variance)} + {epsilon}"
        yield f"-0.5D * (ln({variance}) + pow({x} - {sql_number(mean)}, 2) * pow({variance}, -1))"


def _multinomial_terms(
    stats: ClassStats, place: int, values: Sequence[str], smoothing: str
) -> Iterator[str]:
    total = (
        f"{sql_number(stats.positive_sum[place].sum())} + {len(values)} * {smoothing}"
    )
    for x, count in zip(values, stats.positive_sum[place]):
        yield f"greatest({x}, 0D) * ln(({sql_number(count)} + {smoothing}) / ({total}))"


def _bernoulli_terms(
    stats: ClassStats, place: int, values: Sequence[str], smoothing: str
) -> Iterator[str]:
    class_size = stats.sizes[place]
    for x, count in zip(values, stats.positive_rows[place]):
        yield f"IF({x} > 0, ln({sql_number(count)} + {smoothing}), ln({sql_number(class_size - count)} + {smoothing}))"
    yield f"-{len(values)} * ln({sql_number(class_size)} + 2 * {smoothing})"


_LOG_LIKELIHOODS = {
    "gaussian": _gaussian_terms,
    "multinomial": _multinomial_terms,
    "bernoulli": _bernoulli_terms,
}


def fit_bayes(
    data: LabelledDataset, settings: Sequence[Hyperparameters]
) -> list[BayesModel]:
    """Fit one naive Bayes model per setting. ``variant`` is required and ``smoothing`` is optional."""
    if unknown := {setting["variant"] for setting in settings} - set(DEFAULT_SMOOTHING):
        raise ValueError(f"Unknown naive Bayes variants {sorted(unknown)}.")
    stats = ClassStats.of(data.require_classes())
    return [
        BayesModel(
            data.features,
            stats,
            s["variant"],
            s.get("smoothing", DEFAULT_SMOOTHING[s["variant"]]),
        )
        for s in settings
    ]
