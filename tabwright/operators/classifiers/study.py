"""Hyperparameter search: fit a model family over a grid, score all models in one scan and select the best."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabwright.functions.columns import quoted
from tabwright.operators.choosing import MIN_GAIN, select_best_index
from tabwright.operators.classifiers.model import ModelFamily, Model, Hyperparameters
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.metrics import (
    BINARY_METRICS,
    averaged_metrics,
    binary_metrics,
    confusion_counts,
    metric_column,
)
from tabwright.operators.sampling import TAG, TEST, TRAIN, folds
from tabwright.runtime import map_concurrently, materialize, small_table

COUNTS_SCHEMA = "tp long, fp long, fn long, tn long"
EVALUATION_SCHEMA = f"n long, {COUNTS_SCHEMA}, accuracy double, precision_score double, recall double, f1 double, auc_hard double"
VALIDATION_METRICS = ("accuracy", "weighted_precision", "weighted_recall")

Scores = Mapping[str, float]
_EMPTY_SCORES: Scores = dict.fromkeys(("n", "tp", "fp", "fn", "tn"), 0) | dict.fromkeys(
    BINARY_METRICS, 0.0
)
_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


def compute_confusion_counts(
    data: LabelledDataset, models: Sequence[Model], sets: Sequence[str]
) -> DataFrame:
    """Compute confusion counts per model and split. All models must come from the same fit."""
    eval_df = data.rows.where(col(TAG).isin(*sets))
    predictions_df = type(models[0]).predict_all(
        models, eval_df, data.id_column, sum(map(data.size, sets))
    )
    return confusion_counts(predictions_df, data.label, by=["model_no", TAG])


def evaluate(
    data: LabelledDataset, models: Sequence[Model], sets: Sequence[str] = (TRAIN, TEST)
) -> list[dict[str, Scores]]:
    """Compute confusion counts and binary metrics per model and split. All models must come from the same fit."""
    return scores_by_set(
        compute_confusion_counts(data, models, sets), len(models), sets
    )


def scores_by_set(
    counts_df: DataFrame, n_models: int, sets: Sequence[str] = (TRAIN, TEST)
) -> list[dict[str, Scores]]:
    """Convert confusion counts by ``model_no`` and split into the output format of :func:`evaluate`."""
    rows = binary_metrics(counts_df, ["model_no", TAG]).collect()
    score_lookup = {
        (row.model_no, row[TAG]): {name: row[name] for name in _EMPTY_SCORES}
        for row in rows
    }
    return [
        {tag: score_lookup.get((model_no, tag), _EMPTY_SCORES) for tag in sets}
        for model_no in range(n_models)
    ]


def hyperparameter_table(
    spark: SparkSession, rows: Sequence[tuple[Mapping, Mapping]], metrics_schema: str
) -> DataFrame:
    """Tabulate settings and metrics, one column per parameter. Unsupported or incompatible types become strings."""
    keys = list(dict.fromkeys(key for setting, _ in rows for key in setting))
    names = [getattr(key, "name", key) for key in keys]
    records = [dict(scores) for _, scores in rows]
    columns = []
    for key, name in zip(keys, names):
        name, values = name if names.count(name) == 1 else str(key), [
            setting.get(key) for setting, _ in rows
        ]
        types = {
            _SQL_TYPES.get(type(value), "string")
            for value in values
            if value is not None
        }
        sql_type = (
            "double"
            if types == {"int", "double"}
            else types.pop() if len(types) == 1 else "string"
        )
        columns.append(f"{quoted(name)} {sql_type}")
        for record, value in zip(records, values):
            record[name] = (
                str(value) if sql_type == "string" and value is not None else value
            )
    return small_table(spark, records, ", ".join([*columns, metrics_schema]))


@dataclass(frozen=True)
class HoldoutSearch:
    """Grid search models and their scores per split. ``best`` is the index of the best model, if there is one.

    Model selection uses the rows tagged Test. For an unbiased final score, tag a validation set as Test
    here and evaluate the selected model on separate data.
    """

    data: LabelledDataset
    settings: Sequence[Hyperparameters]
    models: Sequence[Model]
    scores: Sequence[Mapping[str, Scores]]
    best: int | None

    @classmethod
    def run(
        cls,
        data: LabelledDataset,
        family: ModelFamily,
        settings: Sequence[Hyperparameters],
        metric: str = "f1",
        *,
        sets: Sequence[str] = (TRAIN, TEST),
        min_gain: float = MIN_GAIN,
    ) -> HoldoutSearch:
        """Fit and score every setting. Replacing the current best requires an improvement above ``min_gain``."""
        metric = metric_column(metric)
        models = family(data, settings)
        scores = evaluate(data, models, sets)
        return cls(
            data,
            settings,
            models,
            scores,
            select_best_index([score[TEST][metric] for score in scores], min_gain),
        )

    @property
    def chosen(self) -> int:
        """The index of the best setting, or 0 if there is none."""
        return self.best or 0

    @property
    def model(self) -> Model:
        """The selected model."""
        return self.models[self.chosen]

    def along(self, param_name: str) -> list[int]:
        """Return the indices of the settings that match the selected one, ignoring ``param_name``."""
        fixed_params = {**self.settings[self.chosen], param_name: None}
        return [
            i
            for i, setting in enumerate(self.settings)
            if {**setting, param_name: None} == fixed_params
        ]

    def with_train_scores(self, indices: Sequence[int]) -> HoldoutSearch:
        """Add training scores for the models at ``indices``, for families where scoring all models is expensive."""
        train_scores = dict(
            zip(
                indices, evaluate(self.data, [self.models[i] for i in indices], [TRAIN])
            )
        )
        return replace(
            self,
            scores=[
                {**score, **train_scores.get(i, {})}
                for i, score in enumerate(self.scores)
            ],
        )

    def summary(self) -> DataFrame:
        """Return one row per setting with split sizes, test confusion counts and F1, training F1 and ``is_best``."""
        rows = [
            {
                **score[TEST],
                "n_train": self.data.size(TRAIN),
                "n_test": score[TEST]["n"],
                "n_positive": score[TEST]["tp"] + score[TEST]["fn"],
                "train_f1": score.get(TRAIN, {}).get("f1"),
                "is_best": i == self.best,
            }
            for i, score in enumerate(self.scores)
        ]
        metrics_schema = f"n_train long, n_test long, n_positive long, {COUNTS_SCHEMA}, f1 double, train_f1 double"
        return self._table(list(zip(self.settings, rows)), metrics_schema)

    def evaluation(self, indices: Sequence[int] | None = None) -> DataFrame:
        """Return confusion counts and binary metrics per split for the settings at ``indices`` (default: all)."""
        rows = [
            (self.settings[i], {TAG: tag, **score, "is_best": i == self.best})
            for i in (range(len(self.settings)) if indices is None else indices)
            for tag, score in self.scores[i].items()
        ]
        return self._table(rows, f"{TAG} string, {EVALUATION_SCHEMA}")

    def _table(
        self, rows: Sequence[tuple[Hyperparameters, Mapping]], metrics_schema: str
    ) -> DataFrame:
        return hyperparameter_table(
            self.data.rows.sparkSession, rows, f"{metrics_schema}, is_best boolean"
        )


@dataclass(frozen=True)
class CrossValidationResult:
    """A model family's mean validation scores per setting, and the test scores of the refitted best model."""

    settings: Sequence[Hyperparameters]
    validation: Sequence[Scores]
    best: int
    holdout: Scores

    def validation_table(self, spark: SparkSession) -> DataFrame:
        """Return the mean validation scores, one row per setting."""
        rows = [
            {"params": json.dumps(setting), **scores}
            for setting, scores in zip(self.settings, self.validation)
        ]
        return small_table(
            spark,
            rows,
            "params string, "
            + ", ".join(f"{name} double" for name in VALIDATION_METRICS),
        )


def cross_validate(
    data: LabelledDataset,
    grids: Mapping[str, tuple[ModelFamily, Sequence[Hyperparameters]]],
    n_folds: int = 3,
) -> dict[str, CrossValidationResult]:
    """Tune each family by mean accuracy on shared stratified training folds. Ties select the first setting."""
    spark = data.rows.sparkSession
    train_df = data.require_classes().train
    folds_df = materialize(
        train_df.withColumn(
            "_fold", folds(train_df, data.id_column, n_folds, by=data.label)
        )
    )
    splits = [
        data.with_rows(
            folds_df.withColumn(TAG, when(col("_fold") == fold, TEST).otherwise(TRAIN))
        )
        for fold in range(n_folds)
    ]

    def fit_and_score(
        split: LabelledDataset, family: ModelFamily, settings: Sequence[Hyperparameters]
    ) -> list[Scores]:
        rows = averaged_metrics(
            compute_confusion_counts(split, family(split, settings), [TEST]),
            ["model_no"],
        ).collect()
        return [row.asDict() for row in sorted(rows)]

    def run_grid_search(
        entry: tuple[ModelFamily, Sequence[Hyperparameters]],
    ) -> CrossValidationResult:
        family, settings = entry
        fold_scores = map_concurrently(
            spark, lambda split: fit_and_score(split, family, settings), splits
        )
        means = [
            {name: fmean(s[name] for s in scores) for name in VALIDATION_METRICS}
            for scores in zip(*fold_scores)
        ]
        best_idx = max(
            range(len(settings)), key=lambda i: round(means[i]["accuracy"], 12)
        )
        return CrossValidationResult(
            settings,
            means,
            best_idx,
            fit_and_score(data, family, [settings[best_idx]])[0],
        )

    return dict(zip(grids, map_concurrently(spark, run_grid_search, grids.values())))
