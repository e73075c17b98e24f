"""Holdout and cross-validated hyperparameter search for any estimator."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Any, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tabwright.functions.columns import column
from tabwright.operators.classifiers.model import ModelFamily, Model
from tabwright.operators.classifiers.study import (
    VALIDATION_METRICS,
    Scores,
    compute_confusion_counts,
)
from tabwright.operators.joins import union_all
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.metrics import averaged_metrics
from tabwright.operators.ordering import number_rows
from tabwright.operators.pipelines.stages import Stage, chain
from tabwright.operators.sampling import TAG, TEST, TRAIN
from tabwright.runtime import map_concurrently, materialize

# Values keyed by Param (as from ParamGridBuilder) or by name. A name resolves to the last stage with that parameter.
ParamSetting = Mapping[Param | str, Any]


@dataclass(frozen=True)
class FittedStages(Model):
    """A fitted pipeline over named feature columns, ending in a prediction stage."""

    features: Sequence[str]
    pipeline: PipelineModel

    @classmethod
    def predict_all(
        cls, models: Sequence[Self], rows: DataFrame, id_column: str, n_rows: int
    ) -> DataFrame:
        passthrough_columns = [
            column(name) for name in rows.columns if name not in models[0].features
        ]

        def predict(model_no: int) -> DataFrame:
            pipeline = models[model_no].pipeline
            return pipeline.transform(rows).select(
                *passthrough_columns,
                lit(model_no).alias("model_no"),
                prediction_column(pipeline),
            )

        return union_all([predict(model_no) for model_no in range(len(models))])


def prediction_column(pipeline: PipelineModel) -> Column:
    """Return the class predicted by the pipeline's last stage as an integer ``prediction`` column."""
    last_stage = pipeline.stages[-1]
    name = (
        last_stage.getOrDefault("predictionCol")
        if last_stage.hasParam("predictionCol")
        else "prediction"
    )
    return column(name).cast("int").alias("prediction")


def estimator_to_family(estimator: Stage) -> ModelFamily:
    """Wrap an estimator as a model family for ``HoldoutSearch`` and its overfitting curves.

    The parameter settings are fitted concurrently.
    """

    def fit(
        data: LabelledDataset, settings: Sequence[ParamSetting]
    ) -> list[FittedStages]:
        pipeline = chain(estimator, data.features, data.label)
        model_iter = pipeline.fitMultiple(
            data.require_classes().train,
            [_build_param_map(pipeline, setting) for setting in settings],
        )
        models = dict(
            map_concurrently(
                data.rows.sparkSession, lambda _: next(model_iter), settings
            )
        )
        return [FittedStages(data.features, models[i]) for i in range(len(settings))]

    return fit


def with_ordered_folds(data: LabelledDataset, n_folds: int) -> DataFrame:
    """Assign training rows a stratified ``fold`` by splitting each class, ordered by id, into equal-sized ranges."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    numbered = number_rows(
        data.train, [data.label], [column(data.id_column)], "_place", "_size"
    )
    return numbered.withColumn("fold", expr(f"int({n_folds} * _place div _size)")).drop(
        "_place", "_size"
    )


@dataclass(frozen=True)
class EstimatorSearch:
    """Per-fold scores for each setting, plus the ``best`` setting's ``model`` and its test scores.

    The model is refitted on the full training set.
    """

    folds: Sequence[Sequence[Scores]]
    best: int
    model: PipelineModel
    test: Scores

    @classmethod
    def run(
        cls,
        data: LabelledDataset,
        estimator: Stage,
        settings: Sequence[ParamSetting],
        n_folds: int = 3,
    ) -> Self:
        """Select the setting with the highest mean accuracy, rounded to nine decimals, taking the first on ties.

        Every stage is fitted without the validation fold to avoid leakage.
        """
        family = estimator_to_family(estimator)
        folds_df = materialize(with_ordered_folds(data.require_classes(), n_folds))

        def evaluate_fold(fold: int) -> list[Scores]:
            split = data.with_rows(
                folds_df.withColumn(
                    TAG, when(col("fold") == fold, TEST).otherwise(TRAIN)
                )
            )
            return _test_scores(split, family(split, settings))

        fold_scores = list(
            zip(*map_concurrently(folds_df.sparkSession, evaluate_fold, range(n_folds)))
        )
        best_idx = max(
            range(len(settings)),
            key=lambda i: round(
                fmean(scores["accuracy"] for scores in fold_scores[i]), 9
            ),
        )
        refitted = family(data, [settings[best_idx]])
        return cls(
            fold_scores, best_idx, refitted[0].pipeline, _test_scores(data, refitted)[0]
        )


def _test_scores(data: LabelledDataset, models: Sequence[Model]) -> list[Scores]:
    metrics_by_model = {
        row.model_no: row
        for row in averaged_metrics(
            compute_confusion_counts(data, models, [TEST]), ["model_no"]
        ).collect()
    }
    return [
        {
            "n": data.size(TEST),
            **{
                name: metrics_by_model[model_no][name] if metrics_by_model else 0.0
                for name in VALIDATION_METRICS
            },
        }
        for model_no in range(len(models))
    ]


def _build_param_map(pipeline: Pipeline, setting: ParamSetting) -> dict[Param, Any]:
    param_lookup = {
        key: param
        for stage in pipeline.getStages()
        for param in stage.params
        for key in (param, param.name)
    }
    if unknown := [str(key) for key in setting if key not in param_lookup]:
        raise ValueError(f"No stage has the parameters {unknown}.")
    return {
        param_lookup[key]: param_lookup[key].typeConverter(value)
        for key, value in setting.items()
    }
