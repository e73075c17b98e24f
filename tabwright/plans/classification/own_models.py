"""Crash severity models with custom preprocessing and estimators. The defaults are examples using MLlib stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import PCA, Binarizer, MaxAbsScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators.classifiers.model import build_param_grid
from tabwright.operators.classifiers.study import (
    VALIDATION_METRICS,
    hyperparameter_table,
)
from tabwright.operators.pipelines.classifiers import NearestMean
from tabwright.operators.pipelines.search import (
    EstimatorSearch,
    ParamSetting,
    prediction_column,
)
from tabwright.operators.pipelines.stages import Stage, load_pipeline, save_pipeline
from tabwright.operators.pipelines.steps import as_model
from tabwright.operators.sampling import TEST
from tabwright.operators.tournament import Step, Tournament
from tabwright.plans.datasets import crash_cases
from tabwright.sources.output import Output

AXES_GRID = build_param_grid(k=(2, 5, 10, 20))


def own_steps_to_saved_model(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    steps: Sequence[Step] | None = None,
    classifier: Stage | None = None,
) -> DataFrame:
    """Select the best candidate per preprocessing step, fit a classifier, save the pipeline and score the test set.

    By default, compares max-abs scaling with binarisation, then PCA with 10 and 20 components, and fits a nearest
    centroid classifier. Returns the predictions, each step's selection, and the ``margin`` if the classifier has one.
    """
    output = Output.of(spark, output_dir, "own_steps_to_saved_model")
    data = crash_cases(spark, source)
    if steps is None:
        steps = [
            Step("step_1", {"maxabs": MaxAbsScaler(), "binary": Binarizer()}),
            Step("step_2", {"pca10": PCA(k=10), "pca20": PCA(k=20)}),
        ]
    search = Tournament.run(data, steps)
    choices = {outcome.step.name: outcome.choice for outcome in search.outcomes}
    output.write({"candidates.csv": search.entries()})
    model = as_model(search.winner.data, classifier or NearestMean())
    save_pipeline(
        model, output.below("model"), {"features": data.features, "choices": choices}
    )

    model = load_pipeline(output.below("model"))
    scored_df = model.transform(data.test)
    choice_cols = [lit(choice).alias(name) for name, choice in choices.items()]
    pred_cols = [*{"margin"}.intersection(scored_df.columns), prediction_column(model)]
    return output.keep(
        "predictions.parquet",
        scored_df.select(data.id_column, data.label, *choice_cols, *pred_cols),
    )


def search_own_estimator(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    estimator: Stage | None = None,
    settings: Sequence[ParamSetting] = AXES_GRID,
    n_folds: int = 3,
    titles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cross-validate an estimator or pipeline over a parameter grid, then refit, evaluate and save the best model.

    Returns one row per setting and fold, plus the best setting's test scores. Each parameter gets a column, which
    ``titles`` can rename. By default, tunes the number of components in a scaler, PCA and nearest centroid pipeline.
    """
    output = Output.of(spark, output_dir, "search_own_estimator")
    if estimator is None:
        estimator = [MaxAbsScaler(), PCA(), NearestMean()]
        titles = titles or {"k": "n_components"}
    search = EstimatorSearch.run(
        crash_cases(spark, source), estimator, settings, n_folds
    )
    cv_results = [
        (i, f"fold{fold}", scores)
        for i, folds in enumerate(search.folds)
        for fold, scores in enumerate(folds)
    ]
    rows = [
        (settings[i], {"part": split_name, **scores, "is_best": i == search.best})
        for i, split_name, scores in [*cv_results, (search.best, TEST, search.test)]
    ]
    metrics_schema = ", ".join(f"{name} double" for name in VALIDATION_METRICS)
    summary_df = hyperparameter_table(
        spark, rows, f"part string, n long, {metrics_schema}, is_best boolean"
    )
    summary_df = summary_df.withColumnsRenamed(dict(titles or {}))
    save_pipeline(search.model, output.below("model"))
    output.write({"summary.csv": summary_df})
    return summary_df
