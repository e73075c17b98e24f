"""Single-model scoring and reports: risk scores, segments, loss and ROC curves, and confusion matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators import metrics
from tabwright.operators.classifiers import segments
from tabwright.operators.classifiers.knn import leave_one_out
from tabwright.operators.classifiers.logistic import fit_logistic
from tabwright.operators.classifiers.networks import fit_networks
from tabwright.operators.sampling import TAG, TRAIN
from tabwright.operators.scaling import minmax_scale
from tabwright.plans.datasets import crash_cases, flight_cases
from tabwright.plans.preparation.encoding import FLIGHT_CATEGORIES
from tabwright.sources.output import Output
from tabwright.sources.tables import load


def logistic_risk_scores(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an L2-regularised logistic regression for crash severity to convergence and return each row's risk score."""
    data = minmax_scale(crash_cases(spark, source))
    (model,) = fit_logistic(
        data, [{"penalty": "l2", "C": 1.0, "max_iterations": 1000, "tolerance": 1e-10}]
    )
    coefficients = {
        "intercept": model.intercepts[1],
        "weights": dict(zip(data.features, model.weights[1])),
    }
    Output.of(spark, output_dir, "logistic_risk_scores").report(
        "coefficients.json", coefficients
    )
    scored_df = data.rows.select(
        data.id_column, TAG, data.label, model.probability().alias("probability")
    )
    return scored_df.selectExpr("*", "int(probability > 0.5D) AS prediction")


def tree_segments(spark: SparkSession, source: str, *, max_depth: int = 3) -> DataFrame:
    """Fit a shallow decision tree for crash severity and return one readable segment per leaf, with class counts."""
    return segments.tree_segments(crash_cases(spark, source), max_depth)


def mlp_loss_curve(
    spark: SparkSession,
    source: str,
    *,
    learning_rate: float = 0.5,
    max_iterations: int = 750,
) -> DataFrame:
    """Return the training loss per iteration of a crash severity MLP, for checking convergence."""
    data = crash_cases(spark, source)
    (model,) = fit_networks(
        data, [{"learning_rate": learning_rate, "max_iterations": max_iterations}]
    )
    return model.loss_curve(spark).selectExpr(
        "iteration", f"{data.size(TRAIN)}L AS n_train", "loss"
    )


def roc_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute ROC curves on the test flights, using each historical cancellation rate as a standalone score."""
    data = flight_cases(spark, source)
    return metrics.roc_curves(data.test, list(FLIGHT_CATEGORIES), data.label)


def multiclass_confusion_report(
    spark: SparkSession, source: str, *, k: int = 5, dimensions: int = 64
) -> DataFrame:
    """Classify labelled embeddings with leave-one-out k-NN and return the confusion matrix with averaged metrics."""
    embeddings_df = load(spark, source, "embeddings")
    points_df = embeddings_df.selectExpr(
        "vec_id AS id", "CAST(embedding AS array<double>) AS vector", "label"
    )
    is_valid = f"label IS NOT NULL AND size(vector) = {dimensions} AND forall(vector, x -> abs(x) < double('inf'))"
    matrix_df = metrics.confusion_matrix(
        metrics.confusion_counts(leave_one_out(points_df.where(is_valid), k), "label")
    )
    avg_metrics = metrics.averaged_metrics(matrix_df).first().asDict()
    return matrix_df.withColumns(
        {name: lit(value).cast("double") for name, value in avg_metrics.items()}
    )
