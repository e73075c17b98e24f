"""Classification metrics. Rows are aggregated into confusion counts once, and metrics are derived from those."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, desc, expr, lit

from tabwright.functions.columns import column, melt_numeric, name_at
from tabwright.operators.ordering import running_sums, range_partition
from tabwright.operators.sampling import MAX_CLASSES
from tabwright.runtime import collect_bounded, small_table


def _share(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# Class 1 is the positive class, and division by zero returns 0. auc_hard is the ROC AUC of hard predictions,
# which equals the mean recall of the two classes, also known as balanced accuracy.
BINARY_METRICS = {
    "accuracy": _share("tp + tn", "n"),
    "precision_score": _share("tp", "tp + fp"),
    "recall": _share("tp", "tp + fn"),
    "f1": _share("2 * tp", "2 * tp + fp + fn"),
    "auc_hard": f"({_share('tp', 'tp + fn')} + {_share('tn', 'tn + fp')}) / 2",
    "macro_precision": f"({_share('tp', 'tp + fp')} + {_share('tn', 'tn + fn')}) / 2",
}
_ALIASES = {
    "precision": "precision_score",
    "auc": "auc_hard",
    "balanced_accuracy": "auc_hard",
}


def metric_column(name: str) -> str:
    """Resolve a metric name or alias to its column name in :func:`binary_metrics`."""
    name = _ALIASES.get(name, name)
    if name not in BINARY_METRICS:
        raise ValueError(
            f"Unknown metric {name!r}; choose from {sorted({*BINARY_METRICS, *_ALIASES})}."
        )
    return name


def confusion_counts(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-zero confusion matrix entries as ``(by..., true_label, predicted_label, n)``."""
    grouped = df.groupBy(
        *by,
        column(label).alias("true_label"),
        column(prediction).alias("predicted_label"),
    )
    return grouped.agg(count("*").alias("n"))


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Expand one model's :func:`confusion_counts` to the full matrix, filling missing entries with zero."""
    entries_df = counts_df.select("true_label", "predicted_label", "n")
    counts = {
        (true, predicted): n
        for true, predicted, n in collect_bounded(
            entries_df, MAX_CLASSES**2, "confusion cells"
        )
    }
    labels = sorted({label for pair in counts for label in pair})
    if len(labels) > MAX_CLASSES:
        raise ValueError(
            f"Found more than {MAX_CLASSES} labels; use the occupied cells instead of the full matrix."
        )
    rows = [(*pair, counts.get(pair, 0)) for pair in product(labels, repeat=2)]
    return small_table(counts_df.sparkSession, rows, entries_df.schema)


def binary_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``tp``, ``fp``, ``fn``, ``tn`` and the ``BINARY_METRICS`` from :func:`confusion_counts`."""
    outcomes = {
        "tp": ("=", "="),
        "fp": ("!=", "="),
        "fn": ("=", "!="),
        "tn": ("!=", "!="),
    }
    sums = [
        expr(
            f"sum(IF(true_label {true_op} 1 AND predicted_label {predicted_op} 1, n, 0)) AS {name}"
        )
        for name, (true_op, predicted_op) in outcomes.items()
    ]
    totals_df = counts_df.groupBy(*by).agg(F.sum("n").alias("n"), *sums)
    return totals_df.selectExpr(
        "*", *[f"{formula} AS {name}" for name, formula in BINARY_METRICS.items()]
    )


def averaged_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, plus macro and weighted averages of precision and recall, for any number of classes."""
    tp_sql = "IF(true_label = predicted_label, n, 0L)"
    unpivot = f"stack(2, true_label, n, 0L, {tp_sql}, predicted_label, 0L, n, 0L) AS (label, actual, predicted, hits)"
    grouped = counts_df.selectExpr(*by, unpivot).groupBy(*by, "label")
    per_class_df = grouped.agg(
        F.sum("actual").alias("actual"),
        F.sum("hits").alias("hits"),
        expr(_share("sum(hits)", "sum(predicted)")).alias("class_precision"),
    )
    accuracy = expr(_share("sum(hits)", "sum(actual)"))
    return per_class_df.groupBy(*by).agg(
        accuracy.alias("accuracy"),
        avg("class_precision").alias("macro_precision"),
        avg(expr(_share("hits", "actual"))).alias("macro_recall"),
        expr(_share("sum(actual * class_precision)", "sum(actual)")).alias(
            "weighted_precision"
        ),
        accuracy.alias("weighted_recall"),
    )


def roc_curves(df: DataFrame, score_columns: Sequence[str], label: str) -> DataFrame:
    """Compute the ROC curve and AUC of each score column, with one point per distinct score, highest first."""
    scores_df = melt_numeric(df, score_columns, [label]).dropna()
    is_positive = column(label).cast("int") == 1
    grouped = scores_df.groupBy(
        col("variable").alias("scorer"), col("value").alias("threshold")
    )
    counts_df = grouped.agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    order = [desc("threshold")]
    sum_columns = {"points": lit(1), "tp": col("positives"), "fp": col("negatives")}
    points_df = running_sums(
        range_partition(counts_df, ["scorer"], order), ["scorer"], order, sum_columns
    )
    trapezoid_area = "try_divide(negatives, total_fp) * try_divide(running_tp - positives / 2, total_tp)"
    # The AUC table has only one row per scorer, so it is safe to broadcast.
    auc_df = broadcast(
        points_df.groupBy("scorer").agg(expr(f"sum({trapezoid_area}) AS auc"))
    )
    curves_df = points_df.join(auc_df, "scorer").withColumn(
        "scorer", name_at(score_columns, "scorer")
    )
    return curves_df.selectExpr(
        "scorer",
        "running_points AS point_no",
        "threshold",
        "running_tp AS tp",
        "running_fp AS fp",
        "try_divide(running_tp, total_tp) AS tpr",
        "try_divide(running_fp, total_fp) AS fpr",
        "auc",
    )
