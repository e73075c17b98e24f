"""Interpretable segments from a shallow decision tree that splits on information gain.

MLlib prunes sibling leaves that predict the same class, even when their positive rates differ widely. To
preserve them, this module builds the tree with one aggregation per level over binned features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, posexplode

from tabwright.functions.columns import column, quoted, sql_array, sql_number
from tabwright.operators.distributions import Distribution
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.sampling import TAG, TEST, TRAIN
from tabwright.runtime import small_table

Rule = tuple[tuple[str, str, float], ...]

_BINS = 32
_MIN_GAIN = 1e-9


def tree_segments(data: LabelledDataset, max_depth: int = 3) -> DataFrame:
    """Return one row per leaf with its root-to-leaf ``conditions``, total and positive counts, and prediction."""
    thresholds = _candidate_thresholds(data.require_classes())
    rules: list[Rule] = [()]
    for _ in range(max_depth):
        rules = _split_level(data, rules, thresholds)
    is_positive = column(data.label) == 1
    agg_exprs = []
    for tag in (TRAIN, TEST):
        in_split = col(TAG) == tag
        agg_exprs += [
            count_if(in_split).alias(f"n_{tag.lower()}"),
            count_if(in_split & is_positive).alias(f"n_{tag.lower()}_positive"),
        ]
    counts_df = data.rows.groupBy((_leaf_index(rules) + 1).alias("leaf_no")).agg(
        *agg_exprs
    )
    schema = "leaf_no int, conditions array<struct<feature:string,op:string,threshold:double>>"
    leaves_df = small_table(
        data.rows.sparkSession, enumerate(map(list, rules), 1), schema
    )
    return leaves_df.join(counts_df, "leaf_no").selectExpr(
        "*", "int(2 * n_train_positive > n_train) AS prediction"
    )


def _candidate_thresholds(data: LabelledDataset) -> list[list[float]]:
    quantiles = {f"cut_{i}": i / _BINS for i in range(_BINS)}
    summary_df = Distribution.of_columns(data.train, data.features).describe(quantiles)
    thresholds = {
        name: sorted(set(values))
        for name, *values in summary_df.select("variable", *quantiles).collect()
    }
    return [thresholds[name] for name in data.features]


def _leaf_index(rules: Sequence[Rule]) -> Column:
    predicates = [
        " AND ".join(
            [
                "true",
                *(
                    f"{quoted(name)} {op} {sql_number(threshold)}"
                    for name, op, threshold in rule
                ),
            ]
        )
        for rule in rules
    ]
    return expr(
        "CASE "
        + " ".join(
            f"WHEN {predicate} THEN {i}" for i, predicate in enumerate(predicates)
        )
        + " END"
    )


def _split_level(
    data: LabelledDataset, rules: Sequence[Rule], thresholds: Sequence[Sequence[float]]
) -> list[Rule]:
    """Count training rows by leaf, feature, bin and class, then split each leaf to maximize information gain."""
    thresholds_sql = sql_array(
        sql_array(map(sql_number, values)) for values in thresholds
    )
    is_positive = (column(data.label) == 1).cast("int").alias("positive")
    exploded_df = data.train.select(
        _leaf_index(rules).alias("leaf"),
        is_positive,
        posexplode(data.vector).alias("feature", "value"),
    )
    bin_idx = expr(f"size(filter({thresholds_sql}[feature], cut -> cut < value))")
    histogram = np.zeros((len(rules), len(data.features), _BINS + 1, 2))
    for *group_key, count in (
        exploded_df.groupBy("leaf", "feature", bin_idx, "positive").count().collect()
    ):
        histogram[tuple(group_key)] = count
    left_counts = histogram.cumsum(axis=2)
    gains = (
        _entropy(left_counts[:, :, -1:])
        - _entropy(left_counts)
        - _entropy(left_counts[:, :, -1:] - left_counts)
    )
    next_rules = []
    for rule, gain in zip(rules, gains):
        feature_idx, split_idx = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature_idx, split_idx] > _MIN_GAIN:
            next_rules += [
                (
                    *rule,
                    (
                        data.features[feature_idx],
                        op,
                        thresholds[feature_idx][split_idx],
                    ),
                )
                for op in ("<=", ">")
            ]
        else:
            next_rules.append(rule)
    return next_rules


def _entropy(counts: np.ndarray) -> np.ndarray:
    """Return the entropy of the class counts on the last axis, multiplied by the row count."""
    return -(
        counts
        * np.log(
            np.maximum(counts, 1) / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        )
    ).sum(axis=-1)
