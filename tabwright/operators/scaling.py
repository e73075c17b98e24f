"""Min-max and standard scaling implemented as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import quoted, sql_number
from tabwright.operators.labelled import (
    FeatureStats,
    LabelledDataset,
    apply_formulas,
    feature_stats,
)
from tabwright.runtime import small_table


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(x - centre) / spread``.

    Unlike MLlib's scalers, ``standard`` uses the population standard deviation, and constant features are
    divided by 1 under both methods. Values outside the fitted range are never clipped.
    """

    centres_and_spreads: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, train_df: DataFrame, cols: Sequence[str], method: str) -> Scaler:
        """Fit a ``minmax`` or ``standard`` scaler on the training data."""
        return cls.of(feature_stats(train_df, cols), method)

    @classmethod
    def of(cls, stats: Mapping[str, FeatureStats], method: str) -> Scaler:
        """Build a scaler from precomputed feature statistics."""
        if method == "minmax":
            return cls(
                {
                    name: (s.low, 1.0 if s.low == s.high else s.high - s.low)
                    for name, s in stats.items()
                }
            )
        if method == "standard":
            return cls(
                {
                    name: (s.mean, 1.0 if s.low == s.high else s.population_std)
                    for name, s in stats.items()
                }
            )
        raise ValueError(f"Unknown scaling method {method!r}.")

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Load a scaler from the output of :meth:`to_table`."""
        return cls({row.feature: (row.centre, row.spread) for row in table.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaling parameters to a DataFrame with one row per feature."""
        rows = [(name, *params) for name, params in self.centres_and_spreads.items()]
        return small_table(spark, rows, "feature string, centre double, spread double")

    @property
    def formulas(self) -> dict[str, str]:
        """The SQL expression that scales each feature."""
        return self._formulas("({x} - {centre}) / {spread}")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return apply_formulas(df, self.formulas)

    def invert(self, df: DataFrame) -> DataFrame:
        """Apply the inverse of :meth:`transform`."""
        return apply_formulas(df, self._formulas("{x} * {spread} + {centre}"))

    def _formulas(self, template: str) -> dict[str, str]:
        return {
            name: template.format(
                x=quoted(name), centre=sql_number(centre), spread=sql_number(spread)
            )
            for name, (centre, spread) in self.centres_and_spreads.items()
        }


def minmax_scale(dataset: LabelledDataset) -> LabelledDataset:
    """Min-max scale all features using their training set range."""
    return dataset.derive(Scaler.of(dataset.stats, "minmax").formulas)


def standard_scale(dataset: LabelledDataset) -> LabelledDataset:
    """Standardize all features to zero mean and unit variance on the training set."""
    return dataset.derive(Scaler.of(dataset.stats, "standard").formulas)
