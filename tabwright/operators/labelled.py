"""A labelled dataset with numeric features, an integer label and a Train/Test split tag."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, var_samp, when

from tabwright.functions.columns import (
    categorical_columns,
    column,
    melt_numeric,
    numeric_columns,
    quoted,
    vector,
)
from tabwright.operators.joins import stack
from tabwright.operators.sampling import MAX_CLASSES, TAG, TEST, TRAIN
from tabwright.runtime import collect_bounded, materialize


class FeatureStats(NamedTuple):
    """Summary statistics for one feature. A statistic is None if there are too few rows to compute it."""

    low: float | None = None
    high: float | None = None
    mean: float | None = None
    population_std: float | None = None
    sample_variance: float | None = None


def feature_stats(df: DataFrame, names: Collection[str]) -> dict[str, FeatureStats]:
    """Compute summary statistics for the given features in a single scan."""
    value = col("value")
    mean = when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
    grouped = melt_numeric(df, list(names)).groupBy("variable")
    rows = grouped.agg(
        F.min(value), F.max(value), mean, stddev_pop(value), var_samp(value)
    ).collect()
    stats_by_index = {index: FeatureStats(*values) for index, *values in rows}
    return {
        name: stats_by_index.get(index, FeatureStats())
        for index, name in enumerate(names)
    }


@dataclass(frozen=True)
class LabelledDataset:
    """A dataset of ``(id_column, set_tag, label, features...)`` rows with unique ids and finite features.

    Preparation steps take and return a ``LabelledDataset``. They are fitted on Train only and never add or drop
    Test rows. ``history`` records the SQL expressions or fitted stages that derived or rescaled features at each
    step, so that the same preparation can be applied to new data.
    """

    rows: DataFrame
    features: tuple[str, ...]
    label: str
    id_column: str
    history: tuple[Mapping[str, str] | PipelineModel, ...] = field(
        default=(), repr=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        id_column: str,
        features: Collection[str] | None = None,
    ) -> LabelledDataset:
        """Create a dataset from a tagged DataFrame. Features default to all other numeric or boolean columns."""
        if features is None:
            candidates = {*numeric_columns(df), *categorical_columns(df)} - {
                label,
                id_column,
            }
            features = [
                name
                for name, data_type in df.dtypes
                if name in candidates and data_type != "string"
            ]
        casts = [f"double({quoted(name)}) AS {quoted(name)}" for name in features]
        typed_df = df.selectExpr(
            quoted(id_column), TAG, f"int({quoted(label)}) AS {quoted(label)}", *casts
        )
        return cls(typed_df, tuple(features), label, id_column)

    @classmethod
    def of_sets(
        cls, train_df: DataFrame, test_df: DataFrame, label: str, id_column: str
    ) -> LabelledDataset:
        """Create a dataset by tagging and unioning separate train and test DataFrames."""
        return cls.of(stack({TRAIN: train_df, TEST: test_df}, TAG), label, id_column)

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where(f"{TAG} = '{TRAIN}'")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.where(f"{TAG} = '{TEST}'")

    @property
    def vector(self) -> Column:
        """The features as a single array column."""
        return vector(self.features)

    @property
    def formulas(self) -> tuple[Mapping[str, str], ...]:
        """The SQL expressions for each step in ``history``. Raises ValueError if any step is a fitted model."""
        if not all(isinstance(step, Mapping) for step in self.history):
            raise ValueError(
                "Fitted stages have no formulas; export the preparation as a model instead."
            )
        return self.history

    @cached_property
    def sizes(self) -> dict[tuple[str, int], int]:
        """Row counts by split and class."""
        counts_df = self.rows.groupBy(TAG, column(self.label)).count()
        return {
            (tag, label): n
            for tag, label, n in collect_bounded(counts_df, 2 * MAX_CLASSES, "classes")
        }

    @cached_property
    def stats(self) -> dict[str, FeatureStats]:
        """Summary statistics for each feature, computed on Train."""
        return feature_stats(self.train, self.features)

    def size(self, tag: str | None = None) -> int:
        """Return the row count of one split, or the total if ``tag`` is None."""
        return sum(
            n for (set_tag, _), n in self.sizes.items() if tag in (None, set_tag)
        )

    def class_sizes(self) -> dict[int, int]:
        """Return the number of Train rows per class, in ascending label order."""
        return dict(
            sorted((label, n) for (tag, label), n in self.sizes.items() if tag == TRAIN)
        )

    def require_classes(self) -> LabelledDataset:
        """Validate that the training data contains at least two classes."""
        if len(self.class_sizes()) < 2:
            raise ValueError(
                f"Training needs at least two classes of {self.label!r}, found {list(self.class_sizes())}."
            )
        return self

    def with_rows(self, df: DataFrame) -> LabelledDataset:
        """Return a dataset with the same columns and the rows of ``df``."""
        return replace(self, rows=df.selectExpr(*map(quoted, self.rows.columns)))

    def keep_train(self, condition: Column) -> LabelledDataset:
        """Filter the Train rows by ``condition``, leaving Test unchanged."""
        return self.with_rows(self.rows.where((col(TAG) != TRAIN) | condition))

    def derive(self, formulas: Mapping[str, str]) -> LabelledDataset:
        """Add or replace features using SQL expressions over the existing features."""
        features = tuple(dict.fromkeys([*self.features, *formulas]))
        return self._with_columns(
            apply_formulas(self.rows, formulas),
            features,
            (*self.history, dict(formulas)),
        )

    def select(self, names: Collection[str]) -> LabelledDataset:
        """Select the given features, preserving their current order."""
        features = tuple(name for name in self.features if name in names)
        selected_df = self.rows.selectExpr(
            *map(quoted, (self.id_column, TAG, self.label, *features))
        )
        return self._with_columns(selected_df, features, self.history)

    def drop(self, names: Collection[str]) -> LabelledDataset:
        """Drop the given features from both splits. The label is never dropped."""
        return self.select(set(self.features) - set(names))

    def materialized(self) -> LabelledDataset:
        """Return the dataset with its rows materialized to avoid recomputation."""
        return self._with_columns(materialize(self.rows), self.features, self.history)

    def _with_columns(
        self, df: DataFrame, features: tuple[str, ...], history: tuple
    ) -> LabelledDataset:
        """Return a copy with different columns for the same records, reusing any cached row counts."""
        updated = replace(self, rows=df, features=features, history=history)
        if "sizes" in vars(self):
            vars(updated)["sizes"] = self.sizes
        return updated


PreparationStep = Callable[[LabelledDataset], LabelledDataset]


def apply_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Apply one step of :attr:`LabelledDataset.formulas` to a DataFrame."""
    names = dict.fromkeys([*df.columns, *formulas])
    return df.selectExpr(
        *[
            (
                f"double({formulas[name]}) AS {quoted(name)}"
                if name in formulas
                else quoted(name)
            )
            for name in names
        ]
    )
