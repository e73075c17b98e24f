"""Exact distribution statistics per group: quartiles, box plots, outliers, histograms and densities."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    nanvl,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from tabwright.functions.columns import (
    equal_width_bin,
    finite_or_null,
    melt_numeric,
    restore_variable_names,
    alias_columns,
)
from tabwright.operators.choosing import is_first
from tabwright.operators.joins import align_join
from tabwright.operators.ordering import (
    RANGE_PARTITION_ID,
    expand_range,
    running_sums,
    range_partition,
)
from tabwright.runtime import repartition_for_explode, materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_FACTOR = 1.5

_SQRT_TWO_PI = math.sqrt(2 * math.pi)
# Candidate log-normal shifts, in standard deviations below the minimum (0.001 to 100).
_SHIFT_STEPS = [10 ** (step / 6) for step in range(-18, 13)]


def iqr_bounds(
    q1: Column, q3: Column, factor: float = IQR_FACTOR
) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds under the interquartile range (IQR) rule."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)


def std_bounds(mean: Column, std: Column, factor: float = 2.0) -> tuple[Column, Column]:
    """Return the outlier bounds ``factor`` standard deviations below and above the mean."""
    return mean - factor * std, mean + factor * std


def normal_density(x: Column, mean: Column, std: Column) -> Column:
    """Evaluate the normal probability density function at ``x``."""
    z = (x - mean) / std
    return exp(-0.5 * z * z) / (std * _SQRT_TWO_PI)


@dataclass(frozen=True)
class Distribution:
    """Per-group value counts, stored as range-partitioned ``(keys..., value, weight)`` rows.

    The input is scanned once and pre-aggregated before the shuffle; every statistic is derived from these counts.
    Missing values are counted under a null ``value``, so all-null groups still get a row.
    """

    counts: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, value: str, by: Sequence[str]) -> Distribution:
        """Build the per-group distribution of one column's finite values."""
        counts = df.groupBy(*by, finite_or_null(value).alias("value")).agg(
            count("*").alias("weight")
        )
        return cls(range_partition(counts, by, ["value"]), tuple(by))

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Build the distributions of several columns' finite values, with ``variable`` as an extra grouping key."""
        keys = (*by, "variable")
        counts = (
            melt_numeric(df, columns, by)
            .groupBy(*keys, "value")
            .agg(count("*").alias("weight"))
        )
        return cls(
            range_partition(restore_variable_names(counts, columns), keys, ["value"]),
            keys,
        )

    def describe(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return ``n_rows``, non-null count ``n``, ``mean``, sample ``std``, min, max and interpolated quantiles."""
        return self._describe(quantiles).drop("_first", "_last")

    def box_stats(
        self, std_factors: Mapping[str, float] | None = None, bins: int = 0
    ) -> DataFrame:
        """Return the :meth:`describe` statistics plus box plot whiskers and ``iqr_outliers``.

        Each entry in ``std_factors`` adds a count of values more than that many standard deviations from the mean.
        ``bins`` adds ``bin_counts``, an equal-width histogram in which constant groups fall into the middle bin.
        """
        value, weight = col("value"), col("weight")

        def weighted_count(condition: Column) -> Column:
            return F.sum(when(condition, weight).otherwise(0))

        is_inlier = value.between(*iqr_bounds(col("q1"), col("q3")))
        aggregations = {
            "whisker_low": F.min(when(is_inlier, value)),
            "whisker_high": F.max(when(is_inlier, value)),
            "iqr_outliers": weighted_count(~is_inlier),
        }
        for name, factor in (std_factors or {}).items():
            aggregations[name] = weighted_count(
                ~value.between(*std_bounds(col("mean"), col("std"), factor))
            )
        summary = self._describe(QUARTILES)
        joined = self._beside(summary)
        if bins:
            bin_no = equal_width_bin(value, col("min_value"), col("max_value"), bins)
            joined = joined.withColumn(
                "_bin", when(value.isNotNull(), coalesce(bin_no, lit(bins // 2)))
            )
            aggregations["bin_counts"] = array(
                *[expr(f"sum(IF(_bin = {i}, weight, 0))") for i in range(bins)]
            )
        return joined.groupBy(*summary.drop("_first", "_last").columns).agg(
            *alias_columns(aggregations)
        )

    def integer_histogram(self, max_distinct: int = 50, bins: int = 30) -> DataFrame:
        """Compute a histogram of non-negative counts, with one bin centred on each integer.

        Groups with at least ``max_distinct`` distinct values use ``bins`` equal-width bins instead.
        """
        value, low, high, bin_no = map(
            col, ("value", "min_value", "max_value", "bin_no")
        )
        valid = Distribution(self.counts.where(value >= 0), self.keys)
        bounds = valid._aggregate(valid.counts, {"_unit": count("*") < max_distinct})
        bin_expr = when(col("_unit"), floor(value + 0.5)).otherwise(
            equal_width_bin(value, low, high, bins)
        )
        bin_counts = (
            valid._beside(bounds)
            .groupBy(*self.keys, bin_expr.alias("bin_no"))
            .agg(F.sum("weight").alias("n"))
        )
        all_bins = expand_range(
            bounds, when(col("_unit"), floor(high + 0.5) + 1).otherwise(bins), "bin_no"
        )

        def bin_edge(index: Column) -> Column:
            return when(col("_unit"), index - 0.5).otherwise(
                low + index * (high - low) / bins
            )

        return align_join(all_bins, bin_counts, [*self.keys, "bin_no"]).select(
            *self.keys,
            bin_no.cast("int"),
            bin_edge(bin_no).alias("bin_low"),
            bin_edge(bin_no + 1).alias("bin_high"),
            coalesce("n", lit(0)).alias("n"),
        )

    def kernel_density(self, points: int = 200) -> DataFrame:
        """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid over each non-constant group's range."""
        n = col("n")
        bandwidth = sqrt(col("_squares") / (n - 1)) * F.pow(n, -0.2)
        joined = self._beside(
            self._moments().withColumn("bandwidth", bandwidth), "inner"
        )
        kernels = _with_grid_points(
            repartition_for_explode(joined, [*self.keys, RANGE_PARTITION_ID]), points
        )
        weighted_density = (
            col("weight") / n * normal_density(col("x"), col("value"), col("bandwidth"))
        )
        return kernels.groupBy(*self.keys, "point_no").agg(
            F.min("x").alias("x"),
            F.min("bandwidth").alias("bandwidth"),
            F.sum(weighted_density).alias("density"),
        )

    def fit(self) -> DataFrame:
        """Fit normal, exponential and shifted log-normal distributions to each non-constant group.

        Each fit uses maximum likelihood and reports its mean log-likelihood. The log-normal needs a positive minimum.
        """
        low, std = col("min_value"), col("normal_std")
        moments = materialize(
            self._moments().withColumn("normal_std", sqrt(col("_squares") / col("n")))
        )
        closed_form_fits = moments.select(
            *self.keys,
            "n",
            col("mean").alias("normal_mean"),
            std,
            (-log(std * _SQRT_TWO_PI) - 0.5).alias("normal_loglik"),
            low.alias("exp_loc"),
            (col("mean") - low).alias("exp_scale"),
            (-log(col("mean") - low) - 1).alias("exp_loglik"),
            "min_value",
            "max_value",
        )
        return align_join(
            closed_form_fits, self._fit_lognormal(moments.where(low > 0)), self.keys
        )

    def _fit_lognormal(self, moments: DataFrame) -> DataFrame:
        """Grid-search the shift in a single aggregation and keep each group's highest-likelihood fit."""
        low, std, shift, weight = map(
            col, ("min_value", "normal_std", "lognormal_loc", "weight")
        )
        grid = concat(
            array(lit(0.0), low / 2, -std),
            transform(lit(_SHIFT_STEPS), lambda step: low - step * std),
        )
        shifts = array_distinct(F.filter(grid, lambda candidate: candidate < low))
        joined = self._beside(
            moments.withColumn("lognormal_loc", explode(shifts)), "inner"
        ).where("value IS NOT NULL")
        # Centre the logs on the log of the shifted mean to avoid catastrophic cancellation in the variance.
        offset = log((col("value") - shift) / (col("mean") - shift))
        mean_offset = F.sum(weight * offset) / F.sum(weight)
        fits = joined.groupBy(*self.keys, shift).agg(
            (log(F.min("mean") - shift) + mean_offset).alias("lognormal_mu"),
            sqrt(
                F.sum(weight * offset * offset) / F.sum(weight) - mean_offset**2
            ).alias("lognormal_sigma"),
        )
        loglik = -col("lognormal_mu") - log(col("lognormal_sigma") * _SQRT_TWO_PI) - 0.5
        scored = fits.withColumn("lognormal_loglik", nanvl(loglik, lit(None)))
        is_best = is_first(self.keys, desc("lognormal_loglik"), shift)
        return scored.withColumn("_best", is_best).where("_best").drop("_best")

    def _describe(self, quantiles: Mapping[str, float]) -> DataFrame:
        value = col("value")
        weight = when(value.isNotNull(), col("weight")).otherwise(0)
        cumulative = running_sums(
            self.counts, self.keys, ["value"], {"n": weight, "sum": value * weight}
        )
        mean = try_divide("total_sum", "total_n")
        is_constant = F.min(value) == F.max(value)
        sum_of_squares = when(is_constant, 0.0).otherwise(
            F.sum(weight * (value - mean) * (value - mean))
        )

        def quantile(p: float) -> Column:
            position = p * (col("total_n") - 1)
            lower = F.min(when(col("running_n") > floor(position), value))
            upper = F.min(when(col("running_n") > ceil(position), value))
            return lower + (upper - lower) * F.min(position - floor(position))

        aggregations = {
            "n_rows": F.sum("weight"),
            "n": F.sum(weight),
            "mean": when(is_constant, F.min(value)).otherwise(F.min(mean)),
            "std": sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)),
        }
        return self._aggregate(
            cumulative,
            aggregations | {name: quantile(p) for name, p in quantiles.items()},
        )

    def _moments(self) -> DataFrame:
        """Return the count, mean and sum of squared deviations for groups with at least two distinct values."""
        non_constant = self._describe({}).where(col("min_value") < col("max_value"))
        return non_constant.withColumn("_squares", col("std") ** 2 * (col("n") - 1))

    def _aggregate(
        self, df: DataFrame, aggregations: Mapping[str, Column]
    ) -> DataFrame:
        bounds = {
            "min_value": F.min("value"),
            "max_value": F.max("value"),
            "_first": F.min(RANGE_PARTITION_ID),
            "_last": F.max(RANGE_PARTITION_ID),
        }
        return df.groupBy(*self.keys).agg(
            *alias_columns(aggregations), *alias_columns(bounds)
        )

    def _beside(self, group_stats: DataFrame, how: str = "left") -> DataFrame:
        """Join group statistics to the counts, replicating them per range partition to avoid skew on large groups."""
        replicated = group_stats.withColumn(
            RANGE_PARTITION_ID, explode(sequence("_first", "_last"))
        )
        return align_join(
            self.counts, replicated, [*self.keys, RANGE_PARTITION_ID], how
        )


def exact_quantile(df: DataFrame, column_name: str, p: float) -> float | None:
    """Return the exact ``p``-quantile of a column, using linear interpolation."""
    row = (
        Distribution.of_columns(df, [column_name])
        .describe({"quantile": p})
        .select("quantile")
        .first()
    )
    return row.quantile if row else None


def fitted_densities(
    fits: DataFrame, keys: Sequence[str], points: int = 1000
) -> DataFrame:
    """Evaluate the three densities from :meth:`Distribution.fit` on a uniform grid from the minimum to the maximum."""
    x = col("x")
    scale = col("exp_scale")
    shifted = col("x") - col("lognormal_loc")
    return _with_grid_points(fits, points).select(
        *keys,
        "point_no",
        x,
        normal_density(x, col("normal_mean"), col("normal_std")).alias("normal"),
        try_divide(exp(try_divide(col("exp_loc") - x, scale)), scale).alias(
            "exponential"
        ),
        (
            normal_density(log(shifted), col("lognormal_mu"), col("lognormal_sigma"))
            / shifted
        ).alias("lognormal"),
    )


def _with_grid_points(df: DataFrame, points: int) -> DataFrame:
    low, high = col("min_value"), col("max_value")
    exploded = df.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
    return exploded.withColumn("x", low + col("point_no") * (high - low) / (points - 1))
