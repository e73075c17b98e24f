"""Exact-size samples, holdout splits and folds, without sorting or shuffling the rows.

Every row gets a random 64-bit key. The cutoff key that selects exactly k rows of a stratum is found by iteratively
refining a histogram of the keys, which takes a few scans of two columns. Rows are then assigned by simple comparison.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, shiftright, when

from tabwright.functions.columns import column
from tabwright.functions.randomness import DEFAULT_SEED, random_key
from tabwright.runtime import collect_bounded

TAG, TRAIN, TEST = "set_tag", "Train", "Test"
MAX_CLASSES = 256

# Each pass resolves up to twelve more bits of a cutoff key.
_SHIFTS = (52, 40, 28, 16, 4, 0)
_BUCKETS = 4096


def exact_share(share: float) -> Fraction:
    """Convert a share to its exact decimal fraction to avoid floating-point error in row counts."""
    return Fraction(str(share))


class _CutoffSearch(NamedTuple):
    """Search state for a cutoff at offset ``rank`` among the keys of ``stratum`` that start with ``prefix``."""

    stratum: object
    rank: int
    prefix: int | None = None


@dataclass(frozen=True)
class RandomOrder:
    """A seeded random ordering of rows, optionally stratified on ``by``. ``id_column`` must be unique."""

    rows: DataFrame
    id_column: str
    by: str | None
    purpose: str
    seed: int = DEFAULT_SEED

    @cached_property
    def sizes(self) -> dict[object, int]:
        """The row count of each stratum, sorted by stratum with nulls last."""
        ordered = sorted(
            self._top_histogram.items(), key=lambda item: (item[0] is None, item[0])
        )
        return {stratum: sum(buckets.values()) for stratum, buckets in ordered}

    def segment(self, cutoffs: Mapping[object, Sequence[int]]) -> Column:
        """Return each row's segment index given its stratum's ``cutoffs``; exactly k rows precede a cutoff at k."""
        segment = lit(0)
        for stratum, keys in self._cutting_keys(cutoffs).items():
            cutoffs_passed = reduce(
                add, [(self._key >= key).cast("int") for key in keys]
            )
            segment = when(self._stratum.eqNullSafe(stratum), cutoffs_passed).otherwise(
                segment
            )
        return segment

    @property
    def _key(self) -> Column:
        return random_key(self.purpose, self.seed, column(self.id_column))

    @property
    def _stratum(self) -> Column:
        return column(self.by) if self.by else lit(0)

    @cached_property
    def _top_histogram(self) -> dict[object, dict[int, int]]:
        return self._histogram(self.rows, _SHIFTS[0], MAX_CLASSES)

    def _histogram(
        self, df: DataFrame, shift: int, n_ranges: int
    ) -> dict[object, dict[int, int]]:
        counts = df.groupBy(
            self._stratum.alias("stratum"), shiftright(self._key, shift).alias("bucket")
        ).count()
        histogram = defaultdict(dict)
        for stratum, bucket, count in collect_bounded(
            counts, n_ranges * _BUCKETS, f"key ranges in {self.by!r}"
        ):
            histogram[stratum][bucket] = count
        if len(histogram) > MAX_CLASSES:
            raise ValueError(
                f"Cannot stratify by more than {MAX_CLASSES} classes of {self.by!r}."
            )
        return dict(histogram)

    def _cutting_keys(
        self, cutoffs: Mapping[object, Sequence[int]]
    ) -> dict[object, list[int]]:
        searches = [
            _CutoffSearch(stratum, rank)
            for stratum, ranks in cutoffs.items()
            for rank in ranks
        ]
        histogram = self._top_histogram
        cutoff_keys = defaultdict(list)
        for prev_shift, shift in zip((64, *_SHIFTS), _SHIFTS):
            if not searches:
                break
            if prev_shift < 64:
                prefix = shiftright(self._key, prev_shift)
                filters = [
                    self._stratum.eqNullSafe(search.stratum) & (prefix == search.prefix)
                    for search in searches
                ]
                histogram = self._histogram(
                    self.rows.where(reduce(or_, filters)), shift, len(searches)
                )
            next_searches = []
            for stratum, rank, known_prefix in searches:
                for bucket, count in sorted(histogram[stratum].items()):
                    if (
                        known_prefix is not None
                        and bucket >> (prev_shift - shift) != known_prefix
                    ):
                        continue
                    if rank >= count:
                        rank -= count
                        continue
                    if rank == 0 or shift == 0:
                        cutoff_keys[stratum].append(bucket << shift)
                    else:
                        next_searches.append(_CutoffSearch(stratum, rank, bucket))
                    break
            searches = next_searches
        return cutoff_keys


def sample_rows(
    df: DataFrame, id_column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    return nested_samples(df, id_column, [size], seed).drop("sample_size")


def nested_samples(
    df: DataFrame, id_column: str, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw one exact sample per size, labelled by ``sample_size``; each is a superset of all smaller samples."""
    sizes = sorted(set(sizes))
    order = RandomOrder(df, id_column, None, "sample", seed)
    first_sample_index = order.segment({stratum: sizes for stratum in order.sizes})
    matching_sizes = F.slice(lit(sizes), first_sample_index + 1, len(sizes))
    return df.where(first_sample_index < len(sizes)).select(
        explode(matching_sizes).alias("sample_size"), "*"
    )


def holdout(
    df: DataFrame,
    id_column: str,
    test_share: float,
    by: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a column labelling exactly ``test_share`` of the rows (rounded up) ``Test`` and the rest ``Train``.

    With ``by``, the split is stratified: each class contributes proportionally, to within one row.
    """
    order = RandomOrder(df, id_column, by, f"holdout by {by}", seed)
    quotas = _apportion(
        math.ceil(exact_share(test_share) * sum(order.sizes.values())), order.sizes
    )
    return when(
        order.segment({stratum: [quota] for stratum, quota in quotas.items()}) == 0,
        TEST,
    ).otherwise(TRAIN)


def folds(
    df: DataFrame,
    id_column: str,
    n_folds: int,
    by: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each row a fold from 0 to ``n_folds - 1``; within a stratum, fold sizes differ by at most one."""
    order = RandomOrder(df, id_column, by, "folds", seed)
    cutoffs, offset = {}, 0
    for stratum, size in order.sizes.items():
        # Assign remainder rows round-robin, continuing from the previous stratum to also balance overall fold sizes.
        fold_sizes = [
            size // n_folds + ((fold - offset) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        cutoffs[stratum] = [sum(fold_sizes[:fold]) for fold in range(1, n_folds)]
        offset += size
    return order.segment(cutoffs)


def _apportion(total: int, sizes: Mapping[object, int]) -> dict[object, int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    n = sum(sizes.values())
    quotas = {stratum: total * size // n for stratum, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda stratum: -(total * sizes[stratum] % n))
    for stratum in by_remainder[: total - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas
