"""Row-wise feature expressions that need no fitted statistics."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    create_map,
    lit,
    rint,
    sin,
    try_divide,
    try_element_at,
    when,
)

from tabwright.functions.columns import column


def map_values(value: Column, mapping: Mapping) -> Column:
    """Map values using a dictionary, such as an ordinal encoding. Unmapped values become null."""
    pairs = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*pairs), value)


def encode_cyclic(
    periods: Mapping[str, float | None], decimals: int | None = None
) -> dict[str, Column]:
    """Encode each cyclic column as ``<name>_sin`` and ``<name>_cos``. Both are null if the period is missing."""
    encoded = {}
    for name, period in periods.items():
        angle = try_divide(2 * math.pi * column(name), lit(period).cast("double"))
        encoded |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    if decimals is None:
        return encoded
    return {
        name: rint(value * 10**decimals) / 10**decimals + 0.0
        for name, value in encoded.items()
    }


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clamp a value to the given optional bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < lit(low), low).when(value > lit(high), high).otherwise(value)
