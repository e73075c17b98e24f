"""Deterministic pseudo-random values derived from hashes of row ids.

Unlike ``rand()``, hashing gives each row the same value across retries, repartitioning and reordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_key(salt: str, seed: int, *ids: Column | str) -> Column:
    """Return a uniform 64-bit key. Keys are independent across salts and collision-free for one integer id column."""
    return xxhash64(lit(f"{salt}:{seed}"), *ids)


def random_fraction(salt: str, seed: int, *ids: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_key(salt, seed, *ids), 11) / float(1 << 53)


def random_below(
    limit: Column | int, salt: str, seed: int, *ids: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``limit - 1``."""
    return pmod(random_key(salt, seed, *ids), lit(limit))
