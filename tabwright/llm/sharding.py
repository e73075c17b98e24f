"""Balanced sharding using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Every shard has many virtual nodes on a ring of 64-bit hashes. A row goes to the first node at or after its key's
hash, and continues clockwise while that node's shard is full. All rows on the arc between two nodes share a probe
sequence, so overflow is planned from one count per arc and each row only needs its rank on the ring.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tabwright.functions.columns import column, alias_columns
from tabwright.operators.ordering import number_rows

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


class ShardRange(NamedTuple):
    """Maps ``n_rows`` rows of an arc, starting at ``first_rank``, to slots in ``shard`` starting at ``first_slot``."""

    arc: int
    first_rank: int
    n_rows: int
    shard: int
    first_slot: int
    hops: int


@dataclass(frozen=True)
class HashRing:
    """The position and owning shard of each virtual node, in clockwise order."""

    points: Sequence[int]
    owners: Sequence[int]

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int) -> HashRing:
        """Build the ring. Node positions are independent of the shard count, so adding a shard does not move them."""
        nodes = sorted(
            (_point(shard, node), shard)
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        return cls(*zip(*nodes))

    def with_arcs(self, df: DataFrame) -> DataFrame:
        """Add the ``arc`` of each ``position``. Arc i ends at node i; the final arc wraps around to the first node."""
        bounds = zip(
            [_LOWEST, *(point + 1 for point in self.points)], [*self.points, _HIGHEST]
        )
        arcs = _literal_table(
            df.sparkSession,
            ["arc", "low", "high"],
            [(i, *ends) for i, ends in enumerate(bounds)],
        )
        # Bucket the ring into equal-width sectors, about one per arc, to turn the range lookup into an equi-join.
        shift = 64 - len(self.points).bit_length()
        arcs = arcs.withColumn(
            "sector",
            explode(sequence(shiftright("low", shift), shiftright("high", shift))),
        )
        joined = df.withColumn("sector", shiftright("position", shift)).join(
            broadcast(arcs), "sector"
        )
        return joined.where("position BETWEEN low AND high").select(*df.columns, "arc")

    def route(
        self, arc_counts: Mapping[int, int], capacities: Sequence[int]
    ) -> list[ShardRange]:
        """Assign each arc's rows to shards with spare capacity, prioritizing rows that need the fewest hops."""
        pending = dict(sorted(arc_counts.items()))
        loads = [0] * len(capacities)
        ranges = []
        for hops in range(len(self.points)):
            for arc in list(pending):
                shard = self.owners[(arc + hops) % len(self.points)]
                if n_assigned := min(pending[arc], capacities[shard] - loads[shard]):
                    ranges.append(
                        ShardRange(
                            arc,
                            arc_counts[arc] - pending[arc],
                            n_assigned,
                            shard,
                            loads[shard],
                            hops,
                        )
                    )
                    loads[shard] += n_assigned
                    pending[arc] -= n_assigned
                    if not pending[arc]:
                        del pending[arc]
        return ranges


def assign_shards(
    df: DataFrame,
    n_shards: int,
    keys: Sequence[str] = ("doc_id",),
    *,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, its contiguous ``slot`` index in that shard, and its ``hops`` past full shards.

    No shard exceeds an even share of the rows by more than the fraction ``slack``. With zero slack, row counts differ
    by at most one; with more slack, fewer rows move when the number of shards changes.

    Every row is assigned regardless of its text, and null keys are valid. Rows with duplicate keys are ordered by a
    hash of their other columns, get distinct slots and overflow normally. Empty input returns no rows.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs a shard, a virtual node and a slack of zero or more."
        )
    ring = HashRing.of(n_shards, virtual_nodes)
    hashable = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed = df.select(
        struct("*").alias("row"),
        xxhash64(*map(column, keys)).alias("position"),
        xxhash64(*hashable).alias("tie"),
    )
    # Exact duplicates are interchangeable, so ordering them by input partition only serves to reduce skew.
    with_origin = ring.with_arcs(hashed).withColumn("origin", spark_partition_id())
    ranked = number_rows(with_origin, ["arc"], ["position", "tie", "origin"], "rank")

    # Safe to collect: there is one count per virtual node, and at most one extra range per shard.
    arc_counts = dict(ranked.groupBy("arc").count().collect())
    ranges = ring.route(
        arc_counts, _shard_capacities(sum(arc_counts.values()), n_shards, slack)
    )
    plan = _literal_table(df.sparkSession, ShardRange._fields, ranges)

    range_offset = col("rank") - col("first_rank")
    routed = ranked.join(broadcast(plan), "arc").where(
        (range_offset >= 0) & (range_offset < col("n_rows"))
    )
    shard_columns = {
        "shard": col("shard").cast("int"),
        "slot": col("first_slot") + range_offset,
        "hops": col("hops").cast("int"),
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in df.columns
        if name.lower() not in shard_columns
    }
    return routed.select(alias_columns(passthrough_columns | shard_columns))


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in filename order yields its rows in slot order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    rows_per_shard, remainder = divmod(n_rows, n_shards)
    return [
        math.floor((rows_per_shard + (shard < remainder)) * (1 + slack))
        for shard in range(n_shards)
    ]


def _point(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest(), signed=True
    )


def _literal_table(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[Sequence[int]]
) -> DataFrame:
    values = explode(from_json(lit(json.dumps(rows)), "array<array<bigint>>"))
    df = spark.range(1, numPartitions=1).select(values.alias("values"))
    return df.select(
        *(col("values")[i].alias(name) for i, name in enumerate(column_names))
    )
