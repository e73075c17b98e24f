"""Tests for consistent hashing: shard balance, key reassignment and clockwise overflow."""

import bisect
from collections import Counter

from pyspark.sql.functions import xxhash64

from tabwright.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples


def test_hot_key_overflows_clockwise_and_shards_stay_balanced(
    spark, documents, tmp_path
):
    rows = [(i, "x") for i in range(400)] + [(7, "hot " * 2000)] * 200 + EDGE_CASE_ROWS
    sharded_df = assign_shards(
        documents(rows).withColumn("hash", xxhash64("doc_id")), 5, virtual_nodes=16
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    expected = [(*row, "mine") for row in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.rank) for row in actual
    ) == to_sorted_tuples(expected)
    shard_sizes = Counter(row.shard for row in actual)
    assert (
        len(shard_sizes) == 5
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    expected_slots = {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    assert {(row.shard, row.slot) for row in actual} == expected_slots
    ring = HashRing.of(5, 16)
    assert all(
        ring.owners[(bisect.bisect_left(ring.points, row.hash) + row.hops) % 80]
        == row.shard
        for row in actual
    )


def test_routing_skips_only_full_shards():
    ring, capacities = HashRing.of(4, 8), [60] * 4
    assignments = ring.route({0: 130, 5: 20, 32: 10}, capacities)
    loads = Counter()
    for assignment in assignments:
        skipped_shards = {
            ring.owners[(assignment.arc + hop) % 32] for hop in range(assignment.hops)
        }
        assert all(loads[shard] == 60 for shard in skipped_shards)
        loads[assignment.shard] += assignment.n_rows
    assert loads.total() == 160 and max(loads.values()) == 60


def test_adding_shard_reassigns_few_rows(spark):
    keys_df = spark.range(5000).toDF("doc_id")
    before, after = (
        dict(assign_shards(keys_df, n).select("doc_id", "shard").collect())
        for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) < 1.6 * 5000 / 9


def test_empty_input_returns_no_rows(documents):
    assert assign_shards(documents([]), 4).collect() == []
