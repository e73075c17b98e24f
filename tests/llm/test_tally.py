"""Tests for distributed hash counting against collections.Counter."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm import tally
from tabwright.llm.buffers import mix64
from tabwright.llm.tally import NO_HOST, REQUESTS_SCHEMA, DistributedHashCounter


def test_hot_hash_is_counted_with_bounded_fan_in(spark, monkeypatch):
    class SizeLimitedRequests(tally._Asked):
        def __init__(self, requests):
            if len(requests) > 20:
                raise AssertionError(f"A group has {len(requests)} rows.")
            super().__init__(requests)

    monkeypatch.setattr(tally, "FAN_IN", 20)
    monkeypatch.setattr(tally, "_Asked", SizeLimitedRequests)
    random_values = np.random.default_rng(0).integers(1, 6_000, (2_000, 4))
    shards = mix64(np.pad(random_values, [(0, 0), (1, 0)]).astype(np.uint64))
    counter = DistributedHashCounter(n_buckets=2, max_guests=2)
    requests = pa.concat_tables(
        counter.request(shard, hashes) for shard, hashes in enumerate(shards)
    )
    replies = counter.replies(
        spark.createDataFrame(requests.combine_chunks(), REQUESTS_SCHEMA), len(shards)
    ).toArrow()

    expected = Counter(shards.ravel().tolist())
    host_by_hash = {}
    replies = replies.combine_chunks()
    for shard, hashes in enumerate(shards):
        totals, hosts = counter.look_up(
            replies.filter(pc.equal(replies["shard"], shard)), hashes
        )
        assert totals.tolist() == [expected[value] for value in hashes.tolist()]
        for value, total, host in zip(hashes.tolist(), totals, hosts):
            assert host_by_hash.setdefault(value, host) == host
            assert (
                total not in (2, 3)
                if host == NO_HOST
                else total - 2 <= (shards[host] == value).sum() > 0
            )
