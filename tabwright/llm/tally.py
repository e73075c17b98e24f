"""Count hashes across the shards of a corpus and report to each shard which of its hashes are duplicated.

Most n-grams in a corpus occur only once, so the shuffle payload is kept minimal. The high 32 bits of a hash select
its bucket and only the low 32 bits (its tag) are shuffled, packed with the shard's other tags for that bucket. About
one hash in two thousand then collides with another, so counts can be overestimated but never underestimated.

A hash present in every shard would send one row per shard to its bucket. To bound this skew, requests are
tree-aggregated in groups of ``FAN_IN`` (the ``team`` column), and replies are propagated back down the same tree.
No group ever has more than ``FAN_IN`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from tabwright.llm.buffers import (
    build_binary_array,
    flatten_bytes,
    run_starts,
    value_counts,
)
from tabwright.llm.frames import count_partitions, stage, count_shuffle_partitions

BUCKET_HASHES = 1 << 21
FAN_IN = 4_096
REQUESTS_SCHEMA = "bucket long, shard long, tags binary, counts binary"
NO_HOST = -1
# A combined request also carries a candidate host for each hash, and the hash's count on that shard.
_COMBINED_REQUESTS_SCHEMA = f"{REQUESTS_SCHEMA}, hosts binary, hosted binary"
_REPLIES_SCHEMA = "shard long, bucket long, tags binary, totals binary, hosts binary"
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class DistributedHashCounter:
    """Counts hash occurrences across shards.

    If ``max_guests`` is set, one shard containing each hash is chosen as its host, provided that at most
    ``max_guests`` occurrences are on other shards.
    """

    n_buckets: int
    max_guests: int | None = None

    @classmethod
    def of(
        cls, expected_hashes: float, max_guests: int | None = None
    ) -> DistributedHashCounter:
        """Create a counter with enough buckets to keep each one small for about ``expected_hashes`` hashes."""
        return cls(count_partitions(expected_hashes, BUCKET_HASHES), max_guests)

    def request(self, shard: int, hashes: np.ndarray) -> pa.Table:
        """Build a shard's ``REQUESTS_SCHEMA`` rows, pre-aggregated so that each hash is sent only once."""
        keys, counts = value_counts(self._keys(hashes))
        starts = run_starts(keys >> 32)
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "bucket": (keys[starts] >> 32).astype(np.int64),
                "shard": np.full(len(starts), shard),
                "tags": build_binary_array(keys.astype(np.uint32), offsets),
                "counts": build_binary_array(counts.astype(np.uint32), offsets),
            }
        )

    def replies(self, requests: DataFrame, n_shards: int) -> DataFrame:
        """Aggregate all shards' requests into replies. Pass the rows for one ``shard`` to :meth:`look_up`."""
        n_tasks = count_shuffle_partitions(
            requests.sparkSession, 8 * BUCKET_HASHES * self.n_buckets
        )
        max_guests = self.max_guests

        def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
            return df.repartition(n_tasks, *keys).groupBy(*keys)

        if n_shards <= FAN_IN:
            return repartition_and_group(requests, "bucket").applyInArrow(
                lambda rows: _Asked(rows).reply(max_guests), _REPLIES_SCHEMA
            )
        requests = stage(
            requests.withColumn("team", expr(f"shard div {FAN_IN}")), "requests"
        )
        shard_groups = repartition_and_group(requests, "bucket", "team")
        combined = shard_groups.applyInArrow(
            lambda rows: _Asked(rows).as_team(), _COMBINED_REQUESTS_SCHEMA
        )
        group_replies = stage(
            self.replies(
                combined, count_partitions(n_shards, FAN_IN)
            ).withColumnRenamed("shard", "team"),
            "answers",
        )
        cogrouped = shard_groups.cogroup(
            repartition_and_group(group_replies, "bucket", "team")
        )
        return cogrouped.applyInArrow(
            lambda rows, group_reply: _Asked(rows).pass_on(group_reply), _REPLIES_SCHEMA
        )

    def look_up(
        self, replies: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the corpus-wide count and the host of each hash that a shard requested."""
        totals = np.ones(len(hashes), np.int64)
        hosts = np.full(len(hashes), NO_HOST)
        if replies.num_rows:
            replies = replies.sort_by("bucket")
            tags, lengths = _unpack(replies["tags"], np.uint32)
            reply_keys = (
                np.repeat(replies["bucket"].to_numpy().astype(np.uint64) << 32, lengths)
                | tags
            )
            keys = self._keys(hashes)
            indices = np.minimum(np.searchsorted(reply_keys, keys), len(reply_keys) - 1)
            matched = np.flatnonzero(reply_keys[indices] == keys)
            totals[matched] = _unpack(replies["totals"], np.uint32)[0][indices[matched]]
            hosts[matched] = _unpack(replies["hosts"], np.int32)[0][indices[matched]]
        return totals, hosts

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.n_buckets) >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        )


class _Asked:
    """A batch of requests for one bucket, unpacked to one entry per requester and tag."""

    def __init__(self, requests: pa.Table) -> None:
        self.requests = requests.sort_by("shard")
        self.tags, lengths = _unpack(self.requests["tags"], np.uint32)
        self.askers = np.repeat(self.requests["shard"].to_numpy(), lengths)

    def reply(self, max_guests: int | None) -> pa.Table:
        """Build the replies, assuming this batch contains all of the bucket's requests."""
        order, n_entries, sums, candidate_hosts, host_counts = self._by_tag()
        totals = np.empty(len(self.tags), np.uint32)
        hosts = np.full(len(self.tags), NO_HOST, np.int32)
        totals[order] = np.repeat(sums, n_entries)
        if max_guests is not None:
            hosts[order] = np.repeat(
                np.where(sums - host_counts <= max_guests, candidate_hosts, NO_HOST),
                n_entries,
            )
        return self._addressed(totals, hosts)

    def as_team(self) -> pa.Table:
        """Combine the requests into a single request for the whole shard group."""
        order, n_entries, sums, candidate_hosts, host_counts = self._by_tag()
        packed = {
            "tags": self.tags[order[n_entries.cumsum() - 1]],
            "counts": sums,
            "hosts": candidate_hosts,
            "hosted": host_counts,
        }
        packed = {
            name: [values.astype(np.uint32).tobytes()]
            for name, values in packed.items()
        }
        return pa.table(
            {
                "bucket": self.requests["bucket"][:1],
                "shard": self.requests["team"][:1],
                **packed,
            }
        )

    def pass_on(self, group_reply: pa.Table) -> pa.Table:
        """Build each requester's reply from the shard group's reply, which may be empty."""
        totals = np.ones(len(self.tags), np.uint32)
        hosts = np.full(len(self.tags), NO_HOST, np.int32)
        reply_tags = _unpack(group_reply["tags"], np.uint32)[0]
        is_duplicate = np.isin(self.tags, reply_tags)
        indices = reply_tags.searchsorted(self.tags[is_duplicate])
        totals[is_duplicate] = _unpack(group_reply["totals"], np.uint32)[0][indices]
        hosts[is_duplicate] = _unpack(group_reply["hosts"], np.int32)[0][indices]
        return self._addressed(totals, hosts)

    def _by_tag(self) -> tuple[np.ndarray, ...]:
        """Aggregate the entries by tag.

        Returns the indices that sort the entries by tag and, per tag, the number of entries, the total count, a
        candidate host shard and the count on that shard.
        """
        counts = host_counts = _unpack(self.requests["counts"], np.uint32)[0]
        hosts = self.askers
        if "hosts" in self.requests.column_names:
            hosts = _unpack(self.requests["hosts"], np.int32)[0]
            host_counts = _unpack(self.requests["hosted"], np.uint32)[0]
        by_tag = np.sort(
            self.tags.astype(np.uint64) << 32
            | np.arange(len(self.tags), dtype=np.uint64)
        )
        order = by_tag.astype(np.uint32)
        starts = run_starts(by_tag >> 32)
        n_entries = np.diff(starts, append=len(self.tags))
        sums = np.minimum(
            np.add.reduceat(counts[order], starts, dtype=np.int64), _MAX_COUNT
        )
        # Host selection is deterministic for a given set of shards, and evenly balanced across shards.
        selected = order[
            starts + np.add.reduceat(hosts[order], starts, dtype=np.int64) % n_entries
        ]
        return order, n_entries, sums, hosts[selected], host_counts[selected]

    def _addressed(self, totals: np.ndarray, hosts: np.ndarray) -> pa.Table:
        duplicates = np.flatnonzero(totals > 1)
        starts = run_starts(self.askers[duplicates])
        offsets = np.append(starts, len(duplicates))
        return pa.table(
            {
                "shard": self.askers[duplicates[starts]],
                "bucket": np.full(len(starts), self.requests["bucket"][0].as_py()),
                "tags": build_binary_array(self.tags[duplicates], offsets),
                "totals": build_binary_array(totals[duplicates], offsets),
                "hosts": build_binary_array(hosts[duplicates], offsets),
            }
        )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
