"""Exact substring deduplication against earlier documents, using suffix arrays (Lee et al. 2022).

The corpus is split into shards, each with its own suffix array. To avoid comparing all pairs of shards, each window
of text is keyed by its anchor (minimizer): the smallest hash among its shorter substrings. Identical windows share
an anchor, so only windows with a repeated anchor need to be shuffled, and all their copies go to the same shard.
There they are looked up in the suffix array by binary search. Matches are confirmed on bytes, never on hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tabwright.llm.buffers import (
    GOLDEN_RATIO_64,
    build_binary_array,
    flatten_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from tabwright.llm.frames import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    Corpus,
    attach,
    count_partitions,
    stage,
    count_shuffle_partitions,
)
from tabwright.llm.suffix_array import SuffixArray
from tabwright.llm.tally import NO_HOST, REQUESTS_SCHEMA, DistributedHashCounter

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PASSAGES_SCHEMA = (
    "doc_id long, text_key long, start long, bytes binary, shard long, source long"
)
_SPANS_SCHEMA = "doc_id long, text_key long, start long, end long"
_LOCAL_SHARD = -1


@dataclass(frozen=True)
class Sharding:
    """Partitioning and skew settings. None of them affects the result.

    A passage is routed to a shard containing its anchor if at most ``max_guests`` other passages are. More frequent
    anchors are hash-partitioned and salted by window, with one extra salt per ``salt_passages`` occurrences. Passages
    are deduplicated across ``fan_in`` shards at a time, so that no shard receives a copy from every other shard.
    """

    shard_bytes: int = 1 << 19
    max_guests: int = 64
    salt_passages: int = 1 << 15
    fan_in: int = 1 << 12

    @property
    def segment_bytes(self) -> int:
        """Size of the overlapping segments used to distribute long documents across shards."""
        return max(1, self.shard_bytes // 32)


def remove_repeats(
    docs: DataFrame, width: int = 50, sharding: Sharding = Sharding()
) -> DataFrame:
    """Add ``removed`` (the spans from :func:`repeated_spans`) and ``kept`` (the remaining UTF-8 bytes of the text).

    A span boundary may split a multi-byte character. All rows are preserved; a null text yields an empty ``kept``.
    """
    spans = array_sort(collect_list(struct("start", "end"))).alias("removed")
    with_spans = attach(
        docs, repeated_spans(docs, width, sharding).groupBy(*DOC_KEY_COLUMNS).agg(spans)
    )
    with_spans = with_spans.withColumn(
        "removed", coalesce("removed", array().cast(SPANS_TYPE))
    )
    return with_spans.withColumn(
        "kept", arrow_udf(_remove_spans, "binary")("text", "removed")
    )


def repeated_spans(
    docs: DataFrame, width: int = 50, sharding: Sharding = Sharding()
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``start`` and ``end`` for each maximal byte range covered by duplicate windows.

    A window is ``width`` bytes of one document's input text, and is a duplicate if it also occurs in a document with
    a smaller id. Texts are never truncated; null texts and those shorter than a window have no spans. Rows that share
    an id are not deduplicated against each other, and the spans of duplicate rows are listed once. Null ids sort
    last. Empty input returns no rows.
    """
    if width < 8:
        raise ValueError("A window has at least eight bytes.")
    corpus = Corpus.of(docs)
    router = _ShardRouter.of(width, corpus.n_bytes, sharding)
    n_partitions = count_shuffle_partitions(docs.sparkSession, 2 * corpus.n_bytes)
    shard = pmod(xxhash64(*DOC_KEY_COLUMNS, "start"), lit(router.n_shards))
    segments = _split_segments(corpus.texts, width, sharding.segment_bytes)
    # All three passes reuse this shuffle of the texts.
    segments = segments.withColumn("shard", shard).repartition(n_partitions, "shard")

    def request_counts(local: pa.Table) -> pa.Table:
        return router.request(local)

    def route_passages(local: pa.Table, replies: pa.Table) -> pa.Table:
        return router.send(local, replies)

    def find_duplicates(local: pa.Table, remote: pa.Table) -> pa.Table:
        return _find_shard_duplicates(_Passages(local, width), _Passages(remote, width))

    def cogroup_with_segments(messages: DataFrame):
        return segments.groupBy("shard").cogroup(
            messages.repartition(n_partitions, "shard").groupBy("shard")
        )

    replies = router.tally.replies(
        segments.groupBy("shard").applyInArrow(request_counts, REQUESTS_SCHEMA),
        router.n_shards,
    )
    remote, spans = _tree_deduplicate(
        cogroup_with_segments(replies).applyInArrow(route_passages, _PASSAGES_SCHEMA),
        router.n_shards,
        sharding.fan_in,
    )
    return stage(
        _merge_spans(
            spans.unionByName(
                cogroup_with_segments(remote).applyInArrow(
                    find_duplicates, _SPANS_SCHEMA
                )
            )
        ),
        "repeated-spans",
    )


class _Passages:
    """Concatenated document passages. Windows are indexed by start position; ``whole`` marks the complete ones."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.table, self.width = table, width
        self.data, self.offsets = flatten_bytes(table["bytes"])
        self.whole = np.ones(len(self.data), bool)
        self.whole[(self.offsets[1:, None] - np.arange(1, width)).ravel()] = False

    def doc_ids(self) -> np.ndarray:
        """Return each window's document id. Incomplete windows and null ids get ``MAX_DOC_ID`` so they sort last."""
        ids = self.table["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        return np.where(self.whole, np.repeat(ids, np.diff(self.offsets)), MAX_DOC_ID)

    def cut(self, labels: np.ndarray) -> pa.Table:
        """Return one passage per run of complete windows with the same shard label, skipping ``_LOCAL_SHARD``."""
        labels = np.where(self.whole, labels, _LOCAL_SHARD)
        bounds = np.append(run_starts(labels), len(labels))
        runs = np.flatnonzero(labels[bounds[:-1]] != _LOCAL_SHARD)
        starts = bounds[runs]
        lengths = bounds[runs + 1] - bounds[runs] + self.width - 1
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        return pa.table(
            {
                **{name: self.table[name].take(rows) for name in DOC_KEY_COLUMNS},
                "start": self.table["start"].to_numpy()[rows]
                + starts
                - self.offsets[rows],
                "bytes": build_binary_array(
                    self.data[concat_ranges(starts, lengths)],
                    lengths_to_offsets(lengths),
                ),
                "shard": labels[starts].astype(np.int64),
            }
        )

    def select(self, mask: np.ndarray) -> _Passages:
        """Return the passages formed by the windows selected in ``mask``."""
        return _Passages(self.cut(mask.astype(np.int8) + _LOCAL_SHARD), self.width)

    def split_off_copies(self) -> tuple[_Passages, _Passages]:
        """Split the passages into first occurrences (smallest document id) and their exact duplicates."""
        codes = (
            self.table["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        ids = self.table["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        min_ids = np.full(len(codes), MAX_DOC_ID)
        np.minimum.at(min_ids, codes, ids)
        is_duplicate = ids > min_ids[codes]
        return _Passages(self.table.filter(~is_duplicate), self.width), _Passages(
            self.table.filter(is_duplicate), self.width
        )

    def spans(self) -> pa.Table:
        """Return each passage's byte range within its document."""
        ends = self.table["start"].to_numpy() + np.diff(self.offsets)
        return pa.table(
            {
                **{name: self.table[name] for name in (*DOC_KEY_COLUMNS, "start")},
                "end": ends,
            }
        )


@dataclass(frozen=True)
class _ShardRouter:
    """Routes identical windows to the same shard, using only their bytes and the corpus-wide anchor counts."""

    width: int
    anchor_bytes: int
    n_shards: int
    salt_passages: int
    tally: DistributedHashCounter

    @classmethod
    def of(cls, width: int, n_bytes: int, sharding: Sharding) -> _ShardRouter:
        anchor_bytes = max(8, width * 9 // 16)
        counter = DistributedHashCounter.of(
            2 * n_bytes / (width - anchor_bytes + 2), sharding.max_guests
        )
        return cls(
            width,
            anchor_bytes,
            count_partitions(n_bytes, sharding.shard_bytes),
            sharding.salt_passages,
            counter,
        )

    def request(self, segments: pa.Table) -> pa.Table:
        return self.tally.request(
            segments["shard"][0].as_py(),
            self._anchor_runs(_Passages(segments, self.width))[0],
        )

    def send(self, segments: pa.Table, replies: pa.Table) -> pa.Table:
        passages = _Passages(segments, self.width)
        source_shard = segments["shard"][0].as_py()
        anchors, starts, lengths = self._anchor_runs(passages)
        counts, hosts = self.tally.look_up(replies, anchors)
        shards = np.where(
            hosts == NO_HOST, (anchors % self.n_shards).astype(np.int64), hosts
        )
        targets = np.full(len(passages.data), _LOCAL_SHARD, np.int32)
        repeated = counts > 1
        targets[concat_ranges(starts[repeated], lengths[repeated])] = np.repeat(
            shards[repeated], lengths[repeated]
        )

        skewed = (hosts == NO_HOST) & (counts > self.salt_passages)
        windows = concat_ranges(starts[skewed], lengths[skewed])
        n_salts = np.repeat(counts[skewed] // self.salt_passages + 1, lengths[skewed])
        salts = (_substring_hashes(passages.data, self.width, windows) >> 1).astype(
            np.int64
        ) % n_salts
        targets[windows] = (targets[windows] + salts) % self.n_shards

        outgoing = passages.cut(
            np.where(targets == source_shard, _LOCAL_SHARD, targets)
        )
        return outgoing.append_column(
            "source", pa.array(np.full(outgoing.num_rows, source_shard))
        )

    def _anchor_runs(
        self, passages: _Passages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and length of each run of complete windows that share an anchor."""
        min_hashes = _substring_hashes(
            passages.data, self.anchor_bytes, slice(len(passages.data))
        )
        covered = 1
        while step := min(covered, self.width - self.anchor_bytes + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        complete = passages.whole[: len(min_hashes)]
        starts = np.flatnonzero(
            np.append(
                True,
                (min_hashes[1:] != min_hashes[:-1]) | (complete[1:] != complete[:-1]),
            )
        )
        lengths = np.diff(starts, append=len(min_hashes))
        valid = complete[starts]
        return mix64(min_hashes[starts[valid]]), starts[valid], lengths[valid]


def _find_shard_duplicates(local: _Passages, incoming: _Passages) -> pa.Table:
    """Return the local and incoming spans whose windows also occur in an earlier document in either input."""
    remote, exact_duplicates = incoming.split_off_copies()
    index = SuffixArray.of(local.data, local.width)
    groups = np.full(len(remote.data), -1)
    groups[remote.whole] = index.find(remote.data, np.flatnonzero(remote.whole))
    matched = groups >= 0
    local_ids = local.doc_ids()
    remote_ids = remote.doc_ids()
    min_ids = _min_doc_id_per_group(index.group, local_ids)
    np.minimum.at(min_ids, groups[matched], remote_ids[matched])
    is_remote_dup = matched.copy()
    is_remote_dup[matched] = remote_ids[matched] > min_ids[groups[matched]]

    # Remote windows with no local match can still be duplicates of each other.
    unmatched = remote.select(~matched)
    unmatched_groups = SuffixArray.of(unmatched.data, local.width).group
    unmatched_ids = unmatched.doc_ids()
    is_unmatched_dup = unmatched_ids > _min_doc_id_per_group(
        unmatched_groups, unmatched_ids
    ).take(unmatched_groups)
    is_local_dup = local_ids > min_ids.take(index.group)
    duplicates = [
        local.select(is_local_dup),
        remote.select(is_remote_dup),
        unmatched.select(is_unmatched_dup),
    ]
    return pa.concat_tables(
        [passages.spans() for passages in (*duplicates, exact_duplicates)]
    )


def _min_doc_id_per_group(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return each group's smallest document id, stored at the position of the group's representative."""
    min_ids = doc_ids.copy()
    duplicates = np.flatnonzero(groups != np.arange(len(groups), dtype=groups.dtype))
    np.minimum.at(min_ids, groups[duplicates], doc_ids[duplicates])
    return min_ids


def _substring_hashes(
    data: np.ndarray, length: int, positions: np.ndarray | slice
) -> np.ndarray:
    words = sliding_uint64(data, length)
    hashes = words[positions] * GOLDEN_RATIO_64
    for offset in (*range(8, length - 8, 8), length - 8):
        hashes ^= hashes >> 32
        hashes += words[offset:][positions]
        hashes *= GOLDEN_RATIO_64
    return hashes ^ (hashes >> 32)


def _split_segments(texts: DataFrame, width: int, segment_bytes: int) -> DataFrame:
    texts = texts.select(
        *DOC_KEY_COLUMNS, col("text").cast("binary").alias("bytes")
    ).where(F.length("bytes") >= width)
    starts = texts.withColumn(
        "start",
        explode(sequence(lit(0), F.length("bytes") - width, lit(segment_bytes))),
    )
    segment = substring("bytes", col("start") + 1, segment_bytes + width - 1)
    return starts.select(
        *DOC_KEY_COLUMNS, col("start").cast("long"), segment.alias("bytes")
    )


def _tree_deduplicate(
    passages: DataFrame, n_sources: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate passages with a tree reduction. Return the remaining passages and the spans of those removed."""
    span_columns = [
        *DOC_KEY_COLUMNS,
        "start",
        (col("start") + F.length("bytes")).alias("end"),
    ]
    duplicate_spans = passages.select(span_columns).limit(0)
    while n_sources > fan_in:
        n_sources = count_partitions(n_sources, fan_in)
        doc_id = coalesce("doc_id", lit(MAX_DOC_ID))
        min_doc_id = F.min(doc_id).over(
            Window.partitionBy("bytes", col("source") % n_sources)
        )
        flagged = stage(passages.withColumn("later", doc_id > min_doc_id), "passages")
        passages = flagged.where("NOT later").drop("later")
        duplicate_spans = duplicate_spans.union(
            flagged.where("later").select(span_columns)
        )
    return passages.drop("source"), duplicate_spans


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end: Column = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("start") > prev_max_end)
    numbered = flagged.withColumn("run", count_if("opens").over(doc_window))
    return (
        numbered.groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    spans = removed.flatten()
    n_spans = removed.value_lengths().to_numpy()
    starts, ends = (
        spans.field(name).to_numpy() + np.repeat(offsets[:-1], n_spans)
        for name in ("start", "end")
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return build_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(n_spans)],
    )
