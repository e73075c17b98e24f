"""Benchmark decontamination: find documents that contain an exact or approximate match of a test item.

By the pigeonhole principle, if an item is split into k + 1 segments, any match with at most k edits contains one of
them unchanged. The corpus is therefore scanned for exact segment matches, and only the words around each match are
aligned with the item, using the bit-parallel algorithm of Myers (1999).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from tabwright.llm.buffers import iter_chunks, concat_ranges
from tabwright.llm.frames import (
    corpus_bytes,
    count_partitions,
    stage,
    stage_result,
    unused_column_name,
)
from tabwright.llm.words import Words, ngram_hashes
from tabwright.operators.joins import lookup_join, union_all

BLOCK_BYTES = 16 << 20
LEAKS_TYPE = (
    "array<struct<item_id: bigint, distance: int, end_word: bigint, n_words: bigint>>"
)
_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "end_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_KEY_WORDS = 4
_BITMAP_FILTER_BITS = 22


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id``, edit ``distance`` and ``end_word`` of each item's best match.

    ``items`` has ``item_id`` and ``text`` columns. Text is tokenized into lowercase alphanumeric words and individual
    Chinese and Japanese characters. An item of n words matches with up to ``error_rate * n`` word insertions, deletions
    or substitutions. Items shorter than ``min_words`` must match exactly. Very short items can match by chance, so each
    leak includes the item's ``n_words`` for callers to filter on. Null items and items with no words never match.

    Items are broadcast in blocks of about ``block_bytes``. Each block requires one scan of the documents, and only the
    matches are retained. All input rows are preserved, and a row's result depends only on its full text. ``leaks`` is
    empty if the text is null or empty, or if there are no items. Items are deduplicated, and ties between matches
    resolve to the earliest one.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "The error rate lies from 0 to below 1, and items need at least one word."
        )
    items = items.select(col("item_id").cast("long"), "text").distinct()
    n_blocks = count_partitions(corpus_bytes(items), block_bytes)

    def search_block(block_id: int) -> Column:
        block = items.where(pmod(xxhash64("*"), lit(n_blocks)) == block_id).toArrow()
        return sort_array(_search_leaks(docs, block, error_rate, min_words))

    def aggregate_leaks_by_digest() -> DataFrame:
        matches = union_all(
            [
                _materialize_leaks(docs, search_block(block_id))
                for block_id in range(n_blocks)
            ]
        )
        return matches.groupBy("digest").agg(
            sort_array(collect_list("leak")).alias("leaks")
        )

    if n_blocks == 1:
        return docs.withColumn("leaks", search_block(0))
    join_key = unused_column_name(docs, "digest")
    leaks = stage_result(aggregate_leaks_by_digest, "leaks").withColumnRenamed(
        "digest", join_key
    )
    joined = lookup_join(
        docs.drop("leaks").withColumn(join_key, _text_digest()), leaks, [join_key]
    ).drop(join_key)
    return joined.withColumn("leaks", coalesce("leaks", array().cast(LEAKS_TYPE)))


def best_alignment(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    Two bit vectors encode a column of the edit distance matrix: bit i marks a delta of +1 (``v_pos``) or -1 (``v_neg``)
    between row i and the row above.
    """
    match_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        matches = match_masks.get(symbol, 0)
        diagonal = ((((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg) & mask
        h_pos = v_neg | (mask ^ (diagonal | v_pos))
        h_neg = v_pos & diagonal
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & mask
        v_neg = diagonal & h_pos << 1
        if distance < best[0]:
            best = (distance, end)
    return best


class _PieceIndex:
    """Index of item segments sorted by prefix hash, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self.items = _split_words(items["text"].combine_chunks())
        self.n_words = self.items.counts
        self.budgets = np.floor(self.n_words * error_rate + 1e-9).astype(np.int64) * (
            self.n_words >= min_words
        )
        n_segments = np.where(self.n_words > 0, self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(n_segments)), n_segments)
        segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
        starts, ends = (
            self.n_words[item_idx] * (segment_idx + offset) // n_segments[item_idx]
            for offset in (0, 1)
        )

        key_lengths = np.minimum(ends - starts, _KEY_WORDS)
        keys = np.zeros(len(item_idx), np.uint64)
        self.key_sizes = np.unique(key_lengths).tolist()
        for size in self.key_sizes:
            size_mask = key_lengths == size
            keys[size_mask] = ngram_hashes(self.items.hashes, size)[
                (self.items.offsets[item_idx] + starts)[size_mask]
            ]
        order = np.argsort(keys)
        self.keys, self.owners, self.starts, self.lengths = (
            x[order] for x in (keys, item_idx, starts, ends - starts)
        )
        self.sieve = np.zeros(1 << _BITMAP_FILTER_BITS, bool)
        self.sieve[keys >> (64 - _BITMAP_FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        positions, segments = self._exact_hits(words)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        candidate_starts = defaultdict(set)
        for row, item, start in zip(
            rows.tolist(),
            self.owners[segments].tolist(),
            positions - self.starts[segments],
        ):
            candidate_starts[row, item].add(int(start - words.offsets[row]))

        leaks = [[] for _ in range(len(texts))]
        for (row, item), starts in candidate_starts.items():
            text = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            distance, end = self._verify(item, text, sorted(starts))
            if distance <= self.budgets[item]:
                leaks[row].append(
                    (self.item_ids[item], distance, end, self.n_words[item])
                )
        return pa.array(leaks, pa.list_(_LEAK))

    def _exact_hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        candidates = [np.empty((2, 0), np.int64)]
        for size in self.key_sizes:
            keys = ngram_hashes(words.hashes, size)
            positions = np.flatnonzero(
                self.sieve[(keys >> (64 - _BITMAP_FILTER_BITS)).view(np.int64)]
            )
            first, last = (
                self.keys.searchsorted(keys[positions], side)
                for side in ("left", "right")
            )
            candidates.append(
                np.stack(
                    [
                        np.repeat(positions, last - first),
                        concat_ranges(first, last - first),
                    ]
                )
            )
        positions, segments = np.concatenate(candidates, axis=1)
        lengths = self.lengths[segments]
        expected = self.items.hashes[
            concat_ranges(
                self.items.offsets[self.owners[segments]] + self.starts[segments],
                lengths,
            )
        ]
        mismatches = (
            words.hashes.take(concat_ranges(positions, lengths), mode="clip")
            != expected
        )
        is_exact_match = (
            np.bincount(
                np.repeat(np.arange(len(segments)), lengths), mismatches, len(segments)
            )
            == 0
        )
        return positions[is_exact_match], segments[is_exact_match]

    def _verify(
        self, item: int, text: np.ndarray, starts: list[int]
    ) -> tuple[int, int]:
        """Return the item's best alignment around the candidate start offsets, merging overlapping windows."""
        pattern = self.items.hashes[
            self.items.offsets[item] : self.items.offsets[item + 1]
        ].tolist()
        max_edits = int(self.budgets[item])
        gaps = [
            i
            for i in range(1, len(starts))
            if starts[i] - starts[i - 1] > len(pattern) + 2 * max_edits
        ]
        alignments = []
        for first, last in pairwise([0, *gaps, len(starts)]):
            start = max(starts[first] - max_edits, 0)
            stop = starts[last - 1] + len(pattern) + max_edits
            distance, end = best_alignment(pattern, text[start:stop].tolist())
            alignments.append((distance, start + end))
        return min(alignments)


def _search_leaks(
    docs: DataFrame, items: pa.Table, error_rate: float, min_words: int
) -> Column:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    @arrow_udf(LEAKS_TYPE)
    def match_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _PieceIndex(broadcast_items.value, error_rate, min_words)
        return (index.leaks(chunk) for texts in batches for chunk in iter_chunks(texts))

    return match_items("text")


def _materialize_leaks(docs: DataFrame, leaks: Column) -> DataFrame:
    """Stage one row per distinct text and leak. The outer explode stops Spark from rerunning the UDF for the filter."""
    matches = docs.select(
        _text_digest().alias("digest"), posexplode_outer(leaks).alias("place", "leak")
    )
    return stage(matches.where("place IS NOT NULL").distinct(), "hits")


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _split_words(texts: pa.Array) -> Words:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return Words.of(
        pc.replace_substring_regex(
            texts, r"([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
        ),
        _SEPARATORS,
    )
