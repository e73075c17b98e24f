"""Inverted index of a corpus, with term frequencies per language and document group."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.llm.buffers import iter_chunks, run_start_mask, run_starts
from tabwright.llm.terms import EncodedTerms

# All ASCII characters except letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
BATCH_BYTES = 16 << 20
_PACKED_POSTINGS_SCHEMA = "lang string, stripe long, terms string, groups array<int>, counts array<int>, n_docs array<int>"


def build_term_index(
    texts: DataFrame, min_doc_freq: int, n_tasks: int, load_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Build postings ``(lang, term, group, count, lang_count, is_first)`` from ``(lang, group, text)`` rows.

    Only terms in at least ``min_doc_freq`` texts of a language are kept, and ``is_first`` flags one posting for each.
    Tasks pre-aggregate batches of ``load_bytes`` of text and pack the counts by term hash bucket (``stripe``) for a
    single shuffle. This limits skew: even the most frequent term produces only one posting per batch and group, and
    large groups are spread across all buckets.
    """
    packed = texts.select("lang", "group", "text").mapInArrow(
        partial(_count_terms, n_tasks, load_bytes), _PACKED_POSTINGS_SCHEMA
    )
    unpack_expr = "inline(arrays_zip(split(terms, ' '), groups, counts, n_docs)) AS (term, group, count, n_docs)"
    postings = packed.repartition(n_tasks, "lang", "stripe").selectExpr(
        "lang", "stripe", unpack_expr
    )
    group_counts = postings.groupBy("lang", "stripe", "term", "group").agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    )
    term_window = Window.partitionBy("term", "lang", "stripe")
    term_stats = {
        "lang_docs": F.sum("n_docs").over(term_window),
        "lang_count": F.sum("count").over(term_window),
        "is_first": col("group") == F.min("group").over(term_window),
    }
    filtered = group_counts.withColumns(term_stats).where(
        col("lang_docs") >= min_doc_freq
    )
    return filtered.select("lang", "term", "group", "count", "lang_count", "is_first")


def _count_terms(
    n_tasks: int, load_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches, load_bytes):
        batch = batch.sort_by([("lang", "ascending"), ("group", "ascending")])
        lang_indices = pc.dictionary_encode(batch["lang"]).indices.to_numpy()
        for start, stop in pairwise([*run_starts(lang_indices), len(batch)]):
            # Use several buckets per task to reduce skew from hash partitioning.
            yield _build_packed_postings(batch[start:stop], 8 * n_tasks)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], load_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_chunks(batch["text"], load_bytes // 8):
            buffer.append(batch[: len(chunk)])
            batch = batch[len(chunk) :]
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            if buffered_bytes >= load_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_packed_postings(texts: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Count terms and pack the postings into one row per hash bucket.

    ``texts`` must have a single language and be sorted by group. One sort orders occurrences by bucket, term and group.
    """
    encoded = EncodedTerms.of(texts["text"], SEPARATORS)
    buckets = encoded.checksums() % n_buckets
    bucket_order = np.argsort(buckets)
    keys = np.argsort(bucket_order)[encoded.codes] << 32
    keys |= np.repeat(np.arange(len(texts), dtype=np.int32), encoded.counts)
    keys.sort()
    groups = texts["group"].to_numpy()[keys.astype(np.int32)]
    posting_starts = np.flatnonzero(run_start_mask(keys >> 32) | run_start_mask(groups))
    n_docs = np.add.reduceat(run_start_mask(keys), posting_starts, dtype=np.int32)
    terms = bucket_order[keys[posting_starts] >> 32]
    bucket_starts = run_starts(buckets[terms])
    group_by_bucket = partial(
        pa.ListArray.from_arrays, np.append(bucket_starts, len(terms)).astype(np.int32)
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(texts["lang"][0], len(bucket_starts)),
            "stripe": buckets[terms[bucket_starts]],
            "terms": pc.binary_join(
                group_by_bucket(encoded.dictionary.take(terms)), b" "
            ).view(pa.string()),
            "groups": group_by_bucket(groups[posting_starts]),
            "counts": group_by_bucket(
                np.diff(posting_starts, append=len(keys)).astype(np.int32)
            ),
            "n_docs": group_by_bucket(n_docs),
        }
    )
