"""Per-document word shingle sets, sorted by ascending document frequency."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tabwright.llm.buffers import iter_chunks, lengths_to_offsets, run_start_mask
from tabwright.llm.frames import (
    DOC_KEY_COLUMNS,
    Corpus,
    count_partitions,
    stage,
    count_shuffle_partitions,
)
from tabwright.llm.tally import REQUESTS_SCHEMA, DistributedHashCounter
from tabwright.llm.words import Words

SHARD_BYTES = 4 << 20
TOKEN = np.dtype("<u8")
_WORD_BYTES = 6


def build_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    min_shared: Fraction,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``n_rows`` and ``n_shingles`` per ``DOC_KEY_COLUMNS``, plus ``node`` and ``tokens`` for match candidates.

    A document is a candidate only if at least the fraction ``min_shared`` of its shingles also occurs elsewhere.
    ``tokens`` holds only those shingles, in ascending order; unique ones would sort first. A token's high byte grows
    with the shingle's document frequency and the rest is its hash. Identical sets have the same 128-bit ``node``.
    """
    corpus = Corpus.of(docs)
    n_shards = count_partitions(corpus.n_bytes, shard_bytes)
    counter = DistributedHashCounter.of(corpus.n_bytes / _WORD_BYTES)
    n_partitions = count_shuffle_partitions(docs.sparkSession, corpus.n_bytes)
    shard = pmod(xxhash64(*DOC_KEY_COLUMNS), lit(n_shards))
    shards = corpus.texts.withColumn("shard", shard).repartition(n_partitions, "shard")

    def request_counts(texts: pa.Table) -> pa.Table:
        return counter.request(
            texts["shard"][0].as_py(),
            np.concatenate(_distinct_shingles(texts, shingle_size)),
        )

    def encode_sets(texts: pa.Table, replies: pa.Table) -> pa.Table:
        sets = _distinct_shingles(texts, shingle_size)
        sizes = np.array([len(hashes) for hashes in sets])
        frequencies = np.split(
            counter.look_up(replies, np.concatenate(sets))[0],
            lengths_to_offsets(sizes)[1:-1],
        )
        nodes, tokens = zip(
            *(
                _encode_rarest_first(*pair, min_shared)
                for pair in zip(sets, frequencies)
            )
        )
        columns = {
            "n_shingles": sizes,
            "node": pa.array(nodes, pa.binary()),
            "tokens": pa.array(tokens, pa.binary()),
        }
        return pa.table(
            {name: texts[name] for name in (*DOC_KEY_COLUMNS, "n_rows")} | columns
        )

    # Both passes reuse the same shuffle of the texts.
    requests = shards.groupBy("shard").applyInArrow(request_counts, REQUESTS_SCHEMA)
    replies = counter.replies(requests, n_shards).repartition(n_partitions, "shard")
    schema = "doc_id long, text_key long, n_rows long, n_shingles long, node binary, tokens binary"
    return stage(
        shards.groupBy("shard")
        .cogroup(replies.groupBy("shard"))
        .applyInArrow(encode_sets, schema),
        "shingles",
    )


def _distinct_shingles(texts: pa.Table, shingle_size: int) -> list[np.ndarray]:
    sets = []
    for chunk in iter_chunks(texts["text"].combine_chunks()):
        hashes, offsets = Words.of(pc.ascii_lower(chunk)).shingles(shingle_size)
        sets += [
            doc_hashes[run_start_mask(doc_hashes)]
            for doc_hashes in map(np.sort, np.split(hashes, offsets[1:-1]))
        ]
    return sets


def _encode_rarest_first(
    hashes: np.ndarray, frequencies: np.ndarray, min_shared: Fraction
) -> tuple[bytes | None, bytes | None]:
    is_shared = frequencies > 1
    if np.count_nonzero(is_shared) < max(1, math.ceil(min_shared * len(hashes))):
        return None, None
    frequency_buckets = (4 * np.log2(frequencies[is_shared])).astype(np.uint64)
    tokens = np.sort(frequency_buckets << 56 | hashes[is_shared] >> 8).astype(TOKEN)
    return hashlib.blake2b(hashes, digest_size=16).digest(), tokens.tobytes()
