"""Importance resampling to select documents that resemble a target dataset (Xie et al. 2023).

Both datasets are modeled by their hashed word n-gram frequencies. A bucket's gain is its log-likelihood ratio of
target to corpus, and a document's weight is the mean gain of its n-grams. Adding Gumbel noise and taking the top
scores (Gumbel top-k) samples without replacement in proportion to ``exp(weight)``. Log values are stored as
fixed-point integers in thousandths, so sums do not depend on summation order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    floor,
    left,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from tabwright.llm.buffers import iter_chunks, lengths_to_offsets
from tabwright.llm.frames import stage, with_struct_fields
from tabwright.llm.terms import EncodedTerms
from tabwright.operators.ordering import number_rows
from tabwright.runtime import collect_bounded, map_concurrently, small_table

MAX_BUCKETS = 1 << 22
# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCORE_SCALE = 1000
# Upper bound on the number of distinct scores: logs of 64-bit counts are within +/-44 and the noise within +/-23.
_MAX_SCORES = 2 * (44 + 23) * _SCORE_SCALE
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of 1 to ``longest`` words, bucketed by the CRC-32 of their space-joined words modulo ``n_buckets``."""

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"N-grams need at least one word, and from 1 to {MAX_BUCKETS} buckets."
            )

    def histogram(self, docs: DataFrame) -> np.ndarray:
        """Count n-grams per bucket over the full text of all documents. Each task shuffles one count per bucket."""

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for texts in (
                chunk for batch in batches for chunk in iter_chunks(batch["text"])
            ):
                for buckets, codes, _ in self.by_length(
                    EncodedTerms.of(texts, SEPARATORS)
                ):
                    np.add.at(
                        counts, buckets, np.bincount(codes, minlength=len(buckets))
                    )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = docs.select("text").mapInArrow(
            count_buckets, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        histogram = np.zeros(self.n_buckets, np.int64)
        histogram[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return histogram

    def by_length(
        self, words: EncodedTerms
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, yield the distinct n-grams' buckets, each occurrence's code, and the per-text offsets.

        Each longer n-gram is encoded as a (prefix, next word) pair. Only distinct pairs are hashed, incrementally
        from the checksum of the prefix.
        """
        checksums, codes = words.checksums(), words.codes
        yield checksums % self.n_buckets, codes, words.offsets
        starts = np.arange(len(codes))
        text_ends = np.repeat(words.offsets[1:], words.counts)
        for shift in range(1, self.longest):
            has_next = starts + shift < text_ends[starts]
            starts = starts[has_next]
            pairs = pc.dictionary_encode(
                pa.array(
                    codes[has_next].astype(np.int64) << 32 | words.codes[starts + shift]
                )
            )
            prefix_codes, word_codes = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            suffixes = pc.binary_replace_slice(
                words.dictionary.take(word_codes), 0, 0, " "
            ).to_numpy(zero_copy_only=False)
            checksums = np.fromiter(
                map(zlib.crc32, suffixes, checksums[prefix_codes].tolist()), np.int64
            )
            codes = pairs.indices.to_numpy()
            yield checksums % self.n_buckets, codes, np.searchsorted(
                starts, words.offsets
            )


@dataclass(frozen=True)
class ImportanceModel:
    """The gain (log-likelihood ratio) of each ``ngrams`` bucket, in thousandths."""

    ngrams: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
    ) -> ImportanceModel:
        """Fit on the ``text`` column of both tables. Duplicate rows are counted and null texts are ignored.

        Bucket counts use add-one smoothing, so an empty table gives the uniform distribution.
        """
        corpus_counts, target_counts = (
            1.0 + n
            for n in map_concurrently(
                corpus.sparkSession, ngrams.histogram, [corpus, target]
            )
        )
        return cls(
            ngrams,
            np.floor(
                _SCORE_SCALE
                * np.log(
                    target_counts
                    * corpus_counts.sum()
                    / (corpus_counts * target_counts.sum())
                )
            ).astype(np.int64),
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (the mean n-gram gain, rounded down).

        All rows are preserved, and each is scored only on its full text. Null or wordless texts get three zeros.
        """
        # The broadcast holds at most MAX_BUCKETS values.
        ngrams = self.ngrams
        gains = docs.sparkSession.sparkContext.broadcast(self.gains)

        def compute_chunk_weights(texts: pa.Array) -> pa.Array:
            words = EncodedTerms.of(texts, SEPARATORS)
            sums, n_features = np.zeros((2, len(texts)), np.int64)
            for buckets, codes, offsets in ngrams.by_length(words):
                sums += np.diff(
                    lengths_to_offsets(gains.value.take(buckets).take(codes))[offsets]
                )
                n_features += np.diff(offsets)
            return pa.StructArray.from_arrays(
                [words.counts, n_features, sums // np.maximum(n_features, 1)],
                _WEIGHT_COLUMNS,
            )

        @arrow_udf(", ".join(f"{name} long" for name in _WEIGHT_COLUMNS))
        def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                compute_chunk_weights(chunk)
                for texts in batches
                for chunk in iter_chunks(texts)
            )

        return with_struct_fields(docs, compute_weights("text"))


def importance_resample(
    weighted_docs: DataFrame, percent: int, *, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a noisy ``score`` and, for sampled rows, a 1-based ``rank`` to the output of :meth:`ImportanceModel.weigh`.

    Among rows with at least ``min_words`` words, the top ``percent`` by score are sampled, rounded down. Ties are
    broken by smaller id (nulls last), then by fewer words. The noise depends only on the seed and the id, with a null
    id treated as an empty string, so duplicate rows get the same score but distinct ranks. All rows are preserved, and
    empty input returns no rows. Only rows at or above the cutoff score are sorted, in ranges that can split ties.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The drawn share lies from 0 to 100 percent.")
    scored = weighted_docs.drop("rank").withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    eligible_score = when(col("n_words") >= min_words, col("score")).alias("entry")
    tiebreaker = monotonically_increasing_id().alias("tie")
    staged = stage(
        scored.select(struct("*").alias("row"), eligible_score, tiebreaker), "scores"
    )

    counts = staged.where("entry IS NOT NULL").groupBy("entry").count()
    counts = sorted(
        collect_bounded(counts, _MAX_SCORES, "different scores"), reverse=True
    )
    *rank_offsets, n_eligible = accumulate((n for _, n in counts), initial=0)
    sample_size = n_eligible * percent // 100
    top_scores = [
        (score, offset)
        for (score, _), offset in zip(counts, rank_offsets)
        if offset < sample_size
    ]
    is_candidate = (
        coalesce(col("entry") >= top_scores[-1][0], lit(False))
        if top_scores
        else lit(False)
    )

    sort_keys = [asc_nulls_last("row.doc_id"), "row.n_words", "tie"]
    ranked = number_rows(staged.where(is_candidate), ["entry"], sort_keys, "place")
    ranked = ranked.join(
        broadcast(
            small_table(staged.sparkSession, top_scores, "entry long, ahead long")
        ),
        "entry",
    )
    rank = col("ahead") + col("place") + 1
    candidates = ranked.select("row.*", when(rank <= sample_size, rank).alias("rank"))
    return candidates.union(staged.where(~is_candidate).select("row.*", lit(None)))


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return floor(-_SCORE_SCALE * ln(-ln(uniform)))
