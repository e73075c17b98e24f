"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits a few centroids per
language to cover different writing styles. The centroid with the highest cosine similarity gives the prediction, and
a text is rejected if that similarity is far below what is typical for texts of the same language and length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    octet_length,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from tabwright.llm.buffers import iter_chunks, value_counts
from tabwright.llm.frames import (
    doc_key_columns,
    stage,
    text_key,
    unused_column_name,
    with_struct_fields,
)
from tabwright.operators.joins import lookup_join
from tabwright.runtime import collect_bounded, small_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
N_CENTROIDS = 4
SAMPLE_BYTES = 2 << 20
REJECTION_RATIO = 0.5
REJECTION_DEVIATIONS = 4.0
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 3
_LENGTH_CLASSES = 2 * _FEATURE_BITS + 1
# 32-bit multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    Column j of ``centroids`` belongs to ``languages[owners[j]]``. ``floors`` holds the rejection thresholds, indexed
    by language and length class.
    """

    languages: Sequence[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray

    @classmethod
    def fit(
        cls,
        train_docs: DataFrame,
        *,
        n_centroids: int = N_CENTROIDS,
        sample_bytes: int = SAMPLE_BYTES,
        reject_ratio: float = REJECTION_RATIO,
        reject_deviations: float = REJECTION_DEVIATIONS,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

        Centroids are fitted on a hash-based sample of about ``sample_bytes`` of distinct texts per language.
        Document frequencies and rejection thresholds use all rows. Each threshold is ``reject_ratio`` times the mean
        cosine similarity or ``reject_deviations`` standard deviations below that mean, whichever is lower.
        """
        model = cls.clustered(train_docs, n_centroids, sample_bytes)
        scored = with_struct_fields(
            train_docs.select("text", "lang").where(_is_training_example()),
            model._verdict(train_docs),
        )
        return replace(
            model, floors=model._floors(scored, reject_ratio, reject_deviations)
        )

    @classmethod
    def clustered(
        cls,
        train_docs: DataFrame,
        n_centroids: int = N_CENTROIDS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> LanguageModel:
        """Train as in :meth:`fit`, but skip the calibration pass and leave all rejection thresholds at zero."""
        train_docs = train_docs.select("text", "lang").where(_is_training_example())
        sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
        lang_stats = train_docs.groupBy("lang").agg(
            count("*"), F.sum(octet_length("text")), F.min(sample_key)
        )
        lang_stats = sorted(collect_bounded(lang_stats, MAX_LANGUAGES, "languages"))
        languages = [row.lang for row in lang_stats]
        idf = (
            np.log(
                (1 + sum(row[1] for row in lang_stats))
                / (1 + _document_frequencies(train_docs))
            ).astype(np.float32)
            + 1
        )

        rates = [
            (lang, max(sample_bytes / n_bytes, min_sample_key))
            for lang, _, n_bytes, min_sample_key in lang_stats
        ]
        rates = small_table(train_docs.sparkSession, rates, "lang string, rate double")
        sample = (
            train_docs.join(broadcast(rates), "lang")
            .where(sample_key <= col("rate"))
            .distinct()
        )

        def fit_centroids(texts: pa.Table) -> pa.Table:
            vectors = list(
                _Vectorizer(idf).vectors(texts["text"].combine_chunks().sort())
            )
            centroids = _spherical_kmeans(vectors, n_centroids)
            return pa.table(
                {"lang": texts["lang"][:1], "centroids": [centroids.tobytes()]}
            )

        centroid_bytes = dict(
            sample.groupBy("lang")
            .applyInArrow(fit_centroids, "lang string, centroids binary")
            .collect()
        )
        centroids = np.frombuffer(
            b"".join(centroid_bytes[lang] for lang in languages), np.float32
        ).reshape(-1, _N_FEATURES)
        lang_indices = np.repeat(
            np.arange(len(languages)),
            [len(centroid_bytes[lang]) // (4 * _N_FEATURES) for lang in languages],
        )
        return cls(
            languages,
            idf,
            centroids.T.copy(),
            lang_indices,
            np.zeros((len(languages), _LENGTH_CLASSES)),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its cosine similarity ``score`` and a low-score flag ``rejected``.

        All rows are preserved, and each prediction depends only on the row's full text. If the text is null or has no
        letters, or the model has no languages, the row is rejected as ``und`` with score 0. Ties are broken by
        language name in ascending order.
        """
        return with_struct_fields(docs, self._verdict(docs).dropFields("length_class"))

    def keep_typical(
        self,
        docs: DataFrame,
        reject_ratio: float = REJECTION_RATIO,
        reject_deviations: float = REJECTION_DEVIATIONS,
    ) -> DataFrame:
        """Return the rows that :meth:`identify` accepts, unchanged, using thresholds calibrated on the labelled rows.

        Each text is scored once, and only the scores are materialized to compute and apply the thresholds. Texts with
        no letters are dropped, unlabelled rows are filtered like any other, and empty input produces empty output.
        """
        rows = docs.select(
            *doc_key_columns(),
            "text",
            when(_is_training_example(), col("lang")).alias("lang"),
        )
        scored = stage(
            with_struct_fields(rows, self._verdict(docs)).drop("text"),
            "language-scores",
        )
        thresholds = np.ndenumerate(
            self._floors(scored, reject_ratio, reject_deviations)
        )
        thresholds = [
            (self.languages[lang_idx], length_class, threshold)
            for (lang_idx, length_class), threshold in thresholds
        ]
        thresholds = small_table(
            docs.sparkSession,
            thresholds,
            "lang_pred string, length_class long, floor double",
        )
        with_thresholds = scored.join(
            broadcast(thresholds), ["lang_pred", "length_class"], "left"
        )

        key_col = unused_column_name(docs, "text_key")
        flag_col = unused_column_name(docs, "rejected")
        rejected = with_thresholds.where("score <= coalesce(floor, 0)").select(
            "doc_id", col("text_key").alias(key_col)
        )
        rejected = rejected.distinct().withColumn(flag_col, lit(True))
        flagged = lookup_join(
            docs.withColumn(key_col, text_key()), rejected, ["doc_id", key_col]
        )
        return flagged.where(col(flag_col).isNull()).drop(key_col, flag_col)

    def _verdict(self, docs: DataFrame) -> Column:
        # The broadcast size is bounded: a few fixed-length centroids for each of at most MAX_LANGUAGES languages.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        @arrow_udf(
            "lang_pred string, score double, rejected boolean, length_class long"
        )
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = LanguageModel(**broadcast_model.value)
            vectorizer = _Vectorizer(model.idf)
            for texts in batches:
                columns = zip(*map(model._nearest, vectorizer.vectors(texts)))
                yield pa.StructArray.from_arrays(
                    list(columns), ["lang_pred", "score", "rejected", "length_class"]
                )

        return predict_language("text")

    def _nearest(self, vector: Vector) -> tuple[str, float, bool, int]:
        features, weights = vector
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True, 0
        similarities = weights @ self.centroids.take(features, axis=0)
        best_idx = similarities.argmax()
        length_class = (len(features) ** 2).bit_length() - 1
        lang_idx = self.owners[best_idx]
        score = min(round(float(similarities[best_idx]), 5), 1.0)
        return (
            self.languages[lang_idx],
            score,
            bool(score <= self.floors[lang_idx, length_class]),
            length_class,
        )

    def _floors(self, scored: DataFrame, ratio: float, deviations: float) -> np.ndarray:
        # Use conditional aggregation, since a filter would make Spark evaluate the prediction UDF twice.
        correct_score = when(col("lang") == col("lang_pred"), col("score"))
        threshold = least(
            ratio * avg(correct_score),
            avg(correct_score) - deviations * stddev_pop(correct_score),
        )
        class_thresholds = scored.groupBy("lang", "length_class").agg(
            F.round(threshold, 4)
        )
        observed = sorted(
            row for row in class_thresholds.collect() if row[2] is not None
        )
        thresholds = np.zeros_like(self.floors)
        for lang_idx, language in enumerate(self.languages):
            knots = [
                (0, 0.0),
                *(
                    (length_class, threshold)
                    for lang, length_class, threshold in observed
                    if lang == language
                ),
            ]
            thresholds[lang_idx] = np.interp(np.arange(_LENGTH_CLASSES), *zip(*knots))
        return thresholds.clip(0)


class _Vectorizer:
    """Extracts hashed character n-grams from lowercased text, collapsing each run of non-letters to one space."""

    def __init__(self, idf: np.ndarray | None = None) -> None:
        self.idf = idf
        self.is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct features and their counts."""
        for chunk in iter_chunks(texts):
            for text in pc.utf8_lower(chunk).to_pylist():
                codepoints = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
                letter_mask = self.is_letter.take(codepoints)
                keep_mask = letter_mask.copy()
                keep_mask[1:] |= letter_mask[:-1]
                keep_mask[0] = True
                codepoints = (codepoints * letter_mask)[keep_mask] + np.uint32(1)
                hashes = np.uint32(0)
                features = []
                for size in range(1, min(_LONGEST_NGRAM, len(codepoints)) + 1):
                    hashes = (
                        (hashes ^ hashes >> 15) + codepoints[size - 1 :]
                    ) * _HASH_MULTIPLIER
                    features.append(
                        (hashes[codepoints > 1] if size == 1 else hashes)
                        >> (32 - _FEATURE_BITS)
                    )
                    hashes = hashes[:-1]
                yield value_counts(np.concatenate(features))

    def vectors(self, texts: pa.Array) -> Iterator[Vector]:
        """Yield each text's features and their L2-normalized TF-IDF weights, using sublinear term frequency."""
        for features, counts in self.counts(texts):
            weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
            yield features, weights / np.sqrt(weights @ weights)


def _is_training_example() -> Column:
    return col("lang").isNotNull() & col("text").rlike(r"\p{L}")


def _document_frequencies(train_docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectorizer = _Vectorizer()
        doc_freqs = np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            for features, _ in vectorizer.counts(batch["text"]):
                doc_freqs[features] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    partial_counts = train_docs.select("text").mapInArrow(
        count_partition, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), _N_FEATURES
    )


def _spherical_kmeans(
    vectors: Sequence[Vector], n_clusters: int, max_iter: int = 10
) -> np.ndarray:
    """Return unit-norm centroids, one per row.

    Clusters are initialized by text length quantile, and empty clusters are dropped.
    """
    length_order = np.argsort([len(features) for features, _ in vectors], kind="stable")
    labels = np.argsort(length_order) * n_clusters // len(vectors)
    for _ in range(max_iter):
        sums = np.zeros((n_clusters, _N_FEATURES), np.float32)
        for label, (features, weights) in zip(labels, vectors):
            sums[label, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        prev_labels = labels
        labels = np.array(
            [(centroids[:, features] @ w).argmax() for features, w in vectors]
        )
        if np.array_equal(prev_labels, labels):
            break
    return centroids
