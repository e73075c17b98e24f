"""Language-agnostic text statistics for quality filtering: length, character composition and repetition."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabwright.llm.buffers import iter_chunks, flatten_bytes, value_counts
from tabwright.llm.words import WHITE_SPACE, Words

_BYTE_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE,
    "stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "symbol": b"#$%&*+<=>@\\^_|~{}[]",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "n_bytes",
    "n_words",
    "n_lines",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "byte_entropy",
    "word_length",
    "long_word_share",
    "words_per_line",
    "short_line_share",
    *(
        f"{metric}_{unit}_share"
        for unit in ("word", "bigram", "shingle", "line")
        for metric in ("distinct", "top")
    ),
)
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30
_HASH_BITS = 44


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the ``STATISTICS`` of each full text as a float array. All values are 0 for a null or empty text."""

    @arrow_udf("array<float>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in compute_batch_statistics(batches):
            yield pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(STATISTICS)), values.ravel()
            )

    return statistics(text)


def compute_batch_statistics(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Apply :func:`compute_statistics` to a stream of text batches, in chunks of bounded size."""
    return (
        compute_statistics(chunk)
        for texts in batches
        for chunk in iter_chunks(texts, row_bytes=1024)
    )


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text."""
    data, offsets = flatten_bytes(texts)
    histograms = np.stack(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    byte_freqs = histograms / np.maximum(np.diff(offsets), 1)[:, None]
    words = Words.of(pc.ascii_lower(texts))
    lines = Words.of(texts, b"\n")
    columns = [
        np.diff(offsets),
        words.counts,
        lines.counts,
        *(
            byte_freqs[:, list(byte_class)].sum(axis=1)
            for byte_class in _BYTE_CLASSES.values()
        ),
        (byte_freqs * np.log2(1 / np.where(byte_freqs > 0, byte_freqs, 1))).sum(axis=1),
        _segment_means(words.lengths, words.offsets),
        _segment_means(words.lengths > _LONG_WORD_BYTES, words.offsets),
        words.counts / np.maximum(lines.counts, 1),
        _segment_means(lines.lengths < _SHORT_LINE_BYTES, lines.offsets),
        *_repetition_ratios(words.hashes, words.offsets),
        *_repetition_ratios(*words.shingles(2)),
        *_repetition_ratios(*words.shingles(5)),
        *_repetition_ratios(lines.hashes, lines.offsets),
    ]
    return np.column_stack(columns).astype(np.float32)


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets]) / np.maximum(
        np.diff(offsets), 1
    )


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the ratio of distinct to total hashes and the relative frequency of the most common hash."""
    sizes = np.diff(offsets)
    row_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys, counts = value_counts(row_indices << _HASH_BITS | hashes >> (64 - _HASH_BITS))
    key_rows = (keys >> _HASH_BITS).astype(np.int64)
    max_counts = np.zeros_like(sizes)
    np.maximum.at(max_counts, key_rows, counts)
    return np.bincount(key_rows, minlength=len(sizes)) / np.maximum(
        sizes, 1
    ), max_counts / np.maximum(sizes, 1)
