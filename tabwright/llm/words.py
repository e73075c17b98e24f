"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabwright.llm.buffers import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The hash and byte length of each word in a batch. The words of text i span ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts into words (maximal runs of non-separator bytes) and hash each word."""
        data, offsets = flatten_bytes(texts)
        is_word_byte = np.isin(np.arange(256), list(separators), invert=True).take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_slices(data, starts, lengths),
            lengths,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ``size``-word shingle hashes, with offsets. A shorter, non-empty text has one shingle."""
        counts = self.counts
        starts = self.offsets[:-1] + size * np.arange(len(counts))
        padded = np.zeros(len(self.hashes) + size * len(counts), np.uint64)
        padded[concat_ranges(starts, counts)] = self.hashes
        n_shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        return ngram_hashes(padded, size)[
            concat_ranges(starts, n_shingles)
        ], lengths_to_offsets(n_shingles)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive hashes."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for step in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[step : step + n_ngrams]
    return mix64(combined)


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    n_blocks = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(np.zeros_like(starts), n_blocks)
    bytes_left = np.repeat(lengths, n_blocks) - block_offsets
    blocks = (
        sliding_uint64(data)[np.repeat(starts, n_blocks) + block_offsets]
        & _LOW_BYTES[np.minimum(bytes_left, 8)]
    )
    sums = np.cumsum(mix64(blocks + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64))
    return np.diff(sums[lengths_to_offsets(n_blocks)[1:] - 1], prepend=np.uint64(0))
