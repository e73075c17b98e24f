"""Split a batch of texts into words and dictionary-encode them per batch, using Arrow string kernels."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.buffers import lengths_to_offsets


@dataclass(frozen=True)
class EncodedTerms:
    """Dictionary-encoded words of a batch of texts.

    The words of text i are ``codes[offsets[i]:offsets[i + 1]]``. ``dictionary`` maps each code to its UTF-8 bytes.
    """

    dictionary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str) -> EncodedTerms:
        """Lowercase ASCII letters, split on a regex of ASCII ``separators`` and encode. A null text has no words."""
        tokens = pc.split_pattern_regex(
            pc.ascii_lower(texts.fill_null("")).cast(pa.binary()), separators
        )
        flat_tokens = pc.list_flatten(tokens)
        is_word = pc.binary_length(flat_tokens).to_numpy() > 0
        encoded = pc.dictionary_encode(flat_tokens.filter(is_word))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def checksums(self) -> np.ndarray:
        """Return the CRC-32 of each word in the dictionary."""
        return np.fromiter(
            map(zlib.crc32, self.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
