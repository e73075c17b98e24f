"""Encode texts as token ids using any tokenizer file supported by the ``tokenizers`` library."""

from __future__ import annotations

import array
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tabwright.llm.buffers import (
    build_binary_array,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 2_000_000
_CHUNK_BYTES = 4 << 20
_LIBRARY_CALL_BYTES = 1 << 17
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = " It's  Zoë's,\tNAÏVE café.\r\n\n12 Monkeys, (e.g. THIS one)... "

RaggedArray = tuple[np.ndarray, np.ndarray]
TextEncoder = Callable[[pa.Array], Iterator[pa.Array]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the tokenizer's folder, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, *, by_words: bool = False
) -> DataFrame:
    """Add an ``ids`` column using :func:`text_encoder`. All rows are kept, and a row's ids depend only on its text."""
    encode = text_encoder(docs.sparkSession, tokenizer_path, end_id, by_words=by_words)

    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (ids for texts in batches for ids in encode(texts))

    return docs.withColumn("ids", token_ids("text"))


def text_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int, *, by_words: bool = False
) -> TextEncoder:
    """Return a function that encodes text batches in chunks on executors. Only the driver needs the tokenizer file.

    Each text is encoded as its token ids followed by ``end_id``, as little-endian unsigned 32-bit integers; a null or
    empty text gives only ``end_id``. Set ``by_words`` only if the tokenizer lowercases, drops whitespace and splits
    letters from punctuation. Each distinct word is then encoded once per worker, which is several times faster.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    if by_words and not _CachingEncoder(definition).works_by_words():
        raise ValueError(f"{tokenizer_path} does not encode each word by itself.")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for ids, offsets in map(
            encoder.by_words if by_words else encoder.directly,
            iter_chunks(texts, _CHUNK_BYTES),
        ):
            yield build_binary_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )

    return encode


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded words. Results are a flat array of token ids plus offsets."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, ID_TYPE)
        self.offsets = np.zeros(1, np.int64)

    def directly(self, texts: pa.Array) -> RaggedArray:
        ids, offsets = array.array("I"), [0]
        for chunk in iter_chunks(texts, _LIBRARY_CALL_BYTES):
            for encoding in self.tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.asarray(ids, ID_TYPE), np.array(offsets)

    def by_words(self, texts: pa.Array) -> RaggedArray:
        return _encode_by_word(
            texts.cast(pa.string()),
            lambda words: _encode_by_word(_normalize_words(words), self._remembered),
        )

    def works_by_words(self) -> bool:
        return np.array_equal(
            self.by_words(pa.array([_PROBE_TEXT]))[0],
            self.directly(pa.array([_PROBE_TEXT]))[0],
        )

    def _remembered(self, words: pa.Array) -> RaggedArray:
        # When the cache is full, evict the newer half, since frequent words tend to be seen first.
        if len(self.words) > REMEMBERED_WORDS or len(self.ids) > 8 * REMEMBERED_WORDS:
            half = len(self.words) // 2
            self.words, self.offsets = self.words[:half], self.offsets[: half + 1]
            self.ids = self.ids[: self.offsets[-1]]
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids, offsets = self.directly(new_words)
        self.words = pa.concat_arrays([self.words, new_words])
        self.offsets = np.concatenate([self.offsets, len(self.ids) + offsets[1:]])
        self.ids = np.concatenate([self.ids, ids])
        return _gather(self.ids, self.offsets, cache_indices)


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids, offsets = _gather(*encode_distinct(words.dictionary), words.indices.to_numpy())
    return ids, offsets[word_lists.offsets.to_numpy()]


def _normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase Latin-letter words and split off a trailing period or comma. Other words are unchanged."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(pc.match_substring_regex(words, _LATIN_WORD), normalized, words)


def _gather(ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray) -> RaggedArray:
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)
