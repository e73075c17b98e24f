"""Tests for tokenization, sequence packing and token files, using the tokenizers library and round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm import tokens
from tabwright.llm.packing import (
    Packer,
    best_fit_decreasing,
    split_into_windows,
    build_padded_sequences,
)
from tabwright.llm.planes import DOCUMENT, PlaneFormat, PlaneReader
from tabwright.llm.token_files import read_token_files, write_token_files
from tabwright.llm.tokens import ID_TYPE, text_encoder, tokenize, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, random_words

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aJ.,'É Σ\n\x1c ́̌9🙂",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
    "İ",
]


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def decode_token_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(random_words(rng, rng.randrange(30))) for _ in range(200)] + [
        " ".join(random_words(rng, 20_000))
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(300)]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("name", "by_words"), [(WORDS, True), (BYTES, False)])
def test_token_ids_match_reference_tokenizer(
    rows, documents, monkeypatch, name, by_words
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 3000)
    actual = tokenize(
        documents(rows), resolve_tokenizer_path(name), 7, by_words=by_words
    ).collect()
    assert len(actual) == len(rows)
    assert [decode_token_ids(row.ids) for row in actual] == reference_token_ids(
        name, [row.text for row in actual], 7
    )


def test_by_words_rejects_whitespace_preserving_tokenizer(documents):
    with pytest.raises(ValueError, match="each word"):
        tokenize(documents([]), resolve_tokenizer_path(BYTES), 7, by_words=True)


@given(st.lists(st.integers(1, 21), max_size=60))
def test_packer_selects_best_fit_sequence(lengths):
    packer, sequence_lengths = Packer(21), []
    for length in lengths:
        sequence_id, offset = packer.place(length)
        assert offset == max(
            (used for used in sequence_lengths if used + length <= 21), default=0
        )
        sequence_lengths += [0] * (packer.n_sequences - len(sequence_lengths))
        assert sequence_lengths[sequence_id] == offset
        sequence_lengths[sequence_id] += length


def test_packing_includes_each_token_once_with_low_padding(rows, documents):
    windows_df = split_into_windows(
        tokenize(documents(rows), resolve_tokenizer_path(WORDS), 2, by_words=True), 128
    )
    packed_windows = best_fit_decreasing(windows_df, 128, n_groups=3).collect()
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(
            windows_df, 128, n_groups=3, pad_id=9
        ).collect()
    }
    all_ids = reference_token_ids(WORDS, [text for _, text in rows], 2)
    expected = [
        (doc_id, start, len(ids), ids[start : start + 128])
        for (doc_id, _), ids in zip(rows, all_ids)
        for start in range(0, len(ids), 128)
    ]
    assert to_sorted_tuples(
        (w.doc_id, w.start, w.doc_tokens, decode_token_ids(w.ids))
        for w in packed_windows
    ) == to_sorted_tuples(expected)
    for window in packed_windows:
        assert decode_token_ids(sequences[window.sequence_id].ids)[window.offset :][
            : window.length
        ] == decode_token_ids(window.ids)
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 128 - sequence.n_tokens
        assert (
            sequence.n_tokens <= 128
            and decode_token_ids(sequence.ids)[sequence.n_tokens :] == [9] * padding
        )
    assert 128 * len(sequences) < 1.01 * sum(map(len, all_ids))
    placements = [
        (s.sequence_id, *window)
        for s in sequences.values()
        for window in zip(s.doc_ids, s.starts, s.offsets)
    ]
    assert to_sorted_tuples(placements) == to_sorted_tuples(
        (w.sequence_id, w.doc_id, w.start, w.offset) for w in packed_windows
    )


@pytest.mark.parametrize(("n_tokens", "n_padded"), [(1, 1), (4, 4), (5, 12), (12, 12)])
def test_sequence_is_padded_unless_length_is_power_of_two(table, n_tokens, n_padded):
    tokenized_df = table(
        [(None, np.ones(n_tokens, ID_TYPE).tobytes())], "doc_id long, ids binary"
    )
    (sequence,) = build_padded_sequences(
        split_into_windows(tokenized_df, 12), 12, n_groups=2
    ).collect()
    assert decode_token_ids(sequence.ids) == [1] * n_tokens + [0] * (
        n_padded - n_tokens
    ) and sequence.doc_ids == [None]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), max_size=70),
    st.sampled_from([1, 8]),
    *[st.integers(0, 80)] * 2,
)
def test_reader_reads_any_range_and_rejects_truncated_file(
    ids, plane_bits, start, stop
):
    plane_format = PlaneFormat(block_size=13, plane_bits=plane_bits)
    data = plane_format.encode(
        np.array(ids, ID_TYPE), np.array([(4, len(ids), True)], DOCUMENT)
    )
    assert (
        PlaneReader(pa.BufferReader(data)).read(start, stop).tolist() == ids[start:stop]
    )
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(data[:-1]))


def test_bit_plane_stores_one_bit_per_token_id():
    planes = PlaneFormat(plane_bits=1).to_planes(np.array([1, 0, 513], ID_TYPE))
    assert planes[:, 0].tolist() == [0b101, *[0] * 8, 0b100, *[0] * 22]


def test_token_files_round_trip_in_doc_id_order(
    spark, rows, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 3000)
    encode = text_encoder(spark, resolve_tokenizer_path(WORDS), end_id=1, by_words=True)
    write_token_files(
        documents(rows),
        str(tmp_path),
        encode,
        PlaneFormat(block_size=500),
        file_tokens=300,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = zip(
        [doc_id for doc_id, _ in rows],
        reference_token_ids(WORDS, [text for _, text in rows], 1),
    )
    assert to_sorted_tuples(
        (row.doc_id, decode_token_ids(row.ids)) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    with pytest.raises(FileExistsError):
        write_token_files(documents(rows), str(tmp_path), encode)


def test_empty_input_produces_no_windows_or_token_rows(spark, documents, tmp_path):
    encode = text_encoder(spark, resolve_tokenizer_path(WORDS), end_id=1)
    windows_df = split_into_windows(
        tokenize(documents([]), resolve_tokenizer_path(WORDS), 1), 8
    )
    assert best_fit_decreasing(windows_df, 8, 1).collect() == []
    write_token_files(documents([]), str(tmp_path), encode)
    assert read_token_files(spark, str(tmp_path)).collect() == []
