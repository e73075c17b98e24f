"""Token file format: fixed-size blocks of token ids, transposed into independently compressed byte or bit planes.

Plane p of a block holds byte p (or bit p) of every id. The high-order planes are nearly constant and compress to
almost nothing, so 32-bit ids take no more space than the vocabulary requires. All integers are little-endian.

    frames      one zstandard frame per plane, in block order
    chunk index int64 offset of each frame, followed by the end offset of the last frame
    documents   per document: int64 id, int64 token count, bool indicating a non-null id
    trailer     int64 frame count, document count and block size, uint8 bits per plane, then the magic bytes
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tabwright.llm.buffers import lengths_to_offsets
from tabwright.llm.tokens import ID_TYPE

MAGIC = b"PLANES01"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_TRAILER = "<qqqB8s"
_ID_BITS = 8 * ID_TYPE.itemsize


@dataclass(frozen=True)
class PlaneFormat:
    """Encoding options: ``block_size`` ids per block, ``plane_bits`` (8 or 1) and the zstandard ``level``."""

    block_size: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.block_size < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "Blocks hold at least one id, and planes are 1 or 8 bits deep."
            )

    def encode(self, ids: np.ndarray, documents: np.ndarray) -> bytes:
        """Serialize concatenated token ids and their ``DOCUMENT`` records into a complete file."""
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        blocks = (
            ids[start : start + self.block_size]
            for start in range(0, len(ids), self.block_size)
        )
        frames = [
            compressor.compress(plane)
            for block in blocks
            for plane in self.to_planes(block)
        ]
        index = lengths_to_offsets([len(frame) for frame in frames]).astype("<i8")
        trailer = struct.pack(
            _TRAILER,
            len(frames),
            len(documents),
            self.block_size,
            self.plane_bits,
            MAGIC,
        )
        return b"".join([*frames, index.tobytes(), documents.tobytes(), trailer])

    def to_planes(self, block: np.ndarray) -> np.ndarray:
        """Transpose a block into one row of bytes per plane, least significant first."""
        planes = np.ascontiguousarray(
            block.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        return planes

    def from_planes(self, planes: np.ndarray, n_ids: int) -> np.ndarray:
        """Reconstruct token ids from their planes; the inverse of :meth:`to_planes`."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=n_ids, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()


class PlaneReader:
    """A random-access token file reader. Reads only the footer metadata and the requested blocks."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER)
        if (
            trailer_offset < 0
            or source.read_at(len(MAGIC), source.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("This is not a complete token file.")
        trailer = source.read_at(source.size() - trailer_offset, trailer_offset)
        n_frames, n_documents, block_size, plane_bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        index_bytes = 8 * (n_frames + 1)
        document_bytes = DOCUMENT.itemsize * n_documents
        footer = source.read_at(
            index_bytes + document_bytes, trailer_offset - index_bytes - document_bytes
        )
        self._index = np.frombuffer(footer[:index_bytes], "<i8").tolist()
        self.documents = np.frombuffer(footer[index_bytes:], DOCUMENT)
        self.format = PlaneFormat(block_size, plane_bits)
        self.n_tokens = int(self.documents["n_tokens"].sum())

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        stop = self.n_tokens if stop is None else min(stop, self.n_tokens)
        if start >= stop:
            return np.empty(0, ID_TYPE)
        first_block, offset = divmod(start, self.format.block_size)
        block_indices = range(first_block, (stop - 1) // self.format.block_size + 1)
        return np.concatenate([self._block(block_idx) for block_idx in block_indices])[
            offset : offset + stop - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        n_planes = _ID_BITS // self.format.plane_bits
        offsets = self._index[block_idx * n_planes : (block_idx + 1) * n_planes + 1]
        frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            zstandard.decompress(frames[a - offsets[0] : b - offsets[0]])
            for a, b in zip(offsets, offsets[1:])
        ]
        n_ids = min(
            self.format.block_size, self.n_tokens - block_idx * self.format.block_size
        )
        return self.format.from_planes(
            np.frombuffer(b"".join(planes), np.uint8).reshape(n_planes, -1), n_ids
        )
