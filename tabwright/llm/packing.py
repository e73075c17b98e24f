"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al. 2024).

Only documents longer than the context window are split. Each full-window chunk becomes its own sequence, and the
remainder is packed like any other document: longest first, into the open sequence with the tightest fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    least,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tabwright.llm.buffers import build_binary_array, lengths_to_offsets, release_memory
from tabwright.llm.frames import count_partitions, unused_column_name
from tabwright.llm.tokens import ID_TYPE

_SEQUENCE_SCHEMA = "sequence_id long, n_tokens long, doc_ids array<long>, starts array<long>, offsets array<long>, ids binary"
# Use several groups per task to reduce skew from hash partitioning.
_GROUPS_PER_TASK = 4


def split_into_windows(
    tokenized: DataFrame, window: int, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Split each row's ``ids`` into full-window chunks and a remainder: ``(keys..., start, length, doc_tokens, ids)``.

    Each token belongs to exactly one chunk. Rows with a null or duplicate key are split like any other; rows with
    no tokens produce no chunks.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    starts = when(
        n_tokens > 0, F.sequence(lit(0).cast("long"), n_tokens - 1, lit(window))
    )
    # explode_outer prevents Spark from tokenizing twice, once for an inferred filter and once for the result.
    chunks = tokenized.select(
        *keys, "ids", n_tokens.alias("doc_tokens"), explode_outer(starts).alias("start")
    )
    first_byte = (col("start") * ID_TYPE.itemsize + 1).cast("int")
    return chunks.where(col("start").isNotNull()).select(
        *keys,
        "start",
        least(col("doc_tokens") - col("start"), lit(window)).alias("length"),
        "doc_tokens",
        substring("ids", first_byte, window * ID_TYPE.itemsize).alias("ids"),
    )


def best_fit_decreasing(chunks: DataFrame, window: int, n_groups: int) -> DataFrame:
    """Assign each chunk from :func:`split_into_windows` a ``sequence_id`` and an ``offset``, leaving no gaps.

    Chunks are hashed into ``n_groups`` groups that are packed independently; a few thousand chunks per group leave
    almost no padding. Each task streams its chunks and keeps only the ids of open sequences in memory. Chunks of equal
    length are ordered by id and start, duplicate rows are all packed, and empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    group_col = unused_column_name(chunks, "group")
    grouped = chunks.withColumn(group_col, _packing_group(n_groups))
    ordered = grouped.repartition(n_groups, group_col).sortWithinPartitions(
        group_col, desc("length"), *chunks.columns
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        packers = defaultdict(lambda: Packer(window))
        for batch in batches:
            sequence_ids, offsets = [], []
            for group_id, length in zip(
                batch[group_col].to_pylist(), batch["length"].to_pylist()
            ):
                sequence, offset = packers[group_id].place(length)
                sequence_ids.append(sequence * n_groups + group_id)
                offsets.append(offset)
            batch = batch.drop_columns(group_col).append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    placement_cols = dict.fromkeys(["sequence_id", "offset"], lit(None).cast("long"))
    return ordered.mapInArrow(pack_partition, chunks.withColumns(placement_cols).schema)


def build_padded_sequences(
    chunks: DataFrame, window: int, n_groups: int, pad_id: int = 0
) -> DataFrame:
    """Build the sequences planned by :func:`best_fit_decreasing`, each with its ``n_tokens`` and padded ``ids``.

    ``doc_ids`` and ``starts`` identify the source of each chunk, and ``offsets`` marks where attention must reset.
    Sequences are padded to the window size unless their length is already a power of two. They are assembled in the
    task that packs them, so token ids are shuffled only once; each task holds one group in memory at a time.
    Duplicate rows and rows with null document ids are packed like any other, and empty input produces empty output.
    """
    group_col = unused_column_name(chunks, "group")
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in chunks.columns if name != "length"),
    ]

    def pack_group(table: pa.Table) -> pa.Table:
        release_memory()
        table = table.sort_by(sort_keys, null_placement="at_start").combine_chunks()
        packer = Packer(window)
        lengths = table["length"].to_numpy()
        sequences, offsets = np.array(
            [packer.place(length) for length in lengths.tolist()]
        ).T
        n_tokens = np.bincount(sequences, lengths).astype(np.int64)
        bounds = lengths_to_offsets(
            np.where(np.bitwise_count(n_tokens) == 1, n_tokens, window)
        )
        ids = np.full(bounds[-1], pad_id, ID_TYPE)
        for start, length, chunk_ids in zip(
            bounds[sequences] + offsets, lengths, table["ids"]
        ):
            ids[start : start + length] = np.frombuffer(chunk_ids.as_buffer(), ID_TYPE)

        def group_by_sequence(values: pa.Array) -> pa.Array:
            sorted_values = values.cast(pa.int64()).take(
                np.argsort(sequences, kind="stable")
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(sequences)).astype(np.int32),
                sorted_values,
            )

        return pa.table(
            {
                "sequence_id": np.arange(packer.n_sequences) * n_groups
                + table[group_col][0].as_py(),
                "n_tokens": n_tokens,
                "doc_ids": group_by_sequence(table["doc_id"].chunk(0)),
                "starts": group_by_sequence(table["start"].chunk(0)),
                "offsets": group_by_sequence(pa.array(offsets)),
                "ids": build_binary_array(ids, bounds),
            }
        )

    n_tasks = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        count_partitions(n_groups, _GROUPS_PER_TASK),
    )
    grouped = chunks.withColumn(group_col, _packing_group(n_groups)).repartition(
        n_tasks, group_col
    )
    return grouped.groupBy(group_col).applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def _packing_group(n_groups: int) -> Column:
    return pmod(xxhash64("*"), lit(n_groups))


class Packer:
    """A best-fit bin packer that indexes open sequences by remaining capacity in a segment tree.

    Leaf c represents the sequences with capacity for exactly c more tokens. Each node stores the maximum capacity in
    its subtree, so a single descent finds the best fit in O(log window) steps.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self.n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its sequence index and offset, opening a new sequence if none has capacity."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self._window}."
            )
        if self._largest[1] < length:
            capacity = self._window
            sequence = self.n_sequences
            self.n_sequences += 1
        else:
            capacity = self._tightest(length)
            sequence = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(sequence)
            self._refresh(capacity - length)
        return sequence, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])
