"""Serialize rows as binary Arrow batches so they can be replicated to many tasks without per-row overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

_PACKED_BATCH_ROWS = 2_048


def pack_batches(df: DataFrame) -> tuple[DataFrame, Callable[[pa.Table], pa.Table]]:
    """Serialize the rows of each ``_cell`` in batches, stored in a binary ``parcel`` column.

    Return the packed DataFrame and a function that deserializes its batches within a task.
    """
    schema = to_arrow_schema(df.schema.toNullable())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, cells = batch.cast(schema), batch["_cell"].to_numpy()
            for cell in np.unique(cells):
                row_idx = np.flatnonzero(cells == cell)
                chunks = np.split(
                    row_idx, range(_PACKED_BATCH_ROWS, len(row_idx), _PACKED_BATCH_ROWS)
                )
                payloads = [
                    batch.take(chunk).serialize().to_pybytes() for chunk in chunks
                ]
                yield pa.record_batch(
                    {"_cell": np.full(len(payloads), cell), "parcel": payloads}
                )

    def unpack(packed_batches: pa.Table) -> pa.Table:
        batches = [
            pa.ipc.read_record_batch(payload.as_buffer(), schema)
            for payload in packed_batches["parcel"]
        ]
        return pa.Table.from_batches(batches) if batches else schema.empty_table()

    return df.mapInArrow(pack, "_cell long, parcel binary"), unpack
