"""Compare the rows of each cell pairwise in tasks of bounded size, without materializing the pairs as rows.

Each row has a ``cell``, a ``node`` that is unique within the cell, and a ``clique`` (null for none). Rows in the same
clique need not be compared. An oversized cell is split into blocks, and each pair of blocks is a tile. The blocks of
the cell's largest clique are not paired with each other, so a cell made up of one clique takes linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    signum,
    struct,
    when,
    xxhash64,
)

from tabwright.llm.buffers import run_starts
from tabwright.operators.joins import LookupTable

_OUTPUT_ROWS = 8_192


@dataclass(frozen=True)
class Tile:
    """A pair of blocks in which every row in ``ours`` is compared with every row in ``theirs``.

    When a block is paired with itself, both slices cover all rows.
    """

    rows: pa.RecordBatch
    ours: slice
    theirs: slice

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Tile:
        """Build a tile from rows sorted by ``side``, which is 0 for a block paired with itself and otherwise -1 or 1."""
        sides = rows["side"].to_numpy()
        return cls(
            rows,
            slice(0, sides.searchsorted(1)),
            slice(sides.searchsorted(0), len(sides)),
        )

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert an ``ours`` by ``theirs`` mask to row index pairs, excluding self-pairs and mirrored duplicates."""
        a, b = np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))
        b += self.theirs.start
        return a[a < b], b[a < b]

    def roots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Label each row with the node of the first row in its connected component, given edges from :meth:`pairs`."""
        roots = np.arange(len(self.rows))
        while len(a):
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
            a, b = roots[a], roots[b]
            a, b = a[a != b], b[a != b]
        return self.rows["node"].to_numpy()[roots]


def find_oversized_cells(rows: DataFrame, block_rows: int) -> LookupTable:
    """Return a lookup table of the cells with more than ``block_rows`` rows.

    Each cell gets ``n_closed`` blocks for its ``largest`` clique and ``n_open`` blocks for the remaining rows.
    """
    largest_clique = F.max(when(col("clique").isNotNull(), struct("count", "clique")))
    n_rows = F.sum("count")
    clique_size = coalesce(largest_clique["count"], lit(0))
    cells = (
        rows.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(
            n_rows.alias("n_rows"),
            largest_clique["clique"].alias("largest"),
            ceil((n_rows - clique_size) / block_rows).alias("n_open"),
            ceil(clique_size / block_rows).alias("n_closed"),
        )
    )
    return LookupTable.of(
        cells.where(col("n_rows") > block_rows).drop("n_rows"), ["cell"]
    )


def assign_blocks(rows: DataFrame, oversized_cells: LookupTable) -> DataFrame:
    """Assign each row to one of its cell's blocks by hash."""
    hash_expr = "xxhash64(cell, node)"
    block = expr(
        f"IF(clique = largest, n_open + pmod({hash_expr}, n_closed), pmod({hash_expr}, n_open))"
    )
    return oversized_cells.join(rows, {"n_open": 1, "n_closed": 0}).withColumn(
        "block", block
    )


def with_partner_blocks(blocks: DataFrame) -> DataFrame:
    """Replicate each row from :func:`assign_blocks` once per ``partner`` block it must be compared with."""
    n_partners = "IF(block < n_open, n_open + n_closed, n_open)"
    return blocks.where("n_open > 0").withColumn(
        "partner", expr(f"explode(sequence(0, {n_partners} - 1))")
    )


def map_tiles(
    rows: DataFrame,
    columns: Sequence[str],
    func: Callable[[Tile], pa.RecordBatch],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Group each cell's rows into tiles by ``block`` and ``partner``, and apply ``func`` to each tile's ``columns``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for result in filter(
            len,
            (
                func(Tile.of(batch))
                for batch in _iter_tile_batches(batches)
                if len(batch) > 1
            ),
        ):
            results.append(result)
            n_rows += len(result)
            if n_rows >= _OUTPUT_ROWS:
                yield pa.concat_batches(results)
                results, n_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    tile = xxhash64("cell", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("byte")
    tiles = rows.select(
        tile.alias("tile"), side.alias("side"), "node", *columns
    ).repartition(n_tasks, "tile")
    return tiles.sortWithinPartitions("tile", "side", "node").mapInArrow(
        process_partition, schema
    )


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, current_tile = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        for start, end in pairwise([*run_starts(tiles), len(tiles)]):
            if buffered and tiles[start] != current_tile:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch[start:end])
            current_tile = tiles[start]
    if buffered:
        yield pa.concat_batches(buffered)
