"""Detect near-duplicate embeddings by cosine similarity, with quantized prefiltering and exact verification.

Identical vectors are collapsed into one node. Each node's quantized code, a sixth of the vector's size, is bucketed by
several bands of random-hyperplane LSH. Pairs whose confidence bounds reach the threshold become candidates, and their
connected components form neighbourhoods. Full vectors are loaded only for nodes in a neighbourhood, and only pairs that
the bounds cannot rule out are recomputed in double precision. Instead of emitting every pair, a task emits each row's
link count and one representative of its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array_compact,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tabwright.functions.arrays import to_lists, to_matrix
from tabwright.functions.columns import column
from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.llm.components import connected_components, relabel_with_roots
from tabwright.llm.frames import (
    stage,
    stage_result,
    count_shuffle_partitions,
    unused_column_name,
)
from tabwright.llm.rotation_codes import QuantizedVectors, Rotation
from tabwright.llm.tiles import (
    Tile,
    find_oversized_cells,
    assign_blocks,
    map_tiles,
    with_partner_blocks,
)
from tabwright.operators.joins import LookupTable, lookup_join, union_all

_MIN_BITS, _MAX_BITS = 8, 31
_BUCKET_ROWS = 512
# Limit the bands shuffled per round to keep disk usage within a small multiple of the vectors' size.
_BANDS_PER_ROUND = 6
_ROW_BYTES = 48
_LINKS_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class LshBands:
    """Random-hyperplane LSH with ``count`` bucket keys per vector, each of ``bits`` sign bits (Charikar 2002)."""

    bits: int
    count: int

    @classmethod
    def of(cls, n_rows: int, cosine: float, miss_rate: float) -> LshBands:
        """Choose enough bits to keep buckets small and enough bands to meet ``miss_rate`` for pairs at ``cosine``."""
        bits = min(max((n_rows // _BUCKET_ROWS).bit_length(), _MIN_BITS), _MAX_BITS)
        return cls(
            bits,
            math.ceil(
                math.log(miss_rate)
                / math.log1p(-((1 - math.acos(cosine) / math.pi) ** bits))
            ),
        )

    def meetings(self, cosine: Column) -> Column:
        """Return the expected number of bands in which a pair with this cosine similarity collides."""
        return self.count * F.pow(
            1 - acos(least(cosine, lit(1.0))) / math.pi, self.bits
        )

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """Pack each row's hyperplane sign bits into one bucket key per band."""
        return signs.reshape(len(signs), self.count, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.int32)
        )


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors whose cosine similarity is at least ``threshold``, with no false positives.

    At any dataset size, LSH misses a pair exactly at the threshold with probability at most ``miss_rate``. The
    prefilter wrongly rejects it only if an estimate is off by ``confidence`` standard deviations. False negatives are
    far less likely for more similar pairs.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    confidence: float = 5.0
    seed: int = DEFAULT_SEED
    block_rows: int = 1_024

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate lie between 0 and 1.")

    def mark(
        self, df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
    ) -> DataFrame:
        """Add ``n_links`` (number of linked rows), ``component_id`` (smallest id in the component) and ``kept``.

        All rows are preserved, and ``kept`` is true when the row's id equals its ``component_id``. Vectors that are
        null, empty, all zeros, or contain null or non-finite values are never linked, nor are vectors of different
        dimensions. Duplicate rows link to each other and get the same result. ``component_id`` is null only if every
        id in the component is null. Empty input produces empty output.
        """
        row_id = column(id_column)
        vector = column(vector_column)
        digest = struct(
            xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
        )
        # Spark's hash skips nulls, so a vector with a null element would collide with a shorter vector.
        digest = when(size(array_compact(vector)) == size(vector), digest)
        distinct_vectors = df.groupBy(digest.alias("digest"), vector.alias("vector"))
        distinct_vectors = distinct_vectors.agg(
            F.count("*").alias("weight"), F.min(row_id).alias("first_id")
        )
        linked = stage_result(
            lambda: self._linked(distinct_vectors, df.count()), "vector-links"
        )

        join_key = unused_column_name(df, "digest")
        keyed = df.drop("n_links", "component_id").withColumn(join_key, digest)
        marked = lookup_join(
            keyed,
            linked.withColumnRenamed("digest", join_key),
            [join_key],
            {"n_links": 0},
        ).drop(join_key)
        marked = marked.withColumn("component_id", coalesce("component_id", row_id))
        return marked.withColumn("kept", row_id.eqNullSafe(col("component_id")))

    def _linked(self, distinct_vectors: DataFrame, n_rows: int) -> DataFrame:
        """Return ``(digest, n_links, component_id)`` for vectors that have an exact or near duplicate."""
        bands = LshBands.of(n_rows, self.threshold, self.miss_rate)
        nodes = stage(
            self._encoded(distinct_vectors, bands).withColumn(
                "node", monotonically_increasing_id()
            ),
            "codes",
        )
        unit = transform("vector", lambda x: x / col("peak") / col("length")).alias(
            "unit"
        )
        members = nodes.join(self._neighbourhoods(nodes, bands), "node")
        links = self._confirmed(
            stage(
                members.select("node", "hood", "weight", "code", "keys", unit),
                "members",
            ),
            bands,
        )

        degrees = links.groupBy(col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        linked = nodes.select("node", "digest", "weight", "first_id").join(
            degrees, "node", "left"
        )
        linked = linked.withColumn(
            "n_links", expr("coalesce(n_links, 0) + weight - 1")
        ).where("n_links > 0")
        linked = stage(
            relabel_with_roots(
                linked, "node", connected_components(links.select("a", "b"))
            ),
            "linked",
        )
        component_ids = linked.groupBy("node").agg(
            F.min("first_id").alias("component_id")
        )
        return lookup_join(linked, component_ids, ["node"]).select(
            "digest", "n_links", "component_id"
        )

    def _encoded(self, distinct_vectors: DataFrame, bands: LshBands) -> DataFrame:
        """Return valid vectors with their ``code`` and LSH ``keys``. The norm, ``peak * length``, may overflow."""

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            @cache
            def get_projections(dim: int) -> tuple[Rotation, np.ndarray]:
                rng = np.random.default_rng([self.seed, dim, bands.bits])
                return Rotation(dim, self.seed), rng.normal(
                    size=(dim, bands.count * bands.bits)
                )

            for valid_rows, vectors in (
                group
                for batch in batches
                for group in _valid_vectors_by_dimension(batch)
            ):
                rotation, hyperplanes = get_projections(vectors.shape[1])
                max_abs = np.abs(vectors).max(axis=1)
                scaled_norms = np.linalg.norm(vectors / max_abs[:, None], axis=1)
                unit_vectors = vectors / max_abs[:, None] / scaled_norms[:, None]
                yield pa.record_batch(
                    {
                        **dict(zip(valid_rows.column_names, valid_rows.columns)),
                        "width": np.full(len(unit_vectors), unit_vectors.shape[1]),
                        "peak": max_abs,
                        "length": scaled_norms,
                        "code": rotation.encode(unit_vectors),
                        "keys": to_lists(bands.keys(unit_vectors @ hyperplanes > 0)),
                    }
                )

        added_types = {
            "width": "long",
            "peak": "double",
            "length": "double",
            "code": "binary",
            "keys": "array<int>",
        }
        template = distinct_vectors.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in added_types.items()}
        )
        return distinct_vectors.mapInArrow(encode, template.schema)

    def _neighbourhoods(self, nodes: DataFrame, bands: LshBands) -> DataFrame:
        """Return ``(node, hood)``, the connected components of pairs that share a bucket and pass the prefilter.

        Oversized buckets get a first pass that compares rows only within each block. This is enough to connect a large
        cluster of near duplicates, so its rows do not have to be compared with each other again.
        """

        def assign_buckets(df: DataFrame, first_band: int, n_bands: int) -> DataFrame:
            keyed = df.select(
                "*",
                posexplode(F.slice("keys", first_band + 1, n_bands)).alias(
                    "band", "key"
                ),
            )
            cell = xxhash64("width", col("band") + first_band, "key")
            return keyed.select(cell.alias("cell"), "node", "clique", "code")

        def find_candidates(tiles: DataFrame, n_bytes: float) -> DataFrame:
            return stage(
                map_tiles(
                    tiles,
                    ["code"],
                    self._screen,
                    _LINKS_SCHEMA,
                    count_shuffle_partitions(spark, n_bytes),
                ),
                "candidates",
            )

        spark = nodes.sparkSession
        n_nodes, row_bytes = nodes.selectExpr(
            "count(*)", f"coalesce(avg(length(code)), 0) + {_ROW_BYTES}"
        ).first()
        round_bytes = _BANDS_PER_ROUND * n_nodes * row_bytes
        nodes, known_roots = (
            nodes.select(
                "node", "width", "code", "keys", lit(None).cast("long").alias("clique")
            ),
            None,
        )
        oversized = find_oversized_cells(
            assign_buckets(nodes, 0, bands.count), self.block_rows
        )
        if not oversized.table.isEmpty():
            blocks = assign_blocks(
                assign_buckets(nodes, 0, _BANDS_PER_ROUND), oversized
            ).where("n_open > 1")
            known_roots = connected_components(
                find_candidates(blocks.withColumn("partner", col("block")), round_bytes)
            )
            nodes = stage(
                nodes.drop("clique").join(
                    known_roots.toDF("node", "clique"), "node", "left"
                ),
                "codes",
            )
            oversized = find_oversized_cells(
                assign_buckets(nodes, 0, bands.count), self.block_rows
            )
            round_bytes += (
                self._repeated_rows(oversized)
                * row_bytes
                * _BANDS_PER_ROUND
                / bands.count
            )
        candidates_by_round = [
            find_candidates(
                with_partner_blocks(
                    assign_blocks(
                        assign_buckets(nodes, first_band, _BANDS_PER_ROUND), oversized
                    )
                ),
                round_bytes,
            )
            for first_band in range(0, bands.count, _BANDS_PER_ROUND)
        ]
        roots = connected_components(union_all(candidates_by_round), known_roots)
        return roots.union(roots.select("root", "root").distinct()).toDF("node", "hood")

    def _confirmed(self, members: DataFrame, bands: LshBands) -> DataFrame:
        """Return ``(a, b, n_links)`` edges spanning the verified components; ``n_links`` sums to each ``a``'s degree.

        Each neighbourhood is one cell. In a large neighbourhood, vectors within half the threshold angle of the
        centroid form a clique and need no pairwise comparison. If it is sparse enough for bucketing to be cheaper, its
        rows are compared by LSH bucket instead.
        """
        large_groups = (
            members.groupBy("hood").count().where(col("count") > self.block_rows)
        )
        coords = (
            lookup_join(members, large_groups, ["hood"])
            .where("count > 0")
            .select("hood", posexplode("unit"))
        )
        coords = coords.groupBy("hood", "pos").agg(avg("col").alias("mean"))
        centroids = coords.groupBy("hood").agg(
            array_sort(collect_list(struct("pos", "mean")))["mean"].alias("mean")
        )
        members = lookup_join(
            members, centroids.withColumn("mean_cosine", _dot("mean", "mean")), ["hood"]
        )
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-12
        in_clique = _dot("unit", "mean") > half_angle_cosine * sqrt("mean_cosine")
        keys = when(bands.meetings(col("mean_cosine")) < 1, col("keys")).otherwise(
            lit([0])
        )
        members = members.withColumns(
            {"clique": when(in_clique, col("hood")), "keys": keys}
        ).drop("mean")

        cells = members.select("*", posexplode("keys").alias("band", "key"))
        cells = cells.withColumns(
            {
                "cell": xxhash64("hood", "band", "key"),
                "earlier": F.slice("keys", 1, "band"),
            }
        )
        oversized = find_oversized_cells(cells, self.block_rows)
        n_rows, row_bytes = cells.selectExpr(
            "count(*)", f"9 * coalesce(avg(size(unit)), 0) + {_ROW_BYTES}"
        ).first()
        n_partitions = count_shuffle_partitions(
            members.sparkSession, (n_rows + self._repeated_rows(oversized)) * row_bytes
        )
        tile_columns = ["weight", "clique", "earlier", "code", "unit"]
        tiles = with_partner_blocks(assign_blocks(cells, oversized))
        verified_links = map_tiles(
            tiles,
            tile_columns,
            self._confirm,
            f"{_LINKS_SCHEMA}, n_links long",
            n_partitions,
        )

        cliques = members.where("clique IS NOT NULL").select("hood", "node", "weight")
        totals = cliques.groupBy("hood").agg(
            F.min("node").alias("b"), F.sum("weight").alias("total")
        )
        clique_links = lookup_join(cliques, totals, ["hood"]).selectExpr(
            "node AS a", "b", "total - weight AS n_links"
        )
        return stage(verified_links.unionByName(clique_links), "links")

    def _repeated_rows(self, oversized: LookupTable) -> int:
        """Return an upper bound on the number of rows across all tiles of the oversized cells."""
        return self.block_rows * (
            oversized.table.selectExpr("sum(n_open * (n_open + 2 * n_closed))").first()[
                0
            ]
            or 0
        )

    def _open_pairs(self, tile: Tile) -> np.ndarray:
        return QuantizedVectors.of(tile.rows["code"]).may_reach(
            tile.ours, tile.theirs, self.threshold, self.confidence
        )

    def _screen(self, tile: Tile) -> pa.RecordBatch:
        nodes = tile.rows["node"].to_numpy()
        roots = tile.roots(*tile.pairs(self._open_pairs(tile)))
        return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    def _confirm(self, tile: Tile) -> pa.RecordBatch:
        """Verify candidate pairs exactly, skipping those within the clique or that collided in an earlier band."""
        rows = tile.rows
        pair_mask = self._open_pairs(tile)
        in_clique = rows["clique"].is_valid().to_numpy(zero_copy_only=False)
        pair_mask &= ~(in_clique[tile.ours, None] & in_clique[tile.theirs])
        for keys in to_matrix(rows["earlier"]).T:
            pair_mask &= keys[tile.ours, None] != keys[tile.theirs]
        unit_vectors = to_matrix(rows["unit"])
        left = pair_mask.any(axis=1)
        right = pair_mask.any(axis=0)
        pair_mask[np.ix_(left, right)] &= (
            unit_vectors[tile.ours][left] @ unit_vectors[tile.theirs][right].T
            >= self.threshold
        )
        (a, b), weights = tile.pairs(pair_mask), rows["weight"].to_numpy()
        n_links = (
            np.bincount(a, weights[b], len(rows))
            + np.bincount(b, weights[a], len(rows))
        ).astype(np.int64)
        return pa.record_batch(
            {"a": rows["node"], "b": tile.roots(a, b), "n_links": n_links}
        ).filter(n_links > 0)


def _valid_vectors_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows with a finite, nonzero ``vector``, grouped by dimension, with their vectors as a float64 matrix."""
    dims = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        rows = batch.filter(dims == dim)
        vectors = to_matrix(rows["vector"]).astype(float)
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        yield rows.filter(is_valid), vectors[is_valid]


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
