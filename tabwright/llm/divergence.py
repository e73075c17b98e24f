"""Pairwise distances between the term distributions of corpus sources, and each source's most distinctive terms.

The pairwise distances within a language are computed as a row-wise sparse matrix product (Gustavson 1978): for each
source, scan the postings of its terms and add the overlap with each peer to one dense accumulator. This avoids
materializing pairs of postings as rows. Smoothing also assigns a rate to terms absent from a source, so the
accumulator is initialized to the distance assuming no shared terms, then corrected for each shared term.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from tabwright.llm.buffers import lengths_to_offsets, concat_ranges
from tabwright.llm.frames import stage, count_shuffle_partitions
from tabwright.llm.postings import BATCH_BYTES, build_term_index
from tabwright.operators.joins import lookup_join

SCALE = 10**9
SLAB_POSTINGS = 1 << 19
LANE_CELLS = 1 << 22
_TILE = ("lang", "slab", "lane")


@dataclass(frozen=True)
class SourceTermDistributions:
    """Smoothed term rates per language and source, stored as fixed-point integers scaled by ``SCALE``.

    ``postings`` holds the ``rate`` and ``lang_rate`` of every term present in a source. ``sources`` holds the rate of
    absent terms in ``baseline``, and each source's index within its language, by ascending baseline, in ``place``.
    """

    sources: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_docs: int = 30,
        smoothing: int = 5,
        *,
        load_bytes: int = BATCH_BYTES,
    ) -> SourceTermDistributions:
        """Count the terms in each full ``text`` by ``lang`` and ``source``, treating nulls in all three as empty.

        Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the
        V terms that occur in at least ``min_docs`` of its rows, including duplicate rows. Given N in-vocabulary tokens,
        a term's rate is ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``, computed exactly at any size.
        Sources with no terms are still included, and empty input produces empty results.
        """
        if smoothing < 1:
            raise ValueError("The smoothing must be a positive count.")
        texts = docs.select(
            [coalesce(name, lit("")).alias(name) for name in ("lang", "source", "text")]
        )
        # Each language has few enough sources to enumerate all pairs, so these window partitions are small.
        lang_window = Window.partitionBy("lang")
        source_sizes = texts.groupBy("lang", "source").agg(
            F.sum(octet_length("text")).alias("n_bytes")
        )
        groups = stage(
            source_sizes.withColumn(
                "group", row_number().over(lang_window.orderBy("source"))
            ),
            "sources",
        )
        n_partitions = count_shuffle_partitions(
            docs.sparkSession, groups.agg(F.sum("n_bytes")).first()[0] or 0
        )
        texts_with_group = lookup_join(
            texts, groups.drop("n_bytes"), ["lang", "source"]
        )
        term_index = stage(
            build_term_index(texts_with_group, min_docs, n_partitions, load_bytes),
            "postings",
        )

        agg_exprs = {
            "total": F.sum("count"),
            "own_postings": F.count("*"),
            "own_terms": count_if("is_first"),
        }
        totals = term_index.groupBy("lang", "group").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        sources = (
            groups.join(totals, ["lang", "group"], "left")
            .fillna(0)
            .select(
                "lang",
                "source",
                "group",
                "total",
                (
                    row_number().over(lang_window.orderBy(desc("total"), "group")) - 1
                ).alias("place"),
                F.count("*").over(lang_window).alias("n_sources"),
                F.sum("total").over(lang_window).alias("lang_total"),
                F.sum("own_postings").over(lang_window).alias("n_postings"),
                F.sum("own_terms").over(lang_window).alias("n_terms"),
            )
        )
        sources = stage(
            sources.withColumn("baseline", smoothed_rate("0", "total", smoothing)),
            "sources",
        )
        rate_columns = {
            "rate": smoothed_rate("count", "total", smoothing),
            "lang_rate": smoothed_rate("lang_count", "lang_total", smoothing),
        }
        return cls(
            sources,
            lookup_join(term_index, sources, ["lang", "group"]).withColumns(
                rate_columns
            ),
        )

    def distances(
        self, *, slab_postings: int = SLAB_POSTINGS, lane_cells: int = LANE_CELLS
    ) -> DataFrame:
        """Return ``(lang, source, peer, distance, rank)`` for each source's same-language peers, ranked farthest first.

        The distance is the L1 distance between the rates over the full vocabulary; ties are broken by peer name.
        Each task processes one tile: a slab (a hash bucket of terms with about ``slab_postings`` postings) and a lane
        (a subset of sources with about ``lane_cells`` accumulator cells). Partial distances are summed across slabs.
        """
        tile_counts = {
            "n_slabs": greatest(ceil(col("n_postings") / slab_postings), lit(1)),
            "n_lanes": least(
                ceil(col("n_sources") * col("n_sources") / lane_cells), col("n_sources")
            ),
        }
        sources = self.sources.withColumns(tile_counts)
        postings = self.postings.withColumns(tile_counts)
        n_tiles = (
            sources.where("place = 0")
            .agg(F.sum(col("n_slabs") * col("n_lanes")))
            .first()[0]
            or 1
        )

        def group_by_tile(df: DataFrame, slab: Column, *cols: str) -> GroupedData:
            df = df.withColumn("slab", slab).withColumn(
                "lane", F.expr("explode(sequence(0, n_lanes - 1))")
            )
            return (
                df.select(*_TILE, *cols)
                .toDF(*_TILE, *cols)
                .repartition(2 * n_tiles, *_TILE)
                .groupBy(*_TILE)
            )

        posting_tiles = group_by_tile(
            postings, pmod(xxhash64("term"), "n_slabs"), "term", "place", "rate"
        )
        source_tiles = group_by_tile(
            sources,
            F.expr("explode(sequence(0, n_slabs - 1))"),
            "n_lanes",
            "place",
            "baseline",
        )
        partials = posting_tiles.cogroup(source_tiles).applyInArrow(
            _compute_partial_distances, "lang string, place long, sums array<long>"
        )
        exploded = partials.select(
            "lang", "place", posexplode("sums").alias("ahead", "distance")
        )
        pairs = exploded.groupBy("lang", "place", "ahead").agg(
            F.sum("distance").alias("distance")
        )
        pairs = pairs.selectExpr(
            "lang",
            "distance",
            "stack(2, place, place + ahead + 1, place + ahead + 1, place) AS (source_no, peer_no)",
        )
        for side in ("source", "peer"):
            source_names = self.sources.selectExpr(
                "lang", f"place AS {side}_no", f"source AS {side}"
            )
            pairs = pairs.join(source_names, ["lang", f"{side}_no"])
        return _rank_within_source(pairs, "peer", "distance")

    def distinctive_terms(self, top: int = 50) -> DataFrame:
        """Return ``(lang, source, term, excess, rank)`` for each source's ``top`` most overrepresented terms.

        ``excess`` is the source's rate minus the language-wide rate. Ties are broken by the term's UTF-8 bytes.
        """
        overrepresented = self.postings.withColumn(
            "excess", col("rate") - col("lang_rate")
        ).where("excess > 0")
        # Spark also applies the rank limit within each task before the shuffle, so a source's full term list is never gathered.
        return _rank_within_source(overrepresented, "term", "excess").where(
            col("rank") <= top
        )


def smoothed_rate(count: str, total: str, smoothing: int) -> Column:
    """Return the rate of ``count`` in ``total``, additively smoothed over ``n_terms`` terms.

    Uses decimal arithmetic because 64-bit integers overflow at about ten billion occurrences.
    """
    numerator = f"CAST({count} + {smoothing} AS DECIMAL(20)) * {SCALE}"
    return F.expr(f"1 + ({numerator}) div greatest({total} + {smoothing} * n_terms, 1)")


def _rank_within_source(df: DataFrame, item_col: str, value_col: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("lang", "source").orderBy(desc(value_col), item_col)
    )
    return df.select("lang", "source", item_col, value_col, rank.alias("rank"))


def _compute_partial_distances(slab: pa.Table, sources: pa.Table) -> pa.Table:
    """Compute the distances over one slab's terms from each source in a lane to all sources with a higher ``place``.

    Relies on ``place`` ordering the sources by ascending baseline.
    """
    baselines = sources.sort_by("place")["baseline"].to_numpy()
    terms = pc.dictionary_encode(slab["term"].combine_chunks())
    term_ids, source_ids, rates = (
        values.to_numpy() for values in (terms.indices, slab["place"], slab["rate"])
    )
    term_order = np.lexsort((source_ids, term_ids))
    term_ids = term_ids[term_order]
    source_ids = source_ids[term_order]
    rates = rates[term_order]
    n_later_peers = (
        np.searchsorted(term_ids, term_ids, "right") - np.arange(len(term_ids)) - 1
    )
    source_order = np.argsort(source_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(source_ids, minlength=len(baselines)))
    above_baseline = np.zeros_like(baselines)
    np.add.at(above_baseline, source_ids, rates - baselines[source_ids])

    lane_source_ids = np.arange(
        sources["lane"][0].as_py(), len(baselines), sources["n_lanes"][0].as_py()
    )
    rows = []
    for source_id in lane_source_ids:
        posting_idx = source_order[offsets[source_id] : offsets[source_id + 1]]
        absent_term_distances = (len(terms.dictionary) - len(posting_idx)) * (
            baselines - baselines[source_id]
        )
        accumulator = (
            _distances_to_levels(rates[posting_idx], baselines)
            + absent_term_distances
            + above_baseline
        )
        peer_posting_idx = concat_ranges(posting_idx + 1, n_later_peers[posting_idx])
        overlap = (
            np.minimum(
                np.repeat(rates[posting_idx], n_later_peers[posting_idx]),
                rates[peer_posting_idx],
            )
            - baselines[source_ids[peer_posting_idx]]
        )
        np.subtract.at(
            accumulator, source_ids[peer_posting_idx], 2 * np.maximum(overlap, 0)
        )
        rows.append(accumulator[source_id + 1 :])
    return pa.table(
        {
            "lang": sources["lang"][: len(lane_source_ids)],
            "place": lane_source_ids,
            "sums": pa.array(rows, pa.list_(pa.int64())),
        }
    )


def _distances_to_levels(values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return ``sum(abs(values - level))`` for each level, computed with prefix sums."""
    values = np.sort(values)
    prefix_sums = lengths_to_offsets(values)
    n_below = np.searchsorted(values, levels)
    return (
        (2 * n_below - len(values)) * levels
        + prefix_sums[-1]
        - 2 * prefix_sums[n_below]
    )
