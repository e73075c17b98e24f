"""Exact Jaccard similarity self-join on word shingles using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu 2008).

With tokens sorted by ascending frequency, the first token shared by two similar sets falls in the larger set's probing
prefix and in the smaller set's even shorter indexing prefix. The prefixes are joined on token, candidates are pruned
by the length and positional filters, and each remaining pair goes through the suffix filter and is verified once.
Identical sets are deduplicated into a single node before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tabwright.llm.components import connected_components, relabel_with_roots
from tabwright.llm.frames import (
    DOC_KEY_COLUMNS,
    attach,
    stage,
    text_key,
    unused_column_name,
)
from tabwright.llm.shingle_sets import SHARD_BYTES, TOKEN, build_shingle_sets

POSTINGS_PER_SALT = 1024
_SUFFIX_PIVOTS = 16
_POSTING = ("token", "node", "size", "n_unique", "position", "indexed", "group")


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join matching documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as
    a single shingle. Null, empty and blank texts have an empty set and never match. Texts are not truncated, and row
    ids, including null or duplicate ones, do not affect matching. Empty input produces empty results.
    """

    rows: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_size: int = 5,
        threshold: float = 0.75,
        *,
        shard_bytes: int = SHARD_BYTES,
    ) -> JaccardJoin:
        """Count shingles across the corpus and materialize every distinct set that could have a match."""
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles have at least one word, and the threshold lies above 0 and at most at 1."
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        rows = build_shingle_sets(docs, shingle_size, exact_threshold, shard_bytes)
        sets = rows.where("node IS NOT NULL").select(
            "node", col("n_shingles").alias("size"), "tokens"
        )
        return cls(
            rows.drop("tokens"),
            stage(sets.dropDuplicates(["node"]), "sets"),
            exact_threshold,
        )

    def links(self) -> DataFrame:
        """Return one edge ``(a, b, similarity)`` per matching pair of ``node`` values in ``rows``.

        A cluster of near-duplicates has a quadratic number of edges; :meth:`components` avoids computing them all.
        """
        shared_postings = _shared_postings(self._postings())
        return self._verified(self._all_pairs(shared_postings)).where(
            "similarity IS NOT NULL"
        )

    def components(self) -> DataFrame:
        """Return the connected component of each document, keyed by ``DOC_KEY_COLUMNS``.

        The other columns are ``n_rows``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.
        ``component_id`` is the smallest id in the component, or null if all its ids are null. ``is_first`` flags the
        component's document with that id, with ties broken by the smallest text hash.
        """
        roots = self._roots()
        sort_key = struct(col("doc_id").isNull().alias("last"), *DOC_KEY_COLUMNS)
        candidates = relabel_with_roots(
            self.rows.where("node IS NOT NULL"), "node", roots
        )
        summaries = candidates.groupBy("node").agg(
            F.min(sort_key).alias("first"), F.sum("n_rows").alias("component_size")
        )
        singletons = self.rows.where("node IS NULL").withColumns(
            {"first": sort_key, "component_size": col("n_rows")}
        )
        # Staging hides the summaries' partitioning from the optimizer, so Spark can split a skewed component's rows.
        rows = candidates.join(stage(summaries, "components"), "node").unionByName(
            singletons
        )
        return rows.select(
            *DOC_KEY_COLUMNS,
            "n_rows",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "component_size",
            (col("first") == sort_key).alias("is_first"),
        )

    def _roots(self) -> DataFrame:
        """Map nodes to their component roots.

        Already connected pairs are never generated, so a large cluster of near-duplicates takes linear work. While
        many pairs remain, each node is compared only with its best candidate, which merges such clusters. A final
        pass checks all remaining cross-group pairs, so no connection is missed.
        """
        shared_postings = _shared_postings(self._postings())
        n_postings, n_pairs = _estimate_join_cost(shared_postings)
        roots = None
        seen_pairs = shared_postings.select(
            col("node").alias("a"), col("node").alias("b")
        ).limit(0)
        is_final_pass = False
        for iteration in count():
            pairs = (
                self._all_pairs(shared_postings)
                if is_final_pass
                else self._leader_pairs(shared_postings, iteration)
            )
            scored_pairs = stage(
                self._verified(pairs.join(seen_pairs, ["a", "b"], "anti")), "verdicts"
            )
            roots = connected_components(
                scored_pairs.where("similarity IS NOT NULL").select("a", "b"), roots
            )
            if is_final_pass:
                return roots
            seen_pairs = seen_pairs.unionByName(scored_pairs.select("a", "b"))
            shared_postings = _shared_postings(
                relabel_with_roots(shared_postings, "group", roots)
            )
            prev_n_pairs = n_pairs
            n_pairs = _estimate_join_cost(shared_postings)[1]
            is_final_pass = n_pairs <= n_postings or n_pairs > 0.8 * prev_n_pairs

    def _postings(self) -> DataFrame:
        """Return one row per shared token in each set's probing prefix, with its position in the full set."""
        n_unique = col("size") - (octet_length("tokens") / TOKEN.itemsize).cast("long")
        sets = self.sets.withColumn("n_unique", n_unique)
        last_position = col("size") - _share(col("size"), self.threshold)
        postings = sets.withColumn(
            "position", explode(sequence("n_unique", last_position))
        )
        first_byte = ((col("position") - col("n_unique")) * TOKEN.itemsize + 1).cast(
            "int"
        )
        token = xxhash64(substring("tokens", first_byte, TOKEN.itemsize))
        indexed = col("size") - col("position") >= _share(
            col("size"), 2 * self.threshold / (1 + self.threshold)
        )
        return postings.withColumns(
            {"token": token, "indexed": indexed, "group": col("node")}
        ).select(*_POSTING)

    def _leader_pairs(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pick a leader from each token's largest group and pair each node with its best eligible leader."""
        tiebreaker = xxhash64("node", lit(iteration))
        unique_ratio = col("n_unique") / col("size") if iteration == 0 else lit(0.0)
        rank = struct(
            (-col("group_postings")).alias("smallness"),
            unique_ratio.alias("oddness"),
            tiebreaker.alias("chance"),
        )
        leader = F.min(struct(rank.alias("rank"), "node", "size", "position", "group"))
        leaders = stage(postings.groupBy("token").agg(leader.alias("y")), "leaders")
        matches = (
            postings.select("token", _posting_struct().alias("x"))
            .join(leaders, "token")
            .where(self._may_link())
        )
        return _distinct_pairs(
            matches.groupBy(struct("x.node").alias("x")).agg(F.min("y").alias("y"))
        )

    def _all_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate all cross-group candidate pairs.

        Postings outside a token's largest group are joined to the token's other postings, provided at least one side
        is indexed. Frequent tokens are salted to reduce skew.
        """
        n_salts = ceil(col("n_postings") / POSTINGS_PER_SALT)
        indexed_flags = when(col("indexed"), lit([True, False])).otherwise(lit([True]))
        left = postings.where("group != largest_group")
        left = left.withColumn("salt", explode(sequence(lit(1), n_salts)))
        left = left.select(
            "token",
            "salt",
            explode(indexed_flags).alias("indexed"),
            _posting_struct().alias("x"),
        )
        salt = pmod(xxhash64("node"), n_salts) + 1
        right = postings.select(
            "token",
            salt.alias("salt"),
            "indexed",
            _posting_struct().alias("y"),
            "largest_group",
        )
        matches = left.join(right, ["token", "salt", "indexed"])
        matches = matches.where("y.group = largest_group OR x.node > y.node")
        return _distinct_pairs(matches.where(self._may_link()))

    def _may_link(self) -> Column:
        """Build the length and positional filters for cross-group pairs.

        The first token shared by two matching sets always passes both filters.
        """
        x, y = col("x"), col("y")
        length_filter = least(x.size, y.size) >= _share(
            greatest(x.size, y.size), self.threshold
        )
        min_overlap = _share(x.size + y.size, self.threshold / (1 + self.threshold))
        return (
            (x.group != y.group)
            & length_filter
            & (least(x.size - x.position, y.size - y.position) >= min_overlap)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's ``similarity``, which is null if it is below the threshold."""
        overlap_ratio = self.threshold / (1 + self.threshold)

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                candidates = zip(
                    batch["tokens_a"], batch["tokens_b"], batch["sizes"].to_pylist()
                )
                similarities = [
                    _jaccard_if_similar(a.as_py(), b.as_py(), sizes, overlap_ratio)
                    for a, b, sizes in candidates
                ]
                yield batch.select(["a", "b"]).append_column(
                    "similarity", pa.array(similarities, pa.float64())
                )

        for side in "ab":
            pairs = pairs.join(
                self.sets.toDF(side, f"size_{side}", f"tokens_{side}"), side
            )
        pairs = pairs.select(
            "a",
            "b",
            "tokens_a",
            "tokens_b",
            (col("size_a") + col("size_b")).alias("sizes"),
        )
        return pairs.mapInArrow(verify_pairs, "a binary, b binary, similarity double")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the first document of each :class:`JaccardJoin` component and drop duplicate rows."""
    canonical_docs = (
        JaccardJoin.of(docs, shingle_size, threshold).components().where("is_first")
    )
    count_col = unused_column_name(docs, "repeats")
    key_col = unused_column_name(docs, "text_key")
    retained = attach(
        docs,
        stage(
            canonical_docs.select(*DOC_KEY_COLUMNS, col("n_rows").alias(count_col)),
            "firsts",
        ),
        "inner",
    )
    # Only duplicate rows, which are rare, go through a second shuffle.
    deduped = (
        retained.where(col(count_col) > 1)
        .withColumn(key_col, text_key())
        .dropDuplicates(["doc_id", key_col])
        .drop(key_col)
    )
    return retained.where(col(count_col) == 1).union(deduped).drop(count_col)


def _shared_postings(postings: DataFrame) -> DataFrame:
    """Filter postings to indexed tokens that occur in multiple groups, and add group size statistics."""
    postings = postings.select(*_POSTING)
    group_counts = postings.groupBy("token", "group").agg(
        F.count("*").alias("n"), count_if("indexed").alias("n_indexed")
    )
    token_stats = group_counts.groupBy("token").agg(
        F.sum("n").alias("n_postings"),
        F.sum("n_indexed").alias("n_indexed"),
        F.max("n").alias("n_largest"),
        F.max(struct("n", "group"))["group"].alias("largest_group"),
    )
    token_stats = stage(
        token_stats.where("n_largest < n_postings AND n_indexed > 0"), "prefix-tokens"
    )
    group_postings = when(
        col("group") == col("largest_group"), col("n_largest")
    ).otherwise(1)
    return stage(
        postings.join(token_stats, "token").withColumn(
            "group_postings", group_postings
        ),
        "postings",
    )


def _estimate_join_cost(postings: DataFrame) -> tuple[int, int]:
    """Return the number of postings and the number of pairs an exhaustive join would compare."""
    pair_count = expr(
        "sum(double(IF(indexed, n_postings, n_indexed))) FILTER (WHERE group != largest_group)"
    )
    n_postings, n_pairs = postings.agg(F.count("*"), pair_count).first()
    return n_postings, int(n_pairs or 0)


def _posting_struct() -> Column:
    return struct("node", "size", "position", "group")


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    return matches.select(
        greatest("x.node", "y.node").alias("a"), least("x.node", "y.node").alias("b")
    ).distinct()


def _share(size: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` using integer arithmetic."""
    return call_function(
        "div",
        size * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )


def _jaccard_if_similar(
    tokens: bytes, other_tokens: bytes, sizes: int, overlap_ratio: Fraction
) -> float | None:
    x = np.frombuffer(tokens, TOKEN)
    y = np.frombuffer(other_tokens, TOKEN)
    min_overlap = -(-sizes * overlap_ratio.numerator // overlap_ratio.denominator)
    y_prefix_len = max(len(y) - min_overlap + 1, 1)
    x_prefix_len = x.searchsorted(y[y_prefix_len - 1], "right")
    overlap = _overlap(x[:x_prefix_len], y[:y_prefix_len])
    x = x[x_prefix_len:]
    y = y[y_prefix_len:]
    if overlap + _overlap_bound(x, y) < min_overlap:
        return None
    overlap += _overlap(x, y)
    return overlap / (sizes - overlap) if overlap >= min_overlap else None


def _overlap_bound(x: np.ndarray, y: np.ndarray) -> int:
    """Return an upper bound on the overlap of two suffixes (the suffix filter).

    Pivots split both suffixes into segments, and each pair of segments overlaps by at most the shorter one's length.
    """
    pivots = np.arange(0, len(y), len(y) // _SUFFIX_PIVOTS + 1)
    return np.minimum(
        np.diff(x.searchsorted(y[pivots]), append=len(x)),
        np.diff(pivots, append=len(y)),
    ).sum()


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    return (
        int(np.count_nonzero(x.take(x.searchsorted(y), mode="clip") == y))
        if len(x)
        else 0
    )
