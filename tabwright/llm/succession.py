"""Look up each document's successor in id order, without a global window.

Documents are grouped into blocks by key prefix, and a window within each block finds the successor. The first
document of each block is also replicated to the previous block. That mapping is stored in a lookup table, so the
keys are not collected to the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lead,
    lit,
    posexplode_outer,
    shiftright,
    struct,
)

from tabwright.llm.frames import MAX_DOC_ID, Corpus, stage, count_shuffle_partitions
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import number_rows

BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class CircularDocumentOrder:
    """Circular ordering of a corpus's distinct documents: ascending id, nulls last, ties broken by text hash."""

    bits: int
    heads: LookupTable
    n_tasks: int

    @classmethod
    def of(cls, corpus: Corpus, block_rows: int = BLOCK_ROWS) -> CircularDocumentOrder:
        """Lengthen the key prefix until no block exceeds ``block_rows``, even with skewed or duplicate ids."""
        if block_rows < 1:
            raise ValueError("A block must hold at least one document.")
        keys = stage(corpus.texts.select(_key()).distinct(), "keys")
        max_block_size, min_id, max_id = keys.agg(
            count("*"), F.min("key.id"), F.max("key.id")
        ).first()
        bits = 64 - ((max_id or 0) - (min_id or 0)).bit_length()
        while max_block_size > block_rows:
            bits += (2 * max_block_size // block_rows).bit_length()
            max_block_size = (
                keys.groupBy(_block(bits)).count().agg(F.max("count")).first()[0]
            )

        heads = keys.groupBy(_block(bits).alias("block")).agg(F.min("key").alias("key"))
        heads = number_rows(heads, [], ["block"], "place", "n_blocks")
        previous_blocks = heads.selectExpr(
            "(place + 1) % n_blocks AS place", "block AS block_before"
        )
        heads = LookupTable.of(
            heads.join(previous_blocks, "place").select("key", "block_before"), ["key"]
        )
        return cls(
            bits, heads, count_shuffle_partitions(keys.sparkSession, 2 * corpus.n_bytes)
        )

    def with_next(self, df: DataFrame, column_name: str) -> DataFrame:
        """Add a ``next`` column holding the next document's value of ``column_name``.

        ``df`` must have one row per document key (``DOC_KEY_COLUMNS``). The order wraps around, so a single document
        is its own successor. Empty input gives empty output.
        """
        keyed = self.heads.join(
            df.drop("next").select(struct("*").alias("row"), _key())
        )
        blocks = array_compact(array(_block(self.bits), "block_before"))
        replicated = keyed.select(
            "row", "key", posexplode_outer(blocks).alias("visitor", "block")
        )
        next_value = lead(col("row")[column_name]).over(
            Window.partitionBy("block").orderBy("visitor", "key")
        )
        paired = replicated.repartition(self.n_tasks, "block").withColumn(
            "next", next_value
        )
        return paired.where("visitor = 0").select("row.*", "next")


def _key() -> Column:
    return struct(
        coalesce("doc_id", lit(MAX_DOC_ID)).alias("id"), col("text_key").alias("tie")
    ).alias("key")


def _block(bits: int) -> Column:
    """Return the leading ``bits`` bits (at least one) of the 128-bit key, preserving key sort order."""
    id_prefix = shiftright("key.id", min(max(64 - bits, 0), 63))
    hash_prefix = (
        shiftright("key.tie", max(128 - bits, 0)) if bits > 64 else lit(0).cast("long")
    )
    return struct(id_prefix.alias("id"), hash_prefix.alias("tie"))
