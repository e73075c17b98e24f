"""Materialised views maintained incrementally from a stream using Spark's keyed state."""

from __future__ import annotations

from abc import ABC
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tabwright.runtime import map_concurrently
from tabwright.sources.files import scratch_folder
from tabwright.sources.output import Output
from tabwright.streaming.changelog import ChangeLog
from tabwright.streaming.feeds import PERIOD, process_available

COMPACT_EVERY = 64
_LAYOUT_FILE = "layout.json"


class KeyedView(ABC):
    """A materialised view of ``keys`` and ``values`` derived from all messages received so far.

    ``resolve`` applies the stateful transformation, and each batch then appends its updated rows. Rows that fail the
    ``exists`` predicate are stored as tombstones. Every ``compact_every`` batches, partitions with at least a quarter
    that many revisions (minimum two) are compacted.
    """

    name: str
    keys: str
    values: str
    exists: str = "true"
    resolve: Callable[[DataFrame], DataFrame]

    def __init__(self, output: Output, compact_every: int = COMPACT_EVERY):
        layout = {"name": self.name, "keys": self.keys, "values": self.values}
        if not output.has(_LAYOUT_FILE):
            output.report(_LAYOUT_FILE, layout)
        elif (stored_layout := output.read_report(_LAYOUT_FILE)) != layout:
            raise ValueError(
                f"{output.folder} is laid out as {stored_layout}; another layout needs a new folder."
            )
        self.output = output
        self.compact_every = compact_every
        self.table = ChangeLog(output, self.name, self.keys, self.values)
        self.logs = [self.table]

    def follow(self, messages: DataFrame) -> DataFrame:
        """Process the messages received since the last call and return the current table."""
        process_available(self.resolve(messages), self.absorb, self.output)
        return self.current()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the changes from one micro-batch of resolved messages to the changelogs."""
        spark = self.output.spark
        if batch_id and batch_id % self.compact_every == 0:
            map_concurrently(
                spark,
                lambda log: log.compact(batch_id - 1, max(self.compact_every // 4, 2)),
                self.logs,
            )
        with scratch_folder(spark, "batch") as scratch_dir:
            # Materialise the batch: state must be updated only once, and the streaming session has AQE disabled.
            scratch = Output(spark, scratch_dir)
            changes = self.changes(scratch.keep("revised.parquet", batch_df), scratch)
            map_concurrently(
                spark, lambda log: log.append(changes[log], batch_id), changes
            )

    def current(self) -> DataFrame:
        """Return the current snapshot, excluding tombstones."""
        return self.table.read().where(self.exists).drop(PERIOD)

    def changes(
        self, updates_df: DataFrame, scratch: Output
    ) -> Mapping[ChangeLog, DataFrame]:
        """Return the rows to append to each changelog. Data in ``scratch`` is deleted when the batch ends."""
        return {self.table: updates_df}
