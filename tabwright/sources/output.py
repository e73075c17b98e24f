"""Manage the output directory for a job's tables and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.runtime import new_shared_path, map_concurrently, shared_folder
from tabwright.sources.files import exists, read_table, touch, write_table
from tabwright.sources.origin import fingerprint_source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A job's output directory. A rerun overwrites only the job's own artifacts.

    If an ``origin`` fingerprint is set, every artifact gets a marker file for it, and artifacts without a matching
    marker are treated as missing.
    """

    spark: SparkSession
    folder: str
    origin: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, folder: str | None, job: str) -> Output:
        """Create an output at ``folder``, defaulting to a new path in the cluster's shared directory."""
        output = cls(
            spark, str(folder).rstrip("/") if folder else new_shared_path(spark, job)
        )
        log.info("%s writes to %s", job, output.folder)
        return output

    @classmethod
    def resumable(
        cls,
        spark: SparkSession,
        folder: str | None,
        job: str,
        input_path: str,
        settings: object,
    ) -> Output:
        """Create an output whose stages are reused while the input files and settings are unchanged.

        If ``folder`` is not set, runs in the same application with the same files and settings share a directory.
        """
        origin = fingerprint_source(spark, input_path, settings)
        return replace(
            cls.of(spark, folder or f"{shared_folder(spark)}/{job}-{origin}", job),
            origin=origin,
        )

    def path(self, name: str) -> str:
        """Return the path of an artifact."""
        return f"{self.folder}/{name}"

    def below(self, name: str) -> Output:
        """Return an output for a subdirectory."""
        return replace(self, folder=self.path(name))

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables concurrently, inferring each format from the name's extension."""

        def write_one(name: str) -> None:
            df = tables[name]
            write_table(
                df.coalesce(1) if df.isLocal() else df,
                self.path(name),
                mode="overwrite",
            )
            self._stamp(name)

        map_concurrently(self.spark, write_one, tables)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame by writing it and reading it back, to avoid recomputation."""
        self.write({name: df})
        return read_table(self.spark, self.path(name), df.schema)

    def has(self, name: str) -> bool:
        """Return whether an artifact is fully written and matches this output's fingerprint, if any."""
        markers = (
            ["_SUCCESS", f"_ORIGIN_{self.origin}"] if self.origin else ["_SUCCESS"]
        )
        return all(
            exists(self.spark, self.path(f"{name}/{marker}")) for marker in markers
        )

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and save a stage's Parquet table, or reuse it if an earlier run completed it."""
        if self.has(name):
            log.info("Reusing %s", self.path(name))
            return read_table(self.spark, self.path(name))
        return self.keep(name, compute())

    def report(self, name: str, payload: Mapping) -> None:
        """Log a small report and save it as a single JSON document."""
        document = json.dumps(payload, default=str)
        log.info("%s: %s", name, document)
        self.spark.range(1, numPartitions=1).select(lit(document)).write.mode(
            "overwrite"
        ).text(self.path(name))
        self._stamp(name)

    def read_report(self, name: str) -> dict:
        """Read a JSON document written by :meth:`report`."""
        return json.loads(self.spark.read.text(self.path(name)).first().value)

    def _stamp(self, name: str) -> None:
        if self.origin:
            touch(self.spark, self.path(f"{name}/_ORIGIN_{self.origin}"))
