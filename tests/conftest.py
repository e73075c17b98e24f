"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the ``sf0.001`` and ``sf0.01`` datasets."""

from __future__ import annotations

import inspect
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from tabwright.runtime import small_table
from tabwright.session import build_session
from tests.odd_tables import write_long_counter_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        # Disable coalescing of small shuffles so that groups really span multiple partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the time zone, so use one with daylight saving and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(os.environ.get("TEST_MASTER", "local[*]"), spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return dataset paths by size, plus ``odd`` (missing data, duplicates, hot keys) and ``long`` (a long series)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the table sets sf0.001 and sf0.01.",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("odd")
    long_series_dir = tmp_path_factory.mktemp("long")
    write_edge_case_tables(root / "sf0.001", edge_case_dir)
    write_long_counter_tables(root / "sf0.001", long_series_dir)
    return {
        "tiny": str(root / "sf0.001"),
        "small": str(root / "sf0.01"),
        "odd": str(edge_case_dir),
        "long": str(long_series_dir),
    }


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from rows and a schema."""
    return partial(small_table, spark)


@dataclass(frozen=True)
class JobRun:
    """A completed job run with its result, inputs and output directory."""

    result: pa.Table
    plan: str
    source: str
    output: Path

    @property
    def rows(self) -> pd.DataFrame:
        return self.result.to_pandas()

    def input(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.source}/{name}.parquet")

    def saved(self, name: str) -> pd.DataFrame:
        if name.endswith(".parquet"):
            return pd.read_parquet(self.output / name)
        read = (
            partial(pd.read_json, lines=True)
            if name.endswith(".json")
            else partial(pd.read_csv, float_precision="round_trip")
        )
        parts = [
            read(path)
            for path in sorted((self.output / name).glob("part-*"))
            if path.stat().st_size
        ]
        return pd.concat(
            [part for part in parts if len(part)] or parts[:1], ignore_index=True
        )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "job(name, folder): the job whose run the test examines"
    )
