"""Tests for file I/O, output directories, shared storage and the CLI."""

import datetime as dt
from types import SimpleNamespace

import pandas as pd
import pytest
from tabwright.plans.ingest.exports import ingest_flight_csv
from tabwright.plans.ingest.tables import clean_crashes_baseline
from tabwright.runtime import collect_bounded, new_shared_path, shared_folder
from tabwright.sources.files import read_series, read_table, write_table
from tabwright.sources.output import Output


def test_csv_round_trip_is_lossless(spark, table, tmp_path):
    rows = [
        (' a, "b"\nc\\ ', 0.1 + 0.2, dt.datetime(2024, 3, 10, 2, 30, 0, 7)),
        ("é", None, None),
        (None, -1e-300, None),
    ]
    df = table(rows, "text string, x double, ts timestamp_ntz")
    write_table(df, f"{tmp_path}/t.csv")
    assert set(
        map(
            tuple,
            read_table(
                spark, f"{tmp_path}/t.csv", df.schema, multi_line=True
            ).collect(),
        )
    ) == set(rows)


def test_csv_readers_infer_schema_and_parse_series_timestamps(spark, tmp_path):
    path = tmp_path / "counts.csv"
    path.write_text("Datetime,Total,Note\n2024-03-10 02:15:00,4,\n")
    assert read_table(spark, str(path)).drop("Datetime").first() == (4, None)
    assert read_series(spark, str(path), "Datetime", ["Total"]).first() == (
        dt.datetime(2024, 3, 10, 2, 15),
        4.0,
    )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crashes.parquet"):
        clean_crashes_baseline(spark, str(tmp_path))


def test_csv_ingestion_is_idempotent_and_quarantines_malformed_rows(spark, tmp_path):
    # The unclosed quote is a synthetic test case.
    valid_line = "2023-01-01,A,B,C,D,False,1,2,3,4,"
    malformed_line = '2023-01-01,"A'
    (tmp_path / "a.csv").write_text(f"header\n{malformed_line}\n\n{valid_line}\n")
    (tmp_path / "b.csv").write_text(f"header\r\n{valid_line}\r\n")
    (tmp_path / "out").mkdir()
    (tmp_path / "out/notes.txt").write_text("not the job's own")
    for _ in range(2):
        ingest_flight_csv(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")
    assert len(pd.read_parquet(tmp_path / "out/flights.parquet")) == 2
    quarantine = pd.read_parquet(tmp_path / "out/quarantine.parquet")
    assert quarantine[["line_no", "status", "line_text"]].values.tolist() == [
        [1, "bad_shape", malformed_line]
    ]
    assert (tmp_path / "out/notes.txt").exists()


def test_completed_stage_is_not_recomputed(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.stage("numbers.parquet", lambda: spark.range(3))
    assert output.stage("numbers.parquet", pytest.fail).count() == 3


def test_shared_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_shared_path(spark, "test")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 classes"):
        collect_bounded(spark.range(3), 2, "classes")
