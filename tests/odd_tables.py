"""An awkward copy of the input tables. All damage done here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LONG_COUNTER_ID = 903
NON_NULL_COLUMNS = {
    "flights": ["flight_id"],
    "crashes": ["crash_id"],
    "count_sheets": ["sheet_id", "row_no"],
    "counter_readings": ["reading_id", "counter_id", "ts", "received_at"],
    "embeddings": ["vec_id"],
}
# CSV lines that are deliberately malformed or borderline valid.
EDGE_CASE_CSV_LINES = [
    '2023-02-29,A,B,C,"D",false,1,2,3,4,5',
    '2024-02-29,"",B,"C ""x""", D ,TRUE,+1,-2,3.,.5,1e3',
    "2023-01-01,A,B,C,D,false,2147483648,2,3,4,5",
    "2023-01-01,A,B,C,D,false, 1,2,3,4,5",
    "2023-01-01,A,B,C,D,yes,1,2,NaN,1e999,5",
    '2023-01-01,A"B,B,C,D,false,1,2,3,4,5',
    '2023-01-01,"A"B,B,C,D,false,1,2,3,4,5',
    ",,,,,,,,,,",
    '2023-01-01,A,B,C,"' + 'long ""x"", ' * 20_000 + '",false,1,2,3,4,5',
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write shuffled tables with missing values, infinities, duplicates and a hot key covering a third of the rows."""
    rng = np.random.default_rng(7)
    for name in (
        *NON_NULL_COLUMNS,
        "flight_csv",
        "crash_features",
        "flight_features",
        "new_crashes",
        "new_flights",
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        if name in NON_NULL_COLUMNS:
            _inject_nulls(rows, NON_NULL_COLUMNS[name], rng)
        _EDGE_CASE_MUTATORS.get(name, lambda rows: None)(rows)
        shuffled = [rows[index] for index in rng.permutation(len(rows))]
        pq.write_table(
            pa.Table.from_pylist(shuffled, table.schema), target_dir / f"{name}.parquet"
        )


def write_long_counter_tables(
    source_dir: Path, target_dir: Path, n_readings: int = 19_000
) -> None:
    """Copy count_sheets and counter_readings, adding a counter whose Train rows alone exceed one block."""
    table = pq.read_table(source_dir / "counter_readings.parquet")
    steps = np.arange(n_readings)
    timestamps = np.datetime64("2023-06-01", "us") + steps * np.timedelta64(15, "m")
    counts = np.random.default_rng(8).poisson(
        12 + 8 * np.sin(steps * 2 * np.pi / 96), (4, n_readings)
    )
    columns = {
        "reading_id": 10**9 + steps,
        "counter_id": np.full(n_readings, LONG_COUNTER_ID),
        "total": counts.sum(axis=0),
    }
    columns |= {"ts": timestamps, "received_at": timestamps}
    columns |= dict(
        zip(("car_count", "bike_count", "bus_count", "truck_count"), counts)
    )
    pq.write_table(
        pa.concat_tables([table, pa.table(columns, table.schema)]),
        target_dir / "counter_readings.parquet",
    )
    pq.write_table(
        pq.read_table(source_dir / "count_sheets.parquet"),
        target_dir / "count_sheets.parquet",
    )


def _inject_nulls(
    rows: list[dict], non_null_columns: list[str], rng: np.random.Generator
) -> None:
    for row in rows:
        for name, value in row.items():
            if name not in non_null_columns and rng.random() < 0.015:
                row[name] = (
                    float("nan")
                    if isinstance(value, float) and rng.random() < 0.5
                    else None
                )
    rows[5].update({name: None for name in rows[5] if name not in non_null_columns})


def _add_flight_edge_cases(rows: list[dict]) -> None:
    for row in rows[::3]:
        row["origin"] = "HUB"
    rows[1].update(origin="LONE", dep_delay=float("inf"))
    rows[2].update(origin="ONE", dep_delay=3.0, taxi_in=float("-inf"))


def _add_csv_edge_cases(rows: list[dict]) -> None:
    lines = [
        ("odd.csv", line_no, text)
        for line_no, text in enumerate([rows[0]["line_text"], *EDGE_CASE_CSV_LINES])
    ]
    lines += [
        ("unreadable.csv", 0, 'a,"b'),
        ("unreadable.csv", 1, "1,2"),
        ("headless.csv", 3, "1,2"),
    ]
    rows += [
        dict(zip(rows[0], (1_000_000 + index, *line)))
        for index, line in enumerate(lines)
    ]


def _add_reading_edge_cases(rows: list[dict]) -> None:
    """Add a constant counter spanning the spring DST transition, a counter with null counts, and duplicate rows."""
    for counter_id, total, n_readings in ((901, 7, 250), (902, None, 3)):
        for step in range(n_readings):
            ts = dt.datetime(2024, 3, 9) + step * dt.timedelta(minutes=15)
            ids = {
                "reading_id": 1_000 * counter_id + step,
                "counter_id": counter_id,
                "ts": ts,
                "received_at": ts,
            }
            rows.append(dict.fromkeys(rows[0], total) | ids)
    rows += rows[::20]


def _duplicate_case_features(rows: list[dict]) -> None:
    features = {
        name: value for name, value in rows[0].items() if isinstance(value, float)
    }
    for row in rows[::3]:
        row.update(features)


_EDGE_CASE_MUTATORS = {
    "flights": _add_flight_edge_cases,
    "flight_csv": _add_csv_edge_cases,
    "counter_readings": _add_reading_edge_cases,
    "count_sheets": lambda rows: rows.extend(rows[::20]),
    "crash_features": _duplicate_case_features,
    "flight_features": _duplicate_case_features,
}
