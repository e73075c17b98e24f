"""Fitted forecasters stored as a table and updated incrementally, without refitting or rereading history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, make_dt_interval

from tabwright.functions.columns import finite_or_null
from tabwright.operators.forecasting.study import ForecastStudy
from tabwright.operators.forecasting.systems import LinearSystem
from tabwright.operators.joins import lookup_join
from tabwright.operators.series.blocks import (
    ArrowRow,
    Block,
    Blocks,
    Columns,
    Lesson,
    Summary,
    map_rows,
)
from tabwright.operators.series.frame import BLOCK_ROWS, Series
from tabwright.sources.files import read_table
from tabwright.sources.output import Output

_MODELS = "models.parquet"
_MANIFEST = "forecasters.json"
_SYSTEM_COLUMNS = ("cells", "weights", "state")


@dataclass(frozen=True)
class FittedForecasters:
    """Fitted state-space models, stored in ``models`` with one row per series.

    ``n_fitted`` and ``n_added`` count the readings processed up to ``last_ts``. Each model is stored as a sparse matrix
    (non-zero ``weights`` at the flat indices in ``cells``) and a ``state`` vector. All model families share this
    format, so a saved table needs neither the parameter grid nor the training code.
    """

    models: DataFrame
    keys: Sequence[str]
    values: Sequence[str]

    @classmethod
    def of(
        cls,
        study: ForecastStudy,
        selected: DataFrame,
        values: Sequence[str],
        extra_cols: Sequence[str] = (),
    ) -> FittedForecasters:
        """Export the selected models with their state at the end of the training period.

        ``selected`` holds one row of the study's scores per series.
        """
        forecaster = study.forecaster
        keys = study.blocks.keys

        def export_model(block: Block) -> Columns:
            system = forecaster.system(block, block.row["setting_no"].as_py())
            matrix = system.matrix.ravel()
            return {
                "n_fitted": [block.n_train],
                "n_added": [0],
                "last_ts": block.times[block.own_train.stop - 1 : block.own_train.stop],
                "cells": [np.flatnonzero(matrix)],
                "weights": [matrix[matrix != 0]],
                "state": [system.state],
            }

        last_train_blocks = study.blocks.where(
            f"block = (n_train - 1) div {study.blocks.block_rows}"
        )
        progress_schema = "n_fitted long, n_added long, last_ts timestamp_ntz"
        schema = f"{progress_schema}, cells array<long>, weights array<double>, state array<double>"
        models = last_train_blocks.beside(
            selected.select(*keys, "n", "setting_no", *extra_cols)
        ).map(export_model, schema, extra_cols)
        return cls(models, keys, values)

    def save(self, output: Output) -> None:
        """Write the models, then the manifest.

        Updated models must be saved to a different directory from the one they were loaded from.
        """
        output.write({_MODELS: self.models})
        output.report(_MANIFEST, {"keys": self.keys, "values": self.values})

    @classmethod
    def load(cls, output: Output) -> FittedForecasters:
        """Load forecasters written by :meth:`save`."""
        return cls(
            read_table(output.spark, output.path(_MODELS)),
            **output.read_report(_MANIFEST),
        )

    def advance(
        self,
        readings: DataFrame,
        version_col: str | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> Self:
        """Update each model's state with complete readings after ``last_ts``, deduplicated by highest ``version_col``.

        Earlier readings are treated as already processed, so updates are idempotent. Series without a model are
        skipped, and models without new readings are unchanged. The blocks of a large update are processed in parallel.
        """

        def compute_contribution(block: Block) -> Summary:
            system = _system_from_row(block.row, block.values.shape[1])
            system = (
                replace(system, state=np.zeros_like(system.state))
                if block.number
                else system
            )
            return Summary(sums=system.contribution(block.values, block.n - block.end))

        keys = list(self.keys)
        new_readings = lookup_join(
            readings, self.models.select(*keys, "last_ts"), keys
        ).where("ts > last_ts")
        series = Series.of(
            new_readings, keys, self.values, version=version_col, block_rows=block_rows
        ).materialized()
        batch_stats = series.summarise({"_last_ts": F.max("ts")}).drop("n_train")
        blocks = Blocks.of(series, history=0).beside(
            batch_stats.join(self.models.select(*keys, *_SYSTEM_COLUMNS), keys)
        )
        new_states = blocks.learn(
            Lesson("_state", compute_contribution, lambda summary, n: summary.sums)
        ).rows.where("block = 0")
        updates = {
            "n_added": expr("n_added + coalesce(_n, 0)"),
            "last_ts": coalesce("_last_ts", "last_ts"),
            "state": coalesce("_state", "state"),
        }
        models = self.models.join(
            new_states.selectExpr(*keys, "n AS _n", "_last_ts", "_state"), keys, "left"
        )
        return replace(
            self, models=models.withColumns(updates).select(self.models.columns)
        )

    def forecast(self, horizon: int, step_seconds: int) -> DataFrame:
        """Forecast the first value column for ``horizon`` steps after ``last_ts``. Non-finite forecasts become null."""
        if horizon < 1:
            raise ValueError("The horizon is at least one step.")
        n_vars = len(self.values)

        def forecast_series(row: ArrowRow) -> Columns:
            return {
                "step": np.arange(1, horizon + 1),
                "forecast": _system_from_row(row, n_vars).forecast(range(horizon)),
            }

        forecasts = map_rows(
            self.models,
            forecast_series,
            self.models.drop(*_SYSTEM_COLUMNS).columns,
            "step int, forecast double",
        )
        ts = col("last_ts") + make_dt_interval(
            secs=col("step").cast("long") * step_seconds
        )
        return forecasts.withColumns({"ts": ts, "forecast": finite_or_null("forecast")})


def _system_from_row(row: ArrowRow, n_vars: int) -> LinearSystem:
    indices, weights, state = (row[name].values.to_numpy() for name in _SYSTEM_COLUMNS)
    matrix = np.zeros((len(state) + n_vars,) * 2)
    matrix.put(indices, weights)
    return LinearSystem.of_matrix(matrix, state)
