"""Job discovery, and loading of the equivalent SQL queries provided for some jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "tabwright.plans.ingest",
    "tabwright.plans.profiling",
    "tabwright.plans.preparation",
    "tabwright.plans.classification",
    "tabwright.plans.series",
    "tabwright.plans.forecasting",
    "tabwright.streaming",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all job packages, keyed by name."""
    return {
        name: job
        for module in _iter_job_modules()
        for name, job in discover_jobs(module).items()
    }


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose required parameters are exactly ``spark`` and ``source``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def load_equivalent_sql() -> dict[str, str]:
    """Load the DuckDB queries stored alongside the jobs, keyed by job name. Each returns the same rows as its job."""
    sql_files = (
        entry
        for package in _JOB_PACKAGES
        for entry in files(package).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__):
            yield importlib.import_module(f"{package.__name__}.{module.name}")


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source"] and not function.__name__.startswith("_")
