"""Fingerprint a job's inputs and settings to detect stale results."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from functools import partial
from types import CodeType, FunctionType

from pyspark.ml import Model
from pyspark.ml.param import Params
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tabwright.sources.files import exists


def fingerprint_source(spark: SparkSession, path: str, settings: object = None) -> str:
    """Hash the settings and the path, size and modification time of every file at or below ``path``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    file_stats = files_df.agg(count("*"), bit_xor(file_hash)).first()
    return hashlib.sha256(
        repr((tuple(file_stats), _canonicalise(settings))).encode()
    ).hexdigest()[:20]


def _canonicalise(value: object) -> object:
    """Convert settings to plain data that is stable across processes. Functions are compared by their bytecode."""
    if is_dataclass(value) and not isinstance(value, type):
        return type(value).__name__, _canonicalise(
            [getattr(value, field.name) for field in fields(value)]
        )
    if isinstance(value, Params) and not isinstance(value, Model):
        explicit_params = {
            param.name: value.getOrDefault(param)
            for param in value.params
            if value.isSet(param)
        }
        return type(value).__qualname__, _canonicalise(explicit_params)
    if isinstance(value, partial):
        return _canonicalise([value.func, value.args, value.keywords])
    if isinstance(value, FunctionType):
        closure_vars = [
            cell.cell_contents
            for cell in value.__closure__ or ()
            if cell.cell_contents is not value
        ]
        return _canonicalise(
            [
                value.__module__,
                value.__qualname__,
                value.__code__,
                value.__defaults__,
                closure_vars,
            ]
        )
    if isinstance(value, CodeType):
        return _canonicalise([value.co_code, value.co_consts, value.co_names])
    if isinstance(value, Mapping):
        return _canonicalise(list(value.items()))
    if isinstance(value, set | frozenset):
        return sorted(map(repr, value))
    if isinstance(value, list | tuple):
        return [_canonicalise(item) for item in value]
    return repr(value)
