"""Read and write a training corpus as binary token files in document order; see :mod:`tabwright.llm.planes`.

A folder holds the token files and ``manifest.parquet``, which records each file's start offset in the corpus. Tasks
write to unique file names and only files in the manifest are read, so failed, retried and speculative tasks are safe.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from tabwright.llm.buffers import build_binary_array, flatten_bytes, lengths_to_offsets
from tabwright.llm.frames import (
    DOC_KEY_COLUMNS,
    Corpus,
    stage,
    count_shuffle_partitions,
)
from tabwright.llm.planes import DOCUMENT, PlaneFormat, PlaneReader
from tabwright.llm.tokens import ID_TYPE, TextEncoder
from tabwright.operators.ordering import running_sums, range_partition
from tabwright.sources.files import is_folder, qualified

MANIFEST = "manifest.parquet"
FILE_TOKENS = 1 << 22


def write_token_files(
    docs: DataFrame,
    folder: str,
    encode: TextEncoder,
    layout: PlaneFormat = PlaneFormat(),
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize the documents with a :func:`~.tokens.text_encoder` and write them in ascending document id order.

    Each file holds whole documents and is closed once it reaches ``file_tokens`` tokens. Every row is written: null
    ids sort last, and rows with the same id are ordered by text hash. Empty input produces an empty manifest. Raises
    ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    if is_folder(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files.")
    corpus = Corpus.of(docs)
    order = [asc_nulls_last(name) for name in (*DOC_KEY_COLUMNS, "copy")]
    partitioned = corpus.all_rows().repartitionByRange(
        count_shuffle_partitions(spark, corpus.n_bytes), *order
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder)
        partition_id = TaskContext.get().partitionId()
        for file_index, table in enumerate(
            _iter_file_batches(
                _encoded(batches, encode), file_tokens * ID_TYPE.itemsize
            )
        ):
            data, offsets = flatten_bytes(table["ids"])
            ids = data.view(ID_TYPE)
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:8]}.planes"
            columns = [
                table["doc_id"].fill_null(0),
                np.diff(offsets) // ID_TYPE.itemsize,
                table["doc_id"].is_valid(),
            ]
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{name}") as stream:
                stream.write(layout.encode(ids, np.rec.fromarrays(columns, DOCUMENT)))
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "serial": [file_index],
                    "file": [name],
                    "n_tokens": [len(ids)],
                }
            )

    texts = partitioned.sortWithinPartitions(*order).select("doc_id", "text")
    files = stage(
        texts.mapInArrow(
            write_partition, "part long, serial long, file string, n_tokens long"
        ),
        "token-files",
    )
    file_order = ["part", "serial"]
    cumulative = running_sums(
        range_partition(files, [], file_order), [], file_order, {"ids": col("n_tokens")}
    )
    manifest = cumulative.select(
        "file", (col("running_ids") - col("n_tokens")).alias("start"), "n_tokens"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``."""
    folder = qualified(spark, folder)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    n_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_token_file(folder, entry["file"]) as source:
                reader = PlaneReader(source)
                documents, ids = reader.documents, reader.read()
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_binary_array(ids, offsets),
                }
            )

    partitioned = manifest.repartition(
        count_shuffle_partitions(spark, n_tokens * ID_TYPE.itemsize), "file"
    )
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_token_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file listed in the manifest for use with :class:`~.planes.PlaneReader`."""
    file_system, root = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{root}/{name}")


def _encoded(
    batches: Iterable[pa.RecordBatch], encode: TextEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for ids in encode(batch["text"]):
            yield pa.record_batch({"doc_id": doc_ids[: len(ids)], "ids": ids})
            doc_ids = doc_ids[len(ids) :]


def _iter_file_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(batch["ids"].nbytes for batch in buffered) >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return LocalFileSystem(), str(Path(re.sub("^file:/*", "/", folder)).absolute())
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
