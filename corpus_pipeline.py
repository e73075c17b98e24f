"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. All stages except the last preserve their input columns. Null,
empty, duplicate and very long rows are handled as documented by each operator, and empty input yields empty output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length

from tabwright.llm.credentials import redact_secrets
from tabwright.llm.decontamination import find_leaks
from tabwright.llm.frames import filter_documents, stage_result
from tabwright.llm.jaccard import drop_near_duplicates
from tabwright.llm.language import LanguageModel
from tabwright.llm.queries import pack_documents
from tabwright.sources.tables import load

log = logging.getLogger(__name__)

# Shorter benchmark items, such as "none of these", are common phrases and do not indicate contamination.
MIN_CONTAMINATION_WORDS = 4


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages from ``model`` or the document labels.

    Unlabelled documents are filtered the same way. If no languages are known, log a warning and keep every
    document that contains a letter.
    """
    language_model = model or LanguageModel.clustered(docs)
    if not language_model.languages:
        log.warning(
            "No document teaches a language, so none is dropped for its language."
        )
        return docs.where(col("text").rlike(r"\p{L}"))
    return (
        filter_documents(docs, model.identify, ~col("rejected"))
        if model
        else language_model.keep_typical(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group (nulls last).

    Identical rows are collapsed into one. Null and blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item of at least ``MIN_CONTAMINATION_WORDS`` words.

    The benchmark is loaded from ``sf_dir``. Null and empty texts are kept.
    """
    benchmark = load(spark, sf_dir, "benchmark")
    is_contaminated = exists(
        "leaks", lambda leak: leak.n_words >= MIN_CONTAMINATION_WORDS
    )
    return filter_documents(
        docs, lambda texts: find_leaks(texts, benchmark), ~is_contaminated
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. All rows are kept, and null texts stay null."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into padded sequences, each listing the documents it contains.

    Every row is packed, including duplicates. A null or empty text produces only the end token id.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materialising each stage as Parquet for the next.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return load(spark, sf_dir, "documents")
        name, stage_fn = STAGES[n_stages - 1]
        return stage_result(
            lambda: stage_fn(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
