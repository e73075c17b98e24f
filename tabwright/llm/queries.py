"""Predefined jobs over a directory of corpus tables. Each applies one operator and returns a per-row summary."""

from __future__ import annotations

from dataclasses import replace
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    count,
    crc32,
    exists,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from tabwright.llm.credentials import RULES, STRONG_RULES, find_secrets
from tabwright.llm.decontamination import find_leaks
from tabwright.llm.divergence import SourceTermDistributions
from tabwright.llm.embedding_dedup import EmbeddingDedup
from tabwright.llm.frames import (
    TASK_BYTES,
    Corpus,
    attach,
    count_partitions,
    stage_result,
    text_or_empty,
)
from tabwright.llm.jaccard import JaccardJoin
from tabwright.llm.language import LanguageModel
from tabwright.llm.packing import (
    best_fit_decreasing,
    split_into_windows,
    build_padded_sequences,
)
from tabwright.llm.quality import QualityModel
from tabwright.llm.repeats import remove_repeats
from tabwright.llm.resampling import HashedNgrams, ImportanceModel, importance_resample
from tabwright.llm.sharding import assign_shards, write_shards
from tabwright.llm.token_files import read_token_files, write_token_files
from tabwright.llm.tokens import text_encoder, tokenize, resolve_tokenizer_path
from tabwright.operators.joins import stack
from tabwright.runtime import new_shared_path
from tabwright.sources.tables import load

TOKENIZER = "word_bpe_49k.json"
WINDOW = 4096
# Amount of text (a few thousand documents) that is packed and padded in memory as one group.
PADDED_GROUP_BYTES = 8 << 20
PACKED_END_ID = 2
FILE_END_ID = 1
N_SHARDS = 16
QUALITY_THRESHOLD = 0.3
NEAR_DUPLICATE_COMPONENTS_SQL = (
    files(__package__).joinpath("near_duplicate_components.sql").read_text("utf-8")
)
SOURCE_DIVERGENCE_SQL = (
    files(__package__).joinpath("source_divergence.sql").read_text("utf-8")
)
NEAR_DUPLICATE_VECTORS_SQL = (
    files(__package__).joinpath("near_duplicate_vectors.sql").read_text("utf-8")
)


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    docs = load(spark, source, "documents")
    components = attach(
        docs, stage_result(lambda: JaccardJoin.of(docs).components(), "near-duplicates")
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte windows found in an earlier document; return removal counts and a hash of the remaining text."""
    return remove_repeats(load(spark, source, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        aggregate(
            "removed",
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(
    spark: SparkSession, source: str, telling_words: int = 1
) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest item with its distance in words.

    Items of any length are matched and counted, but only a match of at least ``telling_words`` words sets the flag.
    """
    closest = array_min(
        transform("leaks", lambda leak: struct(leak.distance, leak.item_id))
    )
    closest = closest.cast("struct<distance: int, item_id: bigint>")
    return find_leaks(
        load(spark, source, "documents"), load(spark, source, "benchmark")
    ).select(
        "doc_id",
        exists("leaks", lambda leak: leak.n_words >= telling_words).alias(
            "contaminated"
        ),
        size("leaks").cast("long").alias("n_items"),
        closest.item_id.alias("item_id"),
        closest.distance.alias("distance"),
        array_max("leaks.n_words").alias("longest_item_words"),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict the language of every document."""
    docs = load(spark, source, "documents").withColumn("held_out", _in_fold(1, 3))
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality model on four fifths of the labels and score every document."""
    docs = load(spark, source, "documents")
    held_out = _in_fold(0, 5)
    model = QualityModel.fit(docs, load(spark, source, "labels").where(~held_out))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens; return each chunk's position and checksum."""
    corpus = Corpus.of(load(spark, source, "documents"))
    chunks = (
        _tokenize_into_windows(corpus, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    packed = best_fit_decreasing(
        chunks, WINDOW, count_partitions(corpus.n_bytes, TASK_BYTES)
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences of 4,096 tokens with :func:`build_padded_sequences`."""
    corpus = Corpus.of(docs)
    return build_padded_sequences(
        _tokenize_into_windows(corpus, tokenizer_dir),
        WINDOW,
        count_partitions(corpus.n_bytes, PADDED_GROUP_BYTES),
    )


def token_file_round_trip(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset and checksum."""
    output_path = output_dir or new_shared_path(spark, "tokens")
    encode = text_encoder(
        spark,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        FILE_END_ID,
        by_words=True,
    )
    write_token_files(load(spark, source, "documents"), output_path, encode)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Scan the documents for secrets; return counts and a digest of the strong findings, plus all spans.

    A strong finding spans its full match, so the span of an assignment includes the variable name.
    """
    rules = [replace(rule, whole=not rule.weak) for rule in RULES]
    strong_findings = F.filter("secrets", lambda span: ~span.weak)

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(load(spark, source, "documents"), rules).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in STRONG_RULES),
        sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def shard_assignment(
    spark: SparkSession, source: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one; return each document's shard and slot."""
    text = text_or_empty().cast("binary")
    digests = load(spark, source, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    balance_policy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(digests, n_shards).select(
        *digests.columns, balance_policy, "shard", "slot", grown_shard, "hops"
    )


def shard_files(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Write the documents as Parquet partitioned by shard, read them back, and count rows and text bytes per shard."""
    output_path = output_dir or new_shared_path(spark, "shards")
    assigned = assign_shards(load(spark, source, "documents"), n_shards)
    write_shards(assigned, output_path)
    by_shard = spark.read.schema(assigned.schema).parquet(output_path).groupBy("shard")
    return by_shard.agg(
        count("*").alias("n_rows"),
        F.sum(octet_length(text_or_empty())).alias("n_bytes"),
    )


def importance_draw(
    spark: SparkSession, source: str, percent: int = 10, longest_ngram: int = 1
) -> DataFrame:
    """Sample ``percent`` of the documents with the benchmark as the target; return all weights, scores and ranks."""
    docs = load(spark, source, "documents")
    model = ImportanceModel.fit(
        docs, load(spark, source, "benchmark"), HashedNgrams(longest_ngram)
    )
    weighted_docs = model.weigh(docs).select(
        "doc_id", "n_words", "n_features", "weight"
    )
    return importance_resample(weighted_docs, percent).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def source_divergence(spark: SparkSession, source: str) -> DataFrame:
    """Return each source's distance to every other source in its language, and its 50 most distinctive terms."""
    distributions = SourceTermDistributions.of(load(spark, source, "documents"))
    columns = ["lang", "source", "item", "value", "rank"]
    parts = {
        "pair": distributions.distances().toDF(*columns),
        "term": distributions.distinctive_terms().toDF(*columns),
    }
    return stack(parts, "part").select(
        "lang", "source", "part", "item", "value", "rank"
    )


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95, and mark the first of each as kept."""
    vectors = load(spark, source, "embeddings").select("vec_id", "embedding")
    return (
        EmbeddingDedup()
        .mark(vectors)
        .select("vec_id", "n_links", "component_id", "kept")
    )


def _tokenize_into_windows(corpus: Corpus, tokenizer_dir: str | None) -> DataFrame:
    tokenized = tokenize(
        corpus.all_rows(),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        PACKED_END_ID,
        by_words=True,
    )
    return split_into_windows(tokenized, WINDOW, ["doc_id", "copy"])


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to this fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
