"""Document fingerprints using improved consistent weighted sampling (ICWS, Ioffe 2010) in Spark SQL expressions.

The probability that two signatures match at a given sample equals the generalised Jaccard similarity of their
weighted terms: the sum of the per-term minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    lpad,
    max_by,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tabwright.functions.columns import column, sql_number
from tabwright.llm.frames import stage, text_key, text_or_empty
from tabwright.llm.succession import CircularDocumentOrder

N_SAMPLES = 64
# The minimum draw times the total weight is exponentially distributed, so it exceeds this once in 2e17 samples.
_PRUNING_CUTOFF = 40.0


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), n_samples: int = N_SAMPLES
) -> DataFrame:
    """Return each document's ``keys`` and a ``signature`` of its lowercased words, weighted by term frequency.

    The signature depends only on the full text. Null, empty and blank texts get an all-zero signature. Rows are
    deduplicated by keys and text, with null keys treated as equal. Empty input produces empty output.
    """
    words = regexp_extract_all(lower(text_or_empty()), lit(r"\S+"), 0)
    terms = sort_array(transform(words, lambda word: xxhash64(word)))
    doc_key = struct(
        struct(*map(column, keys)).alias("keys"), text_key().alias("text_key")
    )
    sorted_terms = docs.select(
        doc_key.alias("document"), explode(array(terms)).alias("terms")
    )

    # Count terms by run-length encoding each row's sorted array to avoid shuffling them.
    terms = col("terms")
    run_ends = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i)
    )
    runs = sorted_terms.withColumn("ends", array_compact(run_ends))
    runs = runs.select("*", posexplode_outer("ends").alias("run", "end"))
    term_weights = runs.select(
        "document",
        get(terms, "end").alias("term"),
        (col("end") - coalesce(get("ends", col("run") - 1), lit(-1))).alias("weight"),
        size(terms).alias("total"),
    )
    return weighted_signatures(term_weights, n_samples, col("total")).select(
        "document.keys.*", "signature"
    )


def weighted_signatures(
    terms: DataFrame, n_samples: int = N_SAMPLES, total_weight: Column | None = None
) -> DataFrame:
    """Compute a ``signature`` of ``n_samples`` integers per document from ``(document, term, weight)`` rows.

    Terms without a positive weight are ignored, and duplicate terms use their maximum weight. Passing the document's
    ``total_weight`` is only an optimization: it prunes draws that cannot be the minimum.
    """
    weight = when(col("weight") > 0, col("weight").cast("double"))
    cutoff = try_divide(
        lit(_PRUNING_CUTOFF), weight if total_weight is None else total_weight
    )
    terms = terms.select(
        "document",
        xxhash64("term").alias("term"),
        weight.alias("weight"),
        cutoff.alias("ceiling"),
    )
    terms = terms.withColumn("log_weight", log("weight"))
    min_draws = terms.groupBy("document").agg(
        *(F.min(_icws_sample(i)).alias(f"draw_{i}") for i in range(n_samples))
    )
    # A draw depends only on the term and its quantized weight, so its hash identifies that pair.
    samples = transform(
        array(min_draws.columns[1:]),
        lambda draw: when(draw.isNull(), 0).otherwise(F.hash(draw)),
    )
    return min_draws.select("document", samples.alias("signature"))


def compare_revisions(
    revisions: DataFrame, order: CircularDocumentOrder, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Estimate the similarity of each ``text`` to its ``edited`` version, and to the next document as a baseline.

    ``revisions`` must have one row per document key (``DOC_KEY_COLUMNS``) in ``order``. The two text columns are
    replaced by ``signature`` and ``edited_signature``. ``near_edited`` and ``near_next`` compare ``signature`` with the
    edited and next document's signatures using :func:`estimate_jaccard`. Null texts are treated as empty, a single
    document is its own successor, and empty input produces empty output.
    """
    added_columns = ("signature", "edited_signature", "near_edited", "near_next")
    metadata = struct(
        *map(column, revisions.drop("text", "edited", *added_columns).columns)
    ).alias("about")
    versions = revisions.select(
        metadata, posexplode_outer(array("text", "edited")).alias("version", "text")
    )
    signatures = (
        fingerprint_texts(versions, ["about", "version"], n_samples)
        .groupBy("about")
        .agg(
            min_by("signature", "version").alias("signature"),
            max_by("signature", "version").alias("edited_signature"),
        )
    )
    signatures = stage(signatures, "fingerprints").select(
        "*", "about.doc_id", "about.text_key"
    )
    comparisons = {"near_edited": "edited_signature", "near_next": "next"}
    similarities = {
        name: estimate_jaccard(col("signature"), col(other))
        for name, other in comparisons.items()
    }
    return (
        order.with_next(signatures, "signature")
        .withColumns(similarities)
        .select("about.*", *added_columns)
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two signatures."""
    return size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    ) / size(left)


def as_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    return lower(
        array_join(
            transform(signature, lambda x: F.right(lpad(F.hex(x), 16, "0"), lit(8))), ""
        )
    )


def _icws_sample(sample_idx: int) -> Column:
    """Compute Ioffe's ``a = c / exp(r * (t - beta + 1))`` with ``t = floor(ln(weight) / r + beta)``.

    ``r = -ln(u1 * u2)`` and ``c = -ln(u3 * u4)`` are Gamma(2, 1), and ``beta = -ln(u1) / r`` is uniform and
    independent of r. Then ``a = c * u2 * (u1 * u2) ** t``, where t is 0 for a weight of 1. A lower bound prunes most
    draws without evaluating a logarithm.
    """
    hash1, hash2 = (
        f"xxhash64(term ^ {2 * sample_idx + stream})" for stream in range(2)
    )
    u1 = _uniform_sql(hash2, 0, 48)
    u2 = _uniform_sql(hash1, 0, 32)
    u3 = _uniform_sql(hash1, 32, 16)
    u4 = _uniform_sql(hash1, 48, 16)
    c = f"-ln({u3} * {u4})"
    t = f"floor((ln({u1}) - log_weight) / ln({u1} * {u2}))"
    return expr(f"""
        CASE WHEN (1 - {u3} * {u4}) * {u2} * IF(weight = 1, 1D, {u1}) < ceiling * weight
             THEN float({c} * {u2} * IF(weight = 1, 1D, pow({u1} * {u2}, {t}))) END
    """)


def _uniform_sql(hash_sql: str, first_bit: int, n_bits: int) -> str:
    return f"(((shiftrightunsigned({hash_sql}, {first_bit}) & {(1 << n_bits) - 1}) + 0.5D) * {sql_number(2.0**-n_bits)})"
