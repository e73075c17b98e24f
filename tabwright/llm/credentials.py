"""Secret detection and redaction, including secrets identifiable only by proximity to other credential parts.

A credential has up to three parts: an access identifier, a secret and an endpoint. Strong patterns are reported
wherever they match. A weak match, such as a user name, a short password or an address, is reported only if a
complementary part occurs nearby in the same scope. All logic runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tabwright.llm.frames import (
    DOC_KEY_COLUMNS,
    attach,
    doc_key_columns,
    stage,
    text_or_empty,
    unused_column_name,
)
from tabwright.operators.joins import align_join

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, weak: boolean>>"
BLANK_LINE = r"\n[ \t\r]*\n"
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"
_SCOPE_BREAK = -1
_CHUNK_CHARS = 512


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost non-overlapping matches of a Java regex.

    The span is capture group ``group``, which must end where the match ends. A match is dropped if its span is
    shorter than ``min_length`` or fails any ``required`` pattern. If every match contains one of a few lower-case
    ``keywords``, listing them enables a prefilter that skips the regex for most texts. With ``whole``, the group
    is still used for validation, but the full match is reported.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    required: Sequence[str] = ()
    keywords: Sequence[str] = ()
    whole: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_PASSPHRASE = rf"""(?i)(?:pass(?:word|wd)?|pwd|secret|token|_key){_ASSIGNMENT_OPERATOR}([^\s"',;]+)"""
_SECRET_KEYWORDS = ("pass", "pwd", "secret", "token", "key")
STRONG_RULES = (
    Rule("assign", SECRET, _ASSIGNMENT, 2, 12, keywords=_SECRET_KEYWORDS),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    Rule("hex", SECRET, "[0-9a-f]{16,}"),
)
WEAK_RULES = (
    Rule(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|key)_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
        1,
        3,
        True,
    ),
    Rule("passphrase", SECRET, _PASSPHRASE, 1, 4, True, keywords=_SECRET_KEYWORDS),
    Rule(
        "key",
        SECRET,
        f"{_BASE64}{{32,}}={{0,2}}",
        weak=True,
        required=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?:://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR})([^\s"'<>,;]+)""",
        1,
        3,
        True,
    ),
)
RULES = (*STRONG_RULES, *WEAK_RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    reach: int = MAX_LINK_DISTANCE,
    scope_break: str = BLANK_LINE,
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end, weak)`` spans in code points, sorted by start and then rule.

    Matches of ``scope_break`` split a text into scopes. A weak secret requires an identifier or endpoint, and vice
    versa. The two must be in the same scope, must not overlap, and must be at most ``reach`` code points apart.
    A weak span with the same offsets as a strong one is omitted.

    All rows are kept and results depend only on the text, so null or duplicate ids have no effect. Null and empty
    texts have no spans, long texts are never truncated, and empty input yields empty output. Texts with neither a
    strong match nor a candidate secret are not shuffled.
    """
    sorted_spans = array_sort(collect_set(struct("start", "rule", "end", "weak")))
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sorted_spans,
        lambda span: struct(kinds[span.rule], span.start, span.end, span.weak),
    )

    only_weak = F.min("weak").over(Window.partitionBy(*DOC_KEY_COLUMNS, "start", "end"))
    candidate_docs, clean_docs = _split_candidate_docs(docs, rules)
    findings = _find_reportable_spans(
        candidate_docs, rules, reach, scope_break
    ).withColumn("only_weak", only_weak)
    secrets_by_doc = (
        findings.where("weak = only_weak")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(spans.cast(SPANS_TYPE).alias("secrets"))
    )
    annotated = attach(candidate_docs, secrets_by_doc).unionByName(
        clean_docs.withColumn("secrets", lit(None).cast(SPANS_TYPE))
    )
    return annotated.withColumn(
        "secrets", coalesce("secrets", array().cast(SPANS_TYPE))
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    reach: int = MAX_LINK_DISTANCE,
    scope_break: str = BLANK_LINE,
    mask: str = MASK,
) -> DataFrame:
    """Replace each contiguous region reported by :func:`find_secrets` with one ``mask``, leaving the rest unchanged."""
    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_docs, clean_docs = _split_candidate_docs(docs, rules)
    spans = _find_reportable_spans(
        candidate_docs, rules, reach, scope_break
    ).withColumn("covered", F.max("end").over(preceding_window))
    gap = expr(
        "IF(start <= covered, NULL, struct(coalesce(covered, 0) AS start, start AS end))"
    )
    trailing_gap = struct(
        F.max("end").alias("start"), lit(None).cast("long").alias("end")
    )
    gaps_column = unused_column_name(docs, "clear")
    gaps = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        array_append(array_sort(collect_list(gap)), trailing_gap).alias(gaps_column)
    )
    redacted = attach(candidate_docs, gaps).withColumn(
        "text", _build_redacted_text(col("text"), col(gaps_column), mask)
    )
    return redacted.drop(gaps_column).union(clean_docs)


def _split_candidate_docs(
    docs: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidates matching a strong or secret rule, and the rest, which cannot have findings."""
    text = text_or_empty()
    prefilter_rules = [rule for rule in rules if not rule.weak or rule.role == SECRET]

    def matches_rule(rule: Rule, lower_text: Column) -> Column:
        return reduce(
            or_, map(lower_text.contains, rule.keywords), lit(not rule.keywords)
        ) & text.rlike(rule.pattern)

    def matches_any_rule(lower_text: Column) -> Column:
        return reduce(
            or_,
            (matches_rule(rule, lower_text) for rule in prefilter_rules),
            lit(False),
        )

    is_candidate = exists(array(lower(text)), matches_any_rule)
    return docs.where(is_candidate), docs.where(~is_candidate)


def _find_reportable_spans(
    docs: DataFrame, rules: Sequence[Rule], reach: int, scope_break: str
) -> DataFrame:
    """Return all strong spans, plus weak spans linked to a complementary part. The result may contain duplicates."""
    if reach < 1:
        raise ValueError("The reach must be at least one code point.")
    spans = stage(
        _extract_candidate_spans(docs, rules, scope_break), "credential-parts"
    )
    return spans.where(~col("weak")).unionByName(
        _linked(spans.where("weak"), spans, reach)
    )


def _build_redacted_text(text: Column, gaps: Column, mask: str) -> Column:
    """Join the unredacted segments in ``gaps`` with ``mask`` as the separator.

    Spark locates a code point by scanning from the start of the string. To keep the cost linear in the text length,
    the text is chunked once and each segment is extracted from only the chunks it overlaps.
    """

    def join_segments(chunks: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            start = gap.start.cast("int")
            end = coalesce(gap.end, size(chunks) * _CHUNK_CHARS).cast("int")
            first_chunk, last_chunk = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            chunk_text = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return substring(chunk_text, start % _CHUNK_CHARS + 1, end - start)

        return array_join(transform(gaps, extract_segment), mask)

    chunked = array(regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0))
    return when(gaps.isNotNull(), transform(chunked, join_segments)[0]).otherwise(text)


def _extract_candidate_spans(
    docs: DataFrame, rules: Sequence[Rule], scope_break: str
) -> DataFrame:
    """Return one row per candidate span. Only match and gap lengths are shuffled; running sums recover the offsets."""
    rules_by_id = {
        _SCOPE_BREAK: Rule("scope", "", scope_break),
        **dict(enumerate(rules)),
    }
    texts = docs.select(*doc_key_columns(), text_or_empty().alias("text"))
    rule_matches = array(
        *(_rule_matches(rule_id, rule) for rule_id, rule in rules_by_id.items())
    )
    by_rule = texts.select(*DOC_KEY_COLUMNS, "text", inline(rule_matches)).where(
        size("matches") > 0
    )

    patterns = lit([rule.pattern for rule in rules_by_id.values()])
    gaps = split("text", patterns[col("rule") - _SCOPE_BREAK], -1)
    match_gap_pairs = arrays_zip(
        col("matches").alias("match"),
        transform(gaps, lambda gap: length(gap)).alias("gap"),
    )
    by_rule = by_rule.select(
        *DOC_KEY_COLUMNS, "rule", match_gap_pairs.alias("steps")
    ).dropDuplicates([*DOC_KEY_COLUMNS, "rule"])
    matches = by_rule.repartition(*DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, "rule", posexplode("steps").alias("serial", "step")
    )

    cumulative_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS, "rule")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(col("step.gap") + col("step.match.length")).over(cumulative_window)
    spans = matches.select(
        *DOC_KEY_COLUMNS, "rule", "step.match.*", end.alias("end")
    ).where("passes")
    spans = spans.withColumn("start", col("end") - col("span_length"))
    scope = count_if(col("rule") == _SCOPE_BREAK).over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    )
    return (
        spans.withColumn("scope", scope)
        .where(col("rule") != _SCOPE_BREAK)
        .select(
            *DOC_KEY_COLUMNS,
            "scope",
            "rule",
            "start",
            "end",
            get(lit([rule.weak for rule in rules]), "rule").alias("weak"),
            get(lit([rule.role == SECRET for rule in rules]), "rule").alias(
                "is_secret"
            ),
        )
    )


def _rule_matches(rule_id: int, rule: Rule) -> Column:
    def evaluate_match(match: Column, span: Column) -> Column:
        is_valid = length(span) >= rule.min_length
        for pattern in rule.required:
            is_valid &= span.rlike(pattern)
        span_length = length(match if rule.whole else span)
        return struct(
            length(match).alias("length"),
            span_length.alias("span_length"),
            is_valid.alias("passes"),
        )

    def evaluate_matches(full_matches: Column) -> Column:
        spans = (
            regexp_extract_all("text", lit(rule.pattern), rule.group)
            if rule.group
            else full_matches
        )
        return when(
            size(full_matches) > 0, zip_with(full_matches, spans, evaluate_match)
        )

    # Bind the matches to a lambda variable so that all references share one regex scan of the text.
    matches = transform(
        array(regexp_extract_all("text", lit(rule.pattern), 0)), evaluate_matches
    )[0]
    return struct(lit(rule_id).alias("rule"), matches.alias("matches"))


def _linked(candidates: DataFrame, spans: DataFrame, reach: int) -> DataFrame:
    """Return candidates with a complementary span at most ``reach`` before or after them, using a range semi-join.

    Offsets are grouped into bins of width ``reach``, so each search interval covers the end of one bin and the start
    of the next. The join therefore needs only each bin's minimum and maximum offset, however many spans it contains.
    """
    join_keys = [*DOC_KEY_COLUMNS, "scope", "is_secret", "side", "bin"]
    boundaries = spans.select(
        *DOC_KEY_COLUMNS,
        "scope",
        "is_secret",
        posexplode(array("end", "start")).alias("side", "edge"),
    )
    bins = boundaries.withColumns(
        {"bin": floor(col("edge") / reach), "is_secret": ~col("is_secret")}
    )
    bins = bins.groupBy(*join_keys).agg(
        F.min("edge").alias("first_edge"), F.max("edge").alias("last_edge")
    )

    search_ranges = candidates.select(
        "*", posexplode(array(col("start") - reach, "end")).alias("side", "low")
    )
    first_bin = floor(col("low") / reach)
    search_ranges = search_ranges.withColumn(
        "bin", explode(array(first_bin, first_bin + 1))
    )
    low, high = col("low"), col("low") + reach
    in_range = col("first_edge").between(low, high) | col("last_edge").between(
        low, high
    )
    return (
        align_join(search_ranges, bins, join_keys, "inner")
        .where(in_range)
        .select(candidates.columns)
    )
