"""Test source divergence against dense term distributions computed in pure Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tabwright.llm.divergence import SCALE, SourceTermDistributions, smoothed_rate
from tabwright.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples

SCHEMA = "lang string, source string, text string"


def brute_force(rows, min_docs, top):
    by_language = defaultdict(lambda: defaultdict(list))
    for lang, source, text in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        by_language[lang or ""][source or ""].append(terms)

    def compute_rates(texts, vocab):
        counts = Counter(term for text in texts for term in text if term in vocab)
        return counts, {
            term: 1 + SCALE * (counts[term] + 5) // (counts.total() + 5 * len(vocab))
            for term in vocab
        }

    def rank_items(lang, source, values):
        sorted_items = sorted(values, key=lambda item: (-values[item], item))
        return [
            (lang, source, item.decode(), values[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    pairs, terms = [], []
    for lang, sources in by_language.items():
        texts = [text for docs in sources.values() for text in docs]
        vocab = {
            term
            for term, n in Counter(term for text in texts for term in set(text)).items()
            if n >= min_docs
        }
        lang_rates, source_stats = compute_rates(texts, vocab)[1], {
            source: compute_rates(docs, vocab) for source, docs in sources.items()
        }
        for source, (counts, rates) in source_stats.items():
            peers = {
                peer.encode(): peer_rates
                for peer, (_, peer_rates) in source_stats.items()
                if peer != source
            }
            pairs += rank_items(
                lang,
                source,
                {
                    peer: sum(abs(rates[t] - peers[peer][t]) for t in vocab)
                    for peer in peers
                },
            )
            terms += rank_items(
                lang,
                source,
                {
                    t: rates[t] - lang_rates[t]
                    for t in counts
                    if rates[t] > lang_rates[t]
                },
            )[:top]
    return to_sorted_tuples(pairs), to_sorted_tuples(terms)


@pytest.fixture(scope="module")
def rows():
    """Build skewed synthetic rows: one source has over a third of them, and tiny sources have a high baseline rate."""
    rng = random.Random(12)
    words = [
        "".join(rng.choices("abCDé文🙂ｚ", k=rng.randrange(1, 4))) for _ in range(150)
    ]
    sources = ["hot"] * 8 + [None, "", "é", "Z", "a", "b", "c", "d"]

    def make_text(source, n_words):
        weights = [
            1 / (1 + (i + 9 * sources.index(source)) % len(words))
            for i in range(len(words))
        ]
        return rng.choice([" ", "7", "_\n"]).join(
            rng.choices(words, weights, k=n_words)
        )

    data = [
        (rng.choice(["x", "y", None]), source, make_text(source, rng.randrange(60)))
        for source in rng.choices(sources, k=300)
    ]
    data += [
        ("x", "hot", make_text("hot", 200_000)),
        *[data[0]] * 5,
        *(("x", "odd", text) for _, text in EDGE_CASE_ROWS),
    ]
    data += [
        ("x", "tiny", words[0]),
        ("x", "twin", words[0]),
        ("x", "mute", "123"),
        ("alone", "a", "word"),
    ]
    return [
        *data,
        ("wordless", "a", None),
        ("wordless", "b", "rare"),
        ("wordless", "c", ""),
    ]


@pytest.mark.parametrize(
    ("counting", "tiling"),
    [({}, {}), ({"load_bytes": 4_000}, {"slab_postings": 150, "lane_cells": 40})],
    ids=["one tile", "many loads, slabs and lanes"],
)
def test_distances_and_distinctive_terms_match_brute_force(
    documents, rows, counting, tiling
):
    distributions = SourceTermDistributions.of(
        documents(rows, SCHEMA), min_docs=4, **counting
    )
    expected_pairs, expected_terms = brute_force(rows, min_docs=4, top=7)
    assert (
        to_sorted_tuples(distributions.distances(**tiling).collect()) == expected_pairs
    )
    assert (
        to_sorted_tuples(distributions.distinctive_terms(7).collect()) == expected_terms
    )
    assert ("wordless", "c", "b", 0, 2) in expected_pairs and len(expected_terms) > 100


def test_smoothed_rate_is_exact_beyond_64_bits(table):
    count = 3 * 10**13 + 1
    total = 9 * 10**14 + 7
    n_terms = 10**9
    counts_df = table([(count, total, n_terms)], "count long, total long, n_terms long")
    (rate,) = counts_df.select(smoothed_rate("count", "total", 5)).first()
    assert rate == 1 + SCALE * (count + 5) // (total + 5 * n_terms)


def test_empty_input_returns_no_rows(documents):
    distributions = SourceTermDistributions.of(documents([], SCHEMA))
    assert (
        distributions.distances().collect()
        == distributions.distinctive_terms().collect()
        == []
    )


def test_job_matches_reference_sql(spark, folders):
    actual = source_divergence(spark, folders["small"]).toArrow()
    assert_same_table(actual, run_sql(SOURCE_DIVERGENCE_SQL, folders["small"]))
    assert set(actual["part"].to_pylist()) == {"pair", "term"}
