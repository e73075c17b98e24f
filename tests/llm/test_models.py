"""Test the language and quality models for held-out accuracy and edge-case handling."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tabwright.llm.frames import filter_documents
from tabwright.llm.language import LanguageModel
from tabwright.llm.quality import BoostingParams, QualityModel
from tabwright.llm.queries import language_predictions, quality_scores
from tabwright.llm.text_statistics import STATISTICS, compute_statistics
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(rng, alphabet, n_words):
    """A text in a language that is made up for the test."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randrange(2, 8))) for _ in range(n_words)
    )


def test_identifies_language_of_held_out_documents(spark, folders):
    predictions = language_predictions(spark, folders["small"]).toArrow().to_pandas()
    predictions = predictions.merge(
        pd.read_parquet(f"{folders['small']}/documents.parquet")
    ).query("held_out")
    assert (predictions.lang == predictions.lang_pred).mean() > 0.97
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.01


def test_accepts_multi_script_language_and_rejects_unknown_language(documents):
    rng = random.Random(9)
    lang_specs = [("aeiklmn", "one"), ("абвгдеж", "one"), ("oupqrst", "two")]
    rows = [
        (i, make_synthetic_text(rng, alphabet, rng.randrange(20, 90)), lang)
        for i, (alphabet, lang) in enumerate(lang_specs * 40)
    ]
    model = LanguageModel.fit(
        documents(
            rows + [(None, None, "one"), (1, "123", "three"), (2, "xyz", None)],
            LABELLED_SCHEMA,
        )
    )
    assert model.languages == ["one", "two"]
    texts = [
        make_synthetic_text(rng, "абвгдеж", 50),
        make_synthetic_text(rng, "oupqrst", 50_000),
        make_synthetic_text(rng, "αβγδεζη", 50),
        "12 !?",
    ]
    actual = model.identify(documents([*enumerate(texts), *EDGE_CASE_ROWS])).collect()
    predictions = {row.text: (row.lang_pred, row.rejected) for row in actual}
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    assert [predictions[text] for text in texts[:2]] == [
        ("one", False),
        ("two", False),
    ] and predictions[texts[2]][1]
    assert {predictions[text] for text in (texts[3], None, "", " \t\n ")} == {
        ("und", True)
    }


def test_single_pass_filter_matches_fitted_model_filter(documents):
    rng = random.Random(10)
    lang_specs = [("aeiklmn", "one"), ("oupqrst", "two"), ("aeiklmn", None)] * 40 + [
        ("aαβγδεζη", None)
    ] * 3
    rows = [
        (i, make_synthetic_text(rng, alphabet, rng.randrange(20, 90)), lang)
        for i, (alphabet, lang) in enumerate(lang_specs)
    ]
    docs = documents(rows + [(*row, "one") for row in EDGE_CASE_ROWS], LABELLED_SCHEMA)
    filtered_df = LanguageModel.clustered(docs).keep_typical(docs)
    expected_df = filter_documents(
        docs, LanguageModel.fit(docs).identify, ~col("rejected")
    )
    assert filtered_df.dtypes == docs.dtypes and to_sorted_tuples(
        filtered_df.collect()
    ) == to_sorted_tuples(expected_df.collect())
    assert {row.doc_id for row in filtered_df.collect()} & set(range(len(rows))) == set(
        range(120)
    )


def test_language_ties_are_broken_alphabetically(documents):
    docs = documents(
        [(1, "the same words", "zulu"), (2, "the same words", "akan")], LABELLED_SCHEMA
    )
    actual = LanguageModel.fit(docs).identify(docs).collect()
    assert {(row.lang_pred, row.start) for row in actual} == {("akan", "mine")}


def test_models_fitted_on_empty_input_return_default_predictions(table, documents):
    language_model = LanguageModel.fit(documents([], LABELLED_SCHEMA))
    assert {
        (row.lang_pred, row.score)
        for row in language_model.identify(documents(EDGE_CASE_ROWS)).collect()
    } == {("und", 0.0)}
    quality_model = QualityModel.fit(documents([]), table([], LABELS_SCHEMA))
    assert {
        row.score for row in quality_model.score(documents(EDGE_CASE_ROWS)).collect()
    } == {0.5}
    assert (
        language_model.identify(documents([])).collect()
        == quality_model.score(documents([])).collect()
        == []
    )


def test_predicts_quality_of_held_out_documents(spark, folders):
    predictions = quality_scores(spark, folders["small"]).toArrow().to_pandas()
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.3)).all()
    )
    predictions = predictions.merge(
        pd.read_parquet(f"{folders['small']}/labels.parquet")
    ).query("held_out")
    assert (predictions.predicted == predictions.quality).mean() > max(
        0.9, predictions.quality.mean()
    )


def test_quality_model_handles_null_conflicting_and_unmatched_labels(table, documents):
    rows = [
        (i, "FREE!!! " * 30 if i % 2 else f"A calm sentence, number {i}.")
        for i in range(60)
    ]
    rows += [*EDGE_CASE_ROWS, (100, "FREE!!! " * 100_000)]
    labels = [(i, 1 - i % 2) for i in range(60)] + [
        (None, 1),
        (0, None),
        (9007, 0),
        (9007, 1),
        (9001, 0),
        (555, 1),
    ]
    actual = (
        QualityModel.fit(documents(rows), table(labels, LABELS_SCHEMA), max_rows=50)
        .score(documents(rows))
        .collect()
    )
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] > 0.8 and scores[1] < 0.2 and scores[100] < 0.2


def test_boosted_trees_learn_feature_interaction_and_match_manual_traversal():
    values = np.random.default_rng(0).random((2000, 3), np.float32)
    labels = ((values[:, 0] > 0.3) ^ (values[:, 1] > 0.6)).astype(float)
    model = QualityModel.boost(
        values[:1500],
        labels[:1500],
        BoostingParams(n_trees=30, depth=3, learning_rate=0.3),
    )
    assert ((model.predict(values[1500:]) > 0.5) == labels[1500:]).mean() > 0.96
    margin = model.bias
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if values[0, features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    assert model.predict(values[:1])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_hand_computed_values():
    text_stats, empty_stats = (
        dict(zip(STATISTICS, row))
        for row in compute_statistics(pa.array(["Go on!\ngo on!\n\ngo on!", ""]))
    )
    expected = {
        "n_bytes": 21,
        "n_words": 6,
        "n_lines": 3,
        "emphasis_share": 3 / 21,
        "word_length": 2.5,
    }
    expected |= {
        "distinct_word_share": 2 / 6,
        "top_bigram_share": 3 / 5,
        "distinct_line_share": 2 / 3,
    }
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)
    assert not any(empty_stats.values())
