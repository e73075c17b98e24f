"""Test each pipeline stage's output and edge-case handling. All texts and credentials are synthetic."""

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tabwright.llm.frames import Corpus, stage
from tabwright.llm.queries import TOKENIZER
from tabwright.runtime import map_concurrently, shared_folder
from tests.llm.corpus import to_sorted_tuples
from tests.llm.test_models import make_synthetic_text
from tests.llm.test_tokens import decode_token_ids, reference_token_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSWORD = "MadeUpForTheTest42"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    texts = {
        i: make_synthetic_text(rng, "aeiklmn", rng.randrange(80, 160))
        for i in range(40)
    }
    benchmark_item = make_synthetic_text(rng, "aeiklmn", 30)
    texts |= {
        40: make_synthetic_text(rng, "aeiklmn", 20_000),
        41: f"{make_synthetic_text(rng, 'aeiklmn', 100)} password = {PASSWORD}",
        50: None,
        51: "",
        52: make_synthetic_text(rng, "αβγδεζη", 100),
        60: texts[0],
        61: f"{texts[1].upper()} lime",
        70: f"{make_synthetic_text(rng, 'aeiklmn', 60)} {benchmark_item.replace(' ', ' mile ', 1)}",
    }
    rows = [
        (i, text, None if i in (2, 52) else "one", None, text and len(text) or None)
        for i, text in texts.items()
    ]
    return [*rows, rows[3], (None, texts[4], "one", "web", None)], benchmark_item


@pytest.fixture(scope="module")
def source(table, corpus, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("pipeline")
    table([(1, corpus[1]), (2, None)], "item_id long, text string").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    table([], SCHEMA).write.parquet(str(input_dir / "documents.parquet"))
    return str(input_dir)


def test_each_stage_transforms_previous_stage_output(spark, documents, corpus, source):
    docs, dropped_ids = documents(corpus[0], SCHEMA), []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        prev_docs, docs = docs, stage(transform(spark, docs, source), name)
        assert docs.dtypes == prev_docs.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in prev_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            }
        )
    assert dropped_ids == [{50, 51, 52}, {3, 60, 61, None}, {70}, set()]

    cleaned_rows = docs.orderBy("doc_id").collect()
    texts = [text.replace(PASSWORD, "[REDACTED]") for _, text, *_ in corpus[0][:42]]
    assert [(row.text, row.n_chars, row.score) for row in cleaned_rows] == [
        (text, len(text), "mine") for text in texts
    ]
    segments = [
        (doc_id, start, decode_token_ids(row.ids)[offset:next_offset])
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, source).collect()
        for doc_id, start, (offset, next_offset) in zip(
            row.doc_ids, row.starts, pairwise([*row.offsets, row.n_tokens])
        )
    ]
    packed_tokens = [token for *_, ids in sorted(segments) for token in ids]
    assert packed_tokens == [
        token for ids in reference_token_ids(TOKENIZER, texts, 2) for token in ids
    ]


def test_empty_corpus_returns_no_sequences_and_cleans_up_intermediate_tables(
    spark, source
):
    def list_stage_tables() -> set:
        shared_dir = Path(urlparse(shared_folder(spark)).path)
        return {
            path
            for name, _ in corpus_pipeline.STAGES
            for path in shared_dir.glob(f"{name}-*")
        }

    existing_paths = list_stage_tables()
    assert corpus_pipeline.run(spark, source).collect() == []
    assert [
        path.name.split("-")[0] for path in list_stage_tables() - existing_paths
    ] == ["packing"]


def test_unlabelled_corpus_keeps_documents_containing_words(spark, table, source):
    docs = table(
        [
            (i, text, None, None, None)
            for i, text in enumerate(["some words", "12", None])
        ],
        SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, source).collect()
    ] == [0]


def test_concurrent_writes_preserve_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert map_concurrently(
        spark, lambda n: stage(spark.range(n), "numbers").count(), range(6)
    ) == list(range(6))
    assert spark.conf.get(config_key) == original_value


def test_duplicate_rows_collapse_to_one_text_and_expand_to_numbered_copies(documents):
    corpus = Corpus.of(documents([(None, "again")] * 300 + [(1, None)]))
    assert to_sorted_tuples(corpus.texts.select("text", "n_rows").collect()) == [
        ("again", 300),
        (None, 1),
    ]
    assert corpus.all_rows().count() == corpus.all_rows().distinct().count() == 301
