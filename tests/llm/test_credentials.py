"""The secret scan against Python's regular expressions. Every credential here is made up for the test."""

import random
import re

from tabwright.llm import credentials
from tabwright.llm.credentials import (
    BLANK_LINE,
    MAX_LINK_DISTANCE,
    RULES,
    SECRET,
    find_secrets,
    redact_secrets,
)
from tabwright.llm.frames import attach
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef"
KEY = "MadeUp0Key" * 4
FRAGMENTS = [
    ACCESS,
    HEX,
    KEY,
    "AKIASHORT",
    "token=",
    "API_KEY': '",
    "password = short1",
    "user: alice",
    "https://db.example.test",
    "\n\n",
    " ",
    " ",
    "🙂 é ",
    "some filler words, " * 2,
    "x",
]


def brute_force(text, max_distance):
    paragraph_breaks = [match.start() for match in re.finditer(BLANK_LINE, text)]
    candidates = [
        (*match.span(rule.group), rule_index, rule)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
        and all(re.search(x, match[rule.group]) for x in rule.required)
    ]

    def is_linked(start, end, rule):
        return any(
            (other_rule.role == SECRET) != (rule.role == SECRET)
            and (
                0 <= start - other_end <= max_distance
                or 0 <= other_start - end <= max_distance
            )
            and not any(
                min(start, other_start) < offset < max(start, other_start)
                for offset in paragraph_breaks
            )
            for other_start, other_end, _, other_rule in candidates
        )

    strong_spans = {(start, end) for start, end, _, rule in candidates if not rule.weak}
    return [
        (rule.kind, start, end, rule.weak)
        for start, end, _, rule in sorted(
            candidates, key=lambda candidate: (candidate[0], candidate[2])
        )
        if not rule.weak
        or ((start, end) not in strong_spans and is_linked(start, end, rule))
    ]


def test_spans_match_brute_force_without_python_udfs(documents):
    rng = random.Random(6)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(14)))) for i in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (None, HEX),
        (None, HEX),
        (1, f"{ACCESS} {KEY}"),
        (2, "long text " * 30_000 + f"{HEX} " * 3000),
    ]
    result_df = find_secrets(documents(rows), reach=30).select(
        "doc_id", "text", "secrets", "start"
    )
    expected = [
        (doc_id, text, brute_force(text or "", 30), "mine") for doc_id, text in rows
    ]
    actual = [
        (*row[:2], list(map(tuple, row.secrets)), row.start)
        for row in result_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redacts_weak_matches_only_when_linked(documents):
    cases = {
        f"{KEY} alone": f"{KEY} alone",
        f"{ACCESS} with {KEY}.": "# with #.",
        f"{ACCESS}\n\n{KEY}": f"#\n\n{KEY}",
        f"🙂 token={HEX}zz é": "🙂 token=# é",
        "user=alice pwd=short1": "user=# pwd=#",
        None: None,
        "": "",
    }
    docs = documents(list(enumerate(cases)))
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_keyword_prefilter_keeps_matches_for_all_spellings(documents):
    names = [
        "password",
        "PassWd",
        "SECRET",
        "Token",
        "apiKey",
        "API_KEY",
        "pass",
        "PWD",
        "my_KEY",
        "nothing",
    ]
    texts = [
        f"İ user=alice {name} = {value}"
        for name in names
        for value in ("short1", "Made.Up.For.The.Test")
    ]
    actual = find_secrets(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [list(map(tuple, row.secrets)) for row in actual] == [
        brute_force(text, MAX_LINK_DISTANCE) for text in texts
    ]
    assert [row.text.split()[2] for row in actual if not row.secrets] == [
        "apiKey",
        "nothing",
        "nothing",
    ]


def test_only_candidate_documents_are_joined(documents, monkeypatch):
    def attach_spy(docs, annotations):
        joined_ids.extend(row.doc_id for row in docs.collect())
        return attach(docs, annotations)

    joined_ids = []
    monkeypatch.setattr(credentials, "attach", attach_spy)
    texts = ["plain words", "user=alice at https://db.example.test", f"see {HEX}", None]
    redacted_rows = (
        redact_secrets(documents(list(enumerate(texts))), mask="#")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted_rows] == [
        *texts[:2],
        "see #",
        None,
    ] and joined_ids == [2]


def test_empty_input_returns_no_rows(documents):
    assert find_secrets(documents([])).collect() == []


def test_redacts_twenty_thousand_spans_in_one_document(documents):
    # The commit hashes are fake. Multi-byte characters shift every span relative to the chunk boundaries.
    lines = [
        (f"{n:040x}", " 🙂é" * (n % 3) + "\r\n" + "z" * 1500 * (n == 7))
        for n in range(20_000)
    ]
    log = "".join(digest + suffix for digest, suffix in lines) + "f" * 16
    (row,) = redact_secrets(documents([(1, log)]), mask="#").collect()
    assert row.text.split("#") == ["", *(suffix for _, suffix in lines), ""]
