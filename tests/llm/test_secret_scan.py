"""Tests for secret scanning. All keys and passwords used here are fake."""

import hashlib
import random
import re

import pytest

from strainline.llm import queries
from strainline.llm.corpus import load
from strainline.llm.secret_scan import DEFAULT_RULES, SecretRule, scan_secrets
from strainline.llm.trigram_index import (
    MATCH_ALL,
    TrigramIndex,
    extract_required_trigrams,
)
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "AKIA",
        "toKen",
        "ſecret",
    ),
    *(
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "😀",
        "abcde",
        "0123456789abcdef",
        "Q7" * 8,
        "ab1",
    ),
]
SECRET_FORMAT_SAMPLES = [
    "-----BEGIN RSA PRIVATE KEY-----",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} sk_live_{'z' * 20} AIza{'y' * 35}",
    "eyJxxxxxxxxxx.eyJyyyyyyyyyy.zzzzzzzzzz and db://user:made-up@host/path",
]


def scan_full_text(text: str | None, rules=DEFAULT_RULES) -> tuple:
    spans = sorted(
        (match.start(rule.group), rule_index, rule.kind, match.end(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.measured_group or rule.group]) >= rule.min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in spans)


def collect_secrets(scan_df):
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.secrets))) for row in scan_df.collect()
    )


def matches_query(query, text: str) -> bool:
    term_matches = (
        t in text.lower() if isinstance(t, str) else matches_query(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


@pytest.mark.parametrize(
    "pattern",
    [
        "abc|cab",
        "a(bc)?cab",
        "(ab|c)+cba",
        "[ab]c[a-c]a",
        "ab*cab",
        "(?i)ABC(?=a)",
        "(abc){0,2}bb",
    ],
)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(pattern)
    query = extract_required_trigrams(pattern)
    texts = ["".join(rng.choices("abc", k=7)) for _ in range(2000)]
    assert all(matches_query(query, text) for text in texts if re.search(pattern, text))


def test_query_is_selective_when_pattern_has_required_trigrams():
    query = extract_required_trigrams("(token|api_?key)=[0-9]+")
    assert [
        matches_query(query, t) for t in ("APIKEY=", "token=", "toke ken", "api")
    ] == [1, 1, 0, 0]
    assert [
        r.kind
        for r in DEFAULT_RULES
        if extract_required_trigrams(r.pattern) == MATCH_ALL
    ] == ["hex"]
    assert (
        extract_required_trigrams(r"\p{L}abc")
        == extract_required_trigrams("[a[b]]cde")
        == MATCH_ALL
    )


def test_scan_matches_full_scan_and_uses_no_python_udfs(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(300)]
    texts += [
        *SECRET_FORMAT_SAMPLES,
        "é " + f"{'a' * 24} " * 700,
        "token=token: abcdefg",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        *[(7, "😀 secret='abcdef'")] * 20,
    ]
    scan_df = scan_secrets(make_documents_df(spark, rows))
    actual = collect_secrets(scan_df)
    assert actual == to_multiset((row[0], scan_full_text(row[1])) for row in rows)
    assert actual[7, (("assign", 2, 16),)] == 20
    assert {span[0] for _, spans in actual for span in spans} == {
        r.kind for r in DEFAULT_RULES
    }
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(scan_df))


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    nested_secrets = f"token={'a' * 24} api_key: AKIA{'B' * 16}"
    cases = [
        ("😀 Password = 'abcdef'", (1, 0, 0), "assign:2:20"),
        ("password = abcde", (0, 0, 0), ""),
        (nested_secrets, (2, 1, 1), "assign:0:30,hex:6:30,assign:31:60,access:40:60"),
    ]
    docs = make_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.secret_spans(spark, str(tmp_path))) == to_multiset(
        (n, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, (_, counts, spans) in enumerate(cases)
    )


def test_full_index_supports_ad_hoc_rules(spark):
    rules = [SecretRule("pin", r"PIN ([0-9]+)", group=1, min_length=4)]
    docs = make_documents_df(
        spark, [(1, "my PIN 1234"), (2, "pin 1234"), (3, "PIN 12"), (4, "nothing")]
    )
    index = TrigramIndex.of(docs)
    assert index.candidates({"pin": index.query_for(rules[0].pattern)}).count() == 3
    expected = [(1, (("pin", 7, 11),)), (2, ()), (3, ()), (4, ())]
    assert collect_secrets(scan_secrets(docs, rules, index)) == to_multiset(expected)


def test_empty_input_and_rules_without_trigrams(spark):
    assert (
        scan_secrets(
            make_documents_df(spark, []), [SecretRule("digits", "[0-9]+")]
        ).collect()
        == []
    )


def test_base_rule_spans_match_full_scan_on_sample(spark, sample):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = scan_full_text(text, DEFAULT_RULES[:3])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    docs = load(spark, sample, "documents").select("doc_id", "text").collect()
    assert to_multiset(
        queries.secret_spans(spark, sample).drop("spans")
    ) == to_multiset(build_expected_row(*d) for d in docs)
