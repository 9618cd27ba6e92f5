"""Test indexed secret scanning against a full regex scan. All credentials in the test data are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridheat.llm.queries import secret_report
from gridheat.llm.secret_scan import (
    RULES,
    Rule,
    candidate_bits,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from gridheat.llm.trigram_queries import build_trigram_query
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_df,
    make_docs_df,
    fold_case,
    make_corpus,
    collect_sorted_rows,
)

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "password",
        "secret",
        "toKen",
        "AKIA",
        "=",
        ": ",
        "'",
        '"',
    ),
    *(
        " ",
        "\n",
        "é😀",
        "abc",
        "EXAMPLE00000",
        HEX,
        HEX[1:],
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
    ),
]
PATTERNS = [
    *(rule.pattern for rule in RULES),
    *("ab?cd(ef|g)*hij", "(ab){2,3}c", "a{5}b", "[ab][cd][ef]x+yz", "abc|d"),
    *("ab(?=c)cé.xyz", "(abc)?de{0}f", "a[^b]cd"),
]


def reference_scan(texts, rules=RULES):
    return sorted(
        (doc_id, rule.kind, *match.span())
        for doc_id, text in texts.items()
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def test_indexed_scan_matches_full_scan(spark, both_sizes):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    texts = make_corpus(
        [
            f"é token = '{HEX}'",
            "token=token: abcdefgh",
            f"é secret={HEX} " * 5000,
            *random_texts,
        ]
    )
    assert collect_sorted_rows(
        find_secrets(make_edge_case_df(spark, texts))
    ) == reference_scan(texts)


def test_saved_index_supports_new_rules(spark, tmp_path):
    texts = make_corpus(["pin 1234 and PIN 99", "spin 1234", "nothing"])
    docs = make_docs_df(spark, texts)
    rules = [Rule("pin", r"(?i)\bpin \d+"), Rule("digits", r"\d{4}")]
    build_trigram_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert collect_sorted_rows(find_secrets(docs, rules, index)) == reference_scan(
        texts, rules
    )
    assert collect_sorted_rows(
        find_secrets(docs, rules, index.limit(0))
    ) == reference_scan(texts, rules[1:])
    assert collect_sorted_rows(find_secrets(docs, rules[1:])) == reference_scan(
        texts, rules[1:]
    )


def test_candidates_must_contain_all_trigrams_of_a_clause(spark):
    index = build_trigram_index(
        make_docs_df(
            spark, {0: "ToKen", 1: "toke", 2: "ken oke tok", 3: "abc", 64: "oken"}
        )
    )
    assert collect_sorted_rows(
        candidate_bits(index, [build_trigram_query("token|abc")])
    ) == [(0, {0: 0b1101})]


def test_queries_contain_required_trigrams():
    assert build_trigram_query("(?i)Api_?key") == [
        ["_ke", "api", "i_k", "key", "pi_"],
        ["api", "ike", "key", "pik"],
    ]
    assert build_trigram_query("AKIA[A-Z0-9]{12,}") == [["aki", "kia"]]
    assert build_trigram_query("[0-9a-f]{32,}") == build_trigram_query("abc|d") == []
    with pytest.raises(ValueError, match="empty"):
        build_trigram_query("a*")


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=15)
@given(data=st.data())
def test_regex_matches_satisfy_trigram_query(pattern, data):
    text = fold_case(
        data.draw(
            st.from_regex(
                re.compile(pattern.replace("(?=c)", ""), re.ASCII), fullmatch=True
            )
        )
    )
    query = build_trigram_query(pattern)
    assert not query or any(
        all(trigram in text for trigram in clause) for clause in query
    )


def test_redaction_changes_only_secrets(spark, both_sizes):
    texts = {1: f"😀 token = '{HEX}' and AKIAEXAMPLE00000", 2: "clean", 3: None, 4: HEX}
    redacted_df = redact_secrets(make_edge_case_df(spark, texts))
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    first_row = (1, "😀 [REDACTED]' and [REDACTED]")
    expected = [first_row, first_row, (2, "clean"), (3, None), (4, "[REDACTED]")]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == expected


def test_secret_report_on_sample_data_matches_full_scan_without_python_udfs(
    spark, sample_dir, sample_texts
):
    report_df = secret_report(spark, sample_dir)
    matches = reference_scan(sample_texts)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
    expected = []
    for doc_id in sorted(sample_texts):
        doc_matches = sorted(
            (start, kind, end)
            for match_doc_id, kind, start, end in matches
            if match_doc_id == doc_id
        )
        spans = ",".join(f"{kind}:{start}:{end}" for start, kind, end in doc_matches)
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert matches and collect_sorted_rows(report_df) == expected


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(make_docs_df(spark, {})).collect() == []
