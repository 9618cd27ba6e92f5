"""Test the filtered containment join against a brute-force comparison of text blocks and license templates."""

import random
import re

import pytest

from gridheat.llm.licenses import scan_licenses
from gridheat.llm.queries import license_report
from tests.llm.corpora import (
    make_edge_case_df,
    make_docs_df,
    apply_random_edits,
    fold_case,
    make_corpus,
    random_text,
    collect_sorted_rows,
    with_first_row_duplicated,
)

WRAPPED_HEADER = """int x;
/* This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation. */
All rights reserved.
"""


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text))


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, both_sizes, percent):
    rng = random.Random(percent)
    templates = [(f"t{size}", random_text(rng, size, 60)) for size in range(25)]
    blocks = [
        apply_random_edits(rng, rng.choice(templates)[1], rng.randrange(12), 70)
        for _ in range(400)
    ]
    texts = make_corpus(
        [".\n".join(blocks[i : i + 4]) for i in range(0, 400, 4)]
        + [random_text(rng, 100_000)]
    )
    expected = {}
    for doc_id, text in texts.items():
        start, notices = 0, []
        for block in map(words_of, (text or "").split(".\n")):
            for label, template in templates[1:]:
                template_words = set(words_of(template))
                if 100 * len(template_words & set(block)) >= percent * len(
                    template_words
                ):
                    notices.append(
                        (
                            start,
                            start + len(block),
                            label,
                            len(template_words & set(block)) / len(template_words),
                        )
                    )
            start += len(block)
        expected[doc_id] = (start, sorted(notices))
    rows = scan_licenses(
        make_edge_case_df(spark, texts), templates, threshold=percent / 100
    ).collect()
    actual = [
        (row.doc_id, row.n_words, [notice[:4] for notice in row.notices])
        for row in rows
    ]
    assert sorted(actual) == with_first_row_duplicated(expected)


def test_most_specific_notice_is_best_match_and_phrases_can_span_blocks(spark):
    texts = {
        1: WRAPPED_HEADER,
        2: "Licensed under CC BY-NC 4.0.",
        3: "I left MIT.\nLicense plates. mit",
        4: "license",
    }
    rows = sorted(scan_licenses(make_docs_df(spark, texts).coalesce(1)).collect())
    best_labels = [
        [notice.label for notice in row.notices if notice.best] for row in rows
    ]
    assert best_labels == [["lgpl", "reserved"], ["cc-by-nc"], [], []]
    assert [list(map(tuple, row.mentions)) for row in rows] == [
        [(22, "gpl")],
        [],
        [(2, "mit")],
        [],
    ]


def test_license_report_on_sample_data(spark, sample_dir, sample_texts):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    notices = {"reserved": "all rights reserved", "cc-by-nc": "licensed under cc by nc"}
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        words = words_of(text)
        mentions = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        }
        mention_labels = set(mentions.values())
        notice_labels = {
            label
            for label, notice_text in notices.items()
            if notice_text in " ".join(words)
        }
        mention_bounds = min(mentions, default=None), max(mentions, default=None)
        label_strings = ",".join(sorted(mention_labels)), ",".join(
            sorted(mention_labels | notice_labels)
        )
        expected.append(
            (doc_id, len(words), len(mentions), *mention_bounds, *label_strings)
        )
    assert (
        collect_sorted_rows(license_report(spark, sample_dir).drop("score")) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_docs_df(spark, {})).collect() == []
