"""Test repeated-passage removal against a reference scan that tracks every window seen."""

import hashlib
import random

import pytest

from gridheat.llm.queries import repeat_report
from gridheat.llm.repeats import remove_repeats
from tests.llm.corpora import (
    make_edge_case_df,
    make_docs_df,
    apply_random_edits,
    make_corpus,
    random_text,
    collect_sorted_rows,
    split_on_whitespace,
    with_first_row_duplicated,
)


def reference_remove_repeats(texts, window=20):
    seen_windows, report = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = tuple(split_on_whitespace(texts[doc_id])), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen_windows:
                removed_positions.update(range(start, start + window))
            seen_windows.add(words[start : start + window])
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        report[doc_id] = (len(words), len(removed_positions), " ".join(remaining_words))
    return {doc_id: report[doc_id] for doc_id in texts}


def assert_matches_reference(spark, texts, window, **options):
    result_df = remove_repeats(make_edge_case_df(spark, texts), window, **options)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == with_first_row_duplicated(reference_remove_repeats(texts, window))


@pytest.mark.parametrize("window", [1, 4, 20])
def test_duplicates_quotes_and_periodic_texts_match_reference_across_shards(
    spark, window
):
    rng = random.Random(window)
    original = random_text(rng, 120)
    passage = random_text(rng, 30)
    texts = [
        random_text(rng, 50),
        *[original] * 30,
        original.upper(),
        original.replace(" ", "\n\t"),
    ]
    texts += ["é😀 " * 90, "a b c " * 40]
    texts += [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(60)]
    texts += [
        f"{random_text(rng, rng.randrange(5))} {passage} {random_text(rng, rng.randrange(40), 2)}"
        for _ in range(60)
    ]
    texts += [
        f"x{passage}",
        f"{passage}x",
        *(" ".join(passage.split()[:n]) for n in (19, 20, 21)),
    ]
    assert_matches_reference(spark, make_corpus(texts), window, automaton_words=300)


def test_very_long_texts_and_words(spark, both_sizes):
    rng = random.Random(0)
    long_text = random_text(rng, 60_000)
    prefix = random_text(rng, 19)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 40),
        *(f"{prefix} {'z' * 300_000}{suffix}" for suffix in "aab"),
    ]
    assert_matches_reference(spark, make_corpus(texts), 20)


def test_repeat_report_on_sample_data(spark, sample_dir, sample_texts):
    reference_results = reference_remove_repeats(sample_texts).items()
    expected = [
        (doc_id, *counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for doc_id, (*counts, deduplicated_text) in reference_results
    ]
    assert collect_sorted_rows(repeat_report(spark, sample_dir)) == sorted(expected)


def test_empty_input_and_input_without_repeats(spark):
    assert remove_repeats(make_docs_df(spark, {})).collect() == []
    assert collect_sorted_rows(remove_repeats(make_docs_df(spark, {1: "a  b"}))) == [
        (1, 2, 0, [], "a b")
    ]
