"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridheat.llm.decontamination import drop_contaminated, find_contamination
from gridheat.llm.queries import contamination_report
from gridheat.sources.tables import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_df,
    make_docs_df,
    apply_random_edits,
    fold_case,
    make_corpus,
    random_text,
    collect_sorted_rows,
    with_first_row_duplicated,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(texts, items, window=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window, 0) + 1):
                item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    report = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        report[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return report


@pytest.mark.parametrize(("window", "k"), [(10, 6), (7, 2)])
def test_finds_all_shared_windows(spark, both_sizes, window, k):
    rng = random.Random(k)
    items = [
        (item_id, random_text(rng, item_id + 1, rng.choice([3, 5000])))
        for item_id in range(1, 30)
    ]
    items += [
        (40, "X"),
        (41, None),
        (42, "?"),
        (None, "no id here"),
        items[20],
        (20, "another text"),
        (43, "la " * 12),
    ]
    texts_with_quotes = [
        f"{random_text(rng, rng.randrange(9), 3)} {apply_random_edits(rng, rng.choice(items[:29])[1], rng.randrange(3))}, {random_text(rng, 3)}"
        for _ in range(150)
    ]
    long_text = f"{random_text(rng, 100_000)} {items[28][1]}"
    texts = make_corpus(
        [
            items[25][1].upper(),
            *texts_with_quotes,
            long_text,
            "No id, here! Another text",
            "la " * 500,
            "la " * 6,
        ]
    )
    result_df = find_contamination(
        make_edge_case_df(spark, texts),
        create_local_df(spark, items, ITEM_SCHEMA),
        window,
        k,
    )
    expected = with_first_row_duplicated(
        brute_force_contamination(texts, items, window)
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_windows_do_not_span_documents_and_clean_rows_are_preserved(spark):
    docs = make_edge_case_df(
        spark, {1: "a b c d e", 2: "f g h i j", 3: "a b c d e f g h i j", 4: None}
    )
    benchmark = create_local_df(spark, [(0, "a b c d e f g h i j k")], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs.coalesce(1).orderBy("doc_id"), benchmark)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row.doc_id or 0 for row in clean_df.collect()) == [1, 1, 2, 4]


def test_contamination_report_on_sample_data(spark, sample_dir, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = []
    for doc_id, (n_words, n_hit, item_ids) in brute_force_contamination(
        sample_texts, items
    ).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert collect_sorted_rows(
        contamination_report(spark, sample_dir).drop("spans")
    ) == sorted(expected)


def test_empty_tables(spark):
    empty_items_df = create_local_df(spark, [], ITEM_SCHEMA)
    single_item_df = create_local_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert collect_sorted_rows(
        find_contamination(make_docs_df(spark, {1: "a b"}), empty_items_df)
    ) == [(1, 2, 0, [], [])]
    assert find_contamination(make_docs_df(spark, {}), single_item_df).collect() == []
