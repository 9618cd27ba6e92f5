"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from gridheat.llm.arrays import mix64
from gridheat.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_groups,
)
from gridheat.llm.queries import duplicate_groups
from gridheat.llm.signatures import prefix_signatures
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_df,
    make_docs_df,
    apply_random_edits,
    fold_case,
    make_corpus,
    random_text,
    collect_sorted_rows,
    split_on_whitespace,
    with_first_row_duplicated,
)


def shingle_sets(texts, n=5):
    words_by_doc = {
        doc_id: tuple(split_on_whitespace(fold_case(text)))
        for doc_id, text in texts.items()
    }
    return {
        doc_id: {words[i : i + n] for i in range(max(len(words) - n, 0) + 1)} - {()}
        for doc_id, words in words_by_doc.items()
    }


def brute_force_similar_pairs(sets, percent=75):
    def is_similar(a, b):
        return a and b and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))

    return [
        (a, b) for a, b in combinations(sorted(sets), 2) if is_similar(sets[a], sets[b])
    ]


def expected_groups(sets, percent=75):
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in brute_force_similar_pairs(sets, percent):
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {doc_id: (len(sets[doc_id]), min(components[doc_id])) for doc_id in sets}


def make_near_duplicate_corpus(seed):
    """Generate borderline near-duplicates (original omitted), exact duplicates, a chain of edits, and short texts."""
    rng = random.Random(seed)
    original, chain_text = random_text(rng, 100), random_text(rng, 80)
    texts = [
        apply_random_edits(rng, original, rng.randrange(2, 7), 20) for _ in range(150)
    ] + [random_text(rng, 40)] * 60
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(40)]
    texts += [random_text(rng, rng.randrange(1, 14), 2) for _ in range(150)]
    return make_corpus(
        [*texts, "A b", "a\tB", "1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "", None], seed
    )


def test_similarity_groups_match_brute_force(spark, both_sizes):
    texts = make_near_duplicate_corpus(0)
    groups_df = similarity_groups(make_edge_case_df(spark, texts), block_tokens=5000)
    assert collect_sorted_rows(groups_df) == with_first_row_duplicated(
        expected_groups(shingle_sets(texts))
    )


@pytest.mark.parametrize(("n", "percent"), [(5, 75), (2, 50)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, n, percent):
    texts = make_near_duplicate_corpus(n)
    sets = shingle_sets(texts, n)
    representatives = {
        doc_id: (
            min(other_id for other_id in sets if sets[other_id] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in sets.items()
    }
    pairs_df, membership_df = find_similar_pairs(
        make_docs_df(spark, texts), n, percent, block_tokens=10_000
    )
    assert collect_sorted_rows(membership_df, "doc_id", "representative") == sorted(
        representatives.items()
    )
    assert collect_sorted_rows(pairs_df) == brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives.values()}, percent
    )


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_similar_sets_share_a_signature_within_size_limits(percent):
    rng = random.Random(percent)
    sets = []
    for size in [1, 2, 5, 9, 10, 12, 17, 19, 24, 33, 36, 45, 70, 140, 300]:
        base = rng.sample(range(rng.choice([0, 500, 750]), 1200), size)
        for _ in range(25):
            subset = rng.sample(base, size - rng.randrange(size // 3 + 1))
            sets.append({*subset, *rng.sample(range(1200), rng.randrange(3))})
    set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    token_ids = np.concatenate([sorted(tokens) for tokens in sets])
    signature_limits = [{} for _ in sets]
    postings = prefix_signatures(
        set_ids, mix64(token_ids), 1 + token_ids // 80, np.bincount(set_ids), percent
    )
    for set_id, signature, size_limit in postings.T:
        signature_limits[set_id][signature] = size_limit
    similar_pairs = brute_force_similar_pairs(dict(enumerate(sets)), percent)
    assert similar_pairs
    for a, b in similar_pairs:
        shared_signatures = signature_limits[a].keys() & signature_limits[b].keys()
        assert any(
            signature_limits[a][key] >= len(sets[b])
            and signature_limits[b][key] >= len(sets[a])
            for key in shared_signatures
        )


def test_frequent_tokens_use_only_composite_signatures_and_signature_count_is_linear():
    set_ids = np.zeros(20_000, int)
    token_hashes = mix64(np.arange(20_000))
    for level, expect_single_token in [(1, True), (6, False), (12, False)]:
        _, signatures, _ = prefix_signatures(
            set_ids, token_hashes, np.full(20_000, level), np.array([20_000]), 75
        )
        assert (
            np.isin(signatures, token_hashes.view(np.int64)) == expect_single_token
        ).all()
        assert 5000 < len(signatures) < 10 * 20_000


def test_deduplication_keeps_one_full_row_per_group_for_long_texts(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 100_000)
    texts = {
        1: long_text,
        2: apply_random_edits(rng, long_text, 500),
        3: f"{long_text[:100_000]} {random_text(rng, 80_000)}",
        4: None,
        5: None,
    }
    deduplicated_df = drop_near_duplicates(make_edge_case_df(spark, texts))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (3,), (4,), (5,)]


def test_duplicate_groups_on_sample_data(spark, sample_dir, sample_texts):
    sets = {
        doc_id: set(map(hash, shingles))
        for doc_id, shingles in shingle_sets(sample_texts).items()
    }
    assert collect_sorted_rows(duplicate_groups(spark, sample_dir)) == sorted(
        (doc_id, *row) for doc_id, row in expected_groups(sets).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_groups(make_docs_df(spark, {})).collect() == []
