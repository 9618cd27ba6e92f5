"""The Bloom filter language model against exact counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gridheat.llm.bloom import FrequencyFilter, build_shard, key_in_shard
from gridheat.llm.language_model import score_texts, train_model
from gridheat.llm.queries import likelihood_report
from gridheat.settings import BROADCAST_BYTES
from tests.llm.corpora import (
    make_edge_case_df,
    make_docs_df,
    fold_case,
    make_corpus,
    collect_sorted_rows,
    split_on_whitespace,
    with_first_row_duplicated,
)


def reference_tokenize(text):
    return (*split_on_whitespace(fold_case(text)), None)


def generate_markov_text(rng, n_words):
    """Generate text from a Markov chain in which each word has three possible successors."""
    state = rng.randrange(200)
    return " ".join(
        f"W{(state := (7 * state + rng.randrange(3)) % 200)}" for _ in range(n_words)
    )


def exact_scores(training_texts, texts, order):
    """Return each document's token count, known-token count, unigram score and quantised-count interpolated score."""
    counts = Counter()
    for text in training_texts:
        tokens = (None, *reference_tokenize(text))
        counts.update(
            tokens[end - n : end]
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram):
        return (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2 if counts[ngram] else 0
        )

    report = {}
    for doc_id, text in texts.items():
        tokens, score = (None, *reference_tokenize(text)), 0
        for end in range(2, len(tokens) + 1):
            probability = (
                get_quantised_count(tokens[end - 1 : end]) + 0.1
            ) / smoothed_total
            for n in range(2, min(order, end) + 1):
                if context_count := get_quantised_count(tokens[end - n : end - 1]):
                    weight = 0.7 * context_count / (context_count + 100)
                    probability = (
                        weight
                        * get_quantised_count(tokens[end - n : end])
                        / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        token_counts = [counts[(token,)] for token in tokens[1:]]
        report[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts),
            score,
        )
    return report


def assert_close(actual, expected):
    actual = np.array(actual, float)
    expected = np.array(expected, float)
    np.testing.assert_allclose(actual[:, :-1], expected[:, :-1], rtol=1e-9)
    # Use a looser tolerance because Bloom filter false positives change a few token probabilities.
    assert (
        np.abs(actual[:, -1] - expected[:, -1]).sum()
        < 0.01 * np.abs(expected[:, -1]).sum()
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    rng = random.Random(order)
    training_corpus = make_corpus(
        [generate_markov_text(rng, rng.randrange(60)) for _ in range(200)]
    )
    texts = make_corpus(
        [
            generate_markov_text(rng, 30),
            generate_markov_text(rng, 50_000),
            "never seen w1 w7",
            *list(training_corpus.values())[:20],
        ]
    )
    model = train_model(make_docs_df(spark, training_corpus), order)
    docs = make_edge_case_df(spark, texts)
    broadcast_scores = collect_sorted_rows(score_texts(docs, model))
    assert_close(
        broadcast_scores,
        with_first_row_duplicated(exact_scores(training_corpus.values(), texts, order)),
    )
    spark.conf.set(BROADCAST_BYTES, "1500")
    try:
        np.testing.assert_allclose(
            collect_sorted_rows(score_texts(docs, model, broadcast_bytes=0)),
            broadcast_scores,
            rtol=1e-9,
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES)


def test_sharded_model_scores_held_out_text_above_shuffled_text(spark):
    rng = random.Random(0)
    model = train_model(
        spark.range(400).selectExpr(f"'{generate_markov_text(rng, 5000)}' AS text")
    )
    assert model.n_shards > 1
    held_out_text = generate_markov_text(rng, 200)
    docs = make_docs_df(
        spark, {1: held_out_text, 2: " ".join(rng.sample(held_out_text.split(), 200))}
    )
    original_row, shuffled_row = sorted(score_texts(docs, model).collect())
    assert (
        original_row.score
        > original_row.unigram_score
        == pytest.approx(shuffled_row.unigram_score)
    )
    assert shuffled_row.unigram_score > shuffled_row.score
    assert sorted(score_texts(docs, model, broadcast_bytes=0).collect()) == [
        original_row,
        shuffled_row,
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**63, (2, 50_000))
    counts = rng.zipf(2, len(keys))
    bloom = FrequencyFilter.from_shards([build_shard(keys, counts)])
    level_errors = bloom.levels(keys) - (np.floor(np.log2(counts)) + 1)
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.02
        and (bloom.levels(absent_keys) > 0).mean() < 0.02
    )


def test_shard_returns_same_levels_for_truncated_and_full_keys():
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63, 20_000)
    shard = FrequencyFilter.from_shards([build_shard(keys[::2], rng.zipf(2, 10_000))])
    np.testing.assert_array_equal(shard.levels(key_in_shard(keys)), shard.levels(keys))


def test_likelihood_report_on_sample_data(spark, sample_dir, sample_texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in sample_texts
    }
    training_texts = [
        text for doc_id, text in sample_texts.items() if not is_held_out[doc_id]
    ]
    n_training_tokens = sum(len(reference_tokenize(text)) for text in training_texts)
    scores = sorted(exact_scores(training_texts, sample_texts, 2).items())
    expected = [
        (doc_id, is_held_out[doc_id], *row[:2], n_training_tokens, *row[2:])
        for doc_id, row in scores
    ]
    assert_close(collect_sorted_rows(likelihood_report(spark, sample_dir)), expected)


def test_empty_tables(spark):
    empty_df = make_docs_df(spark, {})
    single_doc_df = make_docs_df(spark, {1: "a b"})
    assert collect_sorted_rows(score_texts(single_doc_df, train_model(empty_df))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(empty_df, train_model(single_doc_df)).collect() == []
