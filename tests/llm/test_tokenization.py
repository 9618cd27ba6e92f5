"""Test encoding against SentencePiece and brute-force segmentation, and verify lossless round trips."""

import os
import random

import pytest
import sentencepiece

from gridheat.llm.pieces import DEFAULT_MODEL, Vocabulary, load_vocabulary
from gridheat.llm.queries import token_ids
from gridheat.llm.tokenization import decode_ids, encode_texts
from gridheat.settings import BROADCAST_BYTES
from gridheat.sources.tables import create_local_df
from tests.llm.corpora import (
    make_edge_case_df,
    make_docs_df,
    make_corpus,
    random_text,
    collect_sorted_rows,
    with_first_row_duplicated,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [2**26, 20_000, -1],
    ids=["all words", "frequent words", "no words"],
)
def test_token_ids_match_sentencepiece_at_any_broadcast_threshold(
    spark, vocabulary, processor, broadcast_bytes
):
    rng = random.Random(broadcast_bytes)
    pieces = list(vocabulary.ids)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(500)]
    texts += ["".join(rng.choices("aab =-\n", k=rng.randrange(40))) for _ in range(300)]
    texts += [f"{' ' * n}a{'=' * n}" for n in range(50)] + [
        "<s> <0x41> ①ﬁ\r\n",
        random_text(rng, 100_000),
    ]
    texts = make_corpus(texts)
    spark.conf.set(BROADCAST_BYTES, str(broadcast_bytes))
    try:
        actual = collect_sorted_rows(
            encode_texts(make_edge_case_df(spark, texts), vocabulary)
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES)
    expected = {
        doc_id: (processor.encode(text or ""), True) for doc_id, text in texts.items()
    }
    assert actual == with_first_row_duplicated(expected)


def test_token_ids_match_sentencepiece_for_long_words(spark, vocabulary, processor):
    rng = random.Random(2)
    letters = [piece for piece in vocabulary.ids if piece.isalpha() and piece.islower()]
    texts = [
        unit * n
        for unit in ["a", "=", " ", "-=", "на", "的", "ing"]
        for n in (255, 256, 257, 1001)
    ]
    texts += [
        "".join(rng.choices(units, k=2000))
        for units in ("ab", "aenrst", "=-*", " a", "的一😀", letters)
    ]
    texts = make_corpus([*texts, "the" * 70_000])
    expected = [
        (doc_id, processor.encode(text or ""), True) for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(
        encode_texts(make_docs_df(spark, texts), vocabulary)
    ) == sorted(expected)


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    rng = random.Random(0)
    random_unicode = "".join(
        chr(rng.randrange(*code_range))
        for code_range in [(0, 0xD800), (0xE000, 0x110000)] * 1000
    )
    texts = make_corpus(
        [random_unicode, "a▁b ▁", "  two spaces ", "a" * 200_000, "на" * 500, "﻿mark"]
    )
    encoded = encode_texts(make_docs_df(spark, texts), vocabulary)
    decoded = dict(encoded.select("doc_id", decode_ids("ids", vocabulary)).collect())
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}


@pytest.mark.parametrize("folded_bytes", [256, 0], ids=["folded", "as long words"])
def test_unigram_model_selects_most_likely_segmentation(
    spark, monkeypatch, folded_bytes
):
    monkeypatch.setattr("gridheat.llm.tokenization._FOLDED_BYTES", folded_bytes)
    rng = random.Random(1)
    pieces = sorted(
        {
            " ",
            "a",
            "b",
            " a",
            *("".join(rng.choices("ab", k=rng.randrange(2, 5))) for _ in range(15)),
        }
    )
    scores = {piece: -rng.randrange(1, 12) / 4 for piece in pieces}
    ids = {piece: 256 + index for index, piece in enumerate(pieces)}
    unigram = Vocabulary(
        [*(bytes([byte]) for byte in range(256)), *map(str.encode, pieces)],
        ids,
        scores,
        0,
        False,
    )

    def enumerate_segmentations(text, start=0):
        if start == len(text):
            yield 0, [(start + 1, 1)], []
            return
        candidates = [
            (len(piece), -scores[piece], [ids[piece]])
            for piece in pieces
            if text.startswith(piece, start)
        ]
        for length, cost, head_ids in candidates or [
            (1, 0, list(text[start].encode()))
        ]:
            for tail_cost, tie_breaker, tail_ids in enumerate_segmentations(
                text, start + length
            ):
                yield cost + tail_cost, [(start + length, length)] * (
                    length > 1
                ) + tie_breaker, head_ids + tail_ids

    texts = {
        doc_id: "".join(rng.choices("aaabbb é", k=rng.randrange(1, 11)))
        for doc_id in range(200)
    }
    actual = dict(
        encode_texts(make_docs_df(spark, texts), unigram)
        .select("doc_id", "ids")
        .collect()
    )
    assert actual == {
        doc_id: min(enumerate_segmentations(f" {text}"))[2]
        for doc_id, text in texts.items()
    }


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.ids[" the"]
    invalid_byte_id = vocabulary.first_byte_id + 0xFF
    rows = [
        (None,),
        ([],),
        ([1, word_id, None, -5, 10**6, word_id, 2],),
        ([word_id, invalid_byte_id],),
    ]
    decoded = (
        create_local_df(spark, rows, "ids array<int>")
        .coalesce(1)
        .select(decode_ids("ids", vocabulary))
        .collect()
    )
    assert [text for (text,) in decoded] == ["", "", "the the", "the�"]


def test_token_ids_match_sentencepiece_on_sample_data(
    spark, sample_dir, sample_texts, processor
):
    expected = [
        (doc_id, ids := processor.encode(text), len(ids), True)
        for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted_rows(token_ids(spark, sample_dir)) == sorted(expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(make_docs_df(spark, {}), vocabulary).collect() == []
