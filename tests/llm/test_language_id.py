"""Test language identification: held-out accuracy, and cosine similarity against a per-trigram reference."""

import numpy as np
import pytest

from gridheat.llm.language_id import (
    _letter_vectors,
    identify_language,
    filter_by_language_score,
    train_prototypes,
)
from gridheat.llm.queries import language_report
from gridheat.llm.tables import read_table
from gridheat.sources.tables import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_df,
    make_docs_df,
    collect_sorted_rows,
)

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is rather nice there, and they think that the other thing is the better one.",
    ),
    (
        "de",
        "Die Schüler schreiben schöne Geschichten über die Straßen, und sie lesen sich diese vor.",
    ),
    ("ru", "Сегодня хорошая погода, и мы долго гуляем по городу."),
]


def trigram_profile(text):
    normalized_text = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    vectors = _letter_vectors(
        np.array([ord(c) if c != " " else 0 for c in normalized_text]), 2048
    ).astype(int)
    return sum(
        np.roll(a, 2) * np.roll(b, 1) * c
        for a, b, c in zip(vectors, vectors[1:], vectors[2:], strict=False)
    )


@pytest.fixture(scope="module")
def prototypes(spark):
    invalid_samples = [(None, "no label"), ("fr", None), ("fr", "123")]
    return train_prototypes(
        create_local_df(
            spark,
            [*TRAINING_SAMPLES, TRAINING_SAMPLES[0], *invalid_samples],
            "lang string, text string",
        )
    )


def test_prototype_is_sum_of_training_trigram_vectors(prototypes):
    assert prototypes.languages == ["de", "en", "ru"]
    assert (
        prototypes.vectors
        == [
            trigram_profile(TRAINING_SAMPLES[1][1]),
            2 * trigram_profile(TRAINING_SAMPLES[0][1]),
            trigram_profile(TRAINING_SAMPLES[2][1]),
        ]
    ).all()


def test_scores_are_cosine_similarities_and_texts_without_letters_are_undetermined(
    spark, prototypes
):
    texts = {
        1: "THE other weather!",
        2: "schöne 12 Straßen",
        3: "ПОГОДА",
        4: None,
        5: "",
        6: "12 😀 ?",
    }
    rows = collect_sorted_rows(
        identify_language(make_edge_case_df(spark, texts), prototypes).fillna(0),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in rows] == [
        "en",
        "en",
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
    ]
    for doc_id, language, score in rows[1:5]:
        doc_vector = trigram_profile(texts[doc_id])
        prototype = prototypes.vectors[prototypes.languages.index(language)]
        assert score == pytest.approx(
            doc_vector
            @ prototype
            / np.linalg.norm(doc_vector)
            / np.linalg.norm(prototype)
        )
    assert [row[2] for row in rows[5:]] == [0, 0, 0]


def test_long_text_is_classified_without_truncation(spark, prototypes):
    docs = make_docs_df(
        spark, {1: TRAINING_SAMPLES[0][1] * 5000 + TRAINING_SAMPLES[1][1] * 30_000}
    )
    assert identify_language(docs, prototypes).first().lang_pred == "de"


def test_filter_drops_texts_in_unknown_languages(spark, prototypes):
    docs = make_edge_case_df(
        spark, {1: "the other one", 2: None, 3: "42", 4: "今日はとても良い天気ですね"}
    )
    filtered_df = filter_by_language_score(docs, prototypes)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row.text for row in filtered_df.collect()] == ["the other one"] * 3


def test_ties_and_empty_tables(spark):
    def train_from_rows(rows):
        return train_prototypes(
            create_local_df(spark, rows, "lang string, text string")
        )

    docs = make_docs_df(spark, {1: "same"})
    assert (
        identify_language(docs, train_from_rows([("b", "same"), ("a", "same")]))
        .first()
        .lang_pred
        == "a"
    )
    assert collect_sorted_rows(
        identify_language(docs, train_from_rows([])), "lang_pred", "score"
    ) == [("und", 0)]
    assert (
        identify_language(
            make_docs_df(spark, {}), train_from_rows(TRAINING_SAMPLES)
        ).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = language_report(spark, sample_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    n_held_out, accuracy = labeled_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert n_held_out > 200 and accuracy >= 0.95
