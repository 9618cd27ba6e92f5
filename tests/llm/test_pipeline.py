"""End-to-end tests for the corpus pipeline. The credential in the test data is fake."""

import random

import corpus_pipeline
from gridheat.llm.pieces import load_vocabulary
from gridheat.llm.tables import SCHEMAS, read_table
from gridheat.llm.tokenization import decode_ids
from gridheat.sources.tables import create_local_df
from tests.llm.corpora import collect_sorted_rows

WORDS = "the other weather there rather nice think thing better one they that river road morning spring".split()


def random_sentence(seed, n_words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def write_corpus(spark, corpus_dir, docs, benchmark_items):
    for name, rows in {"documents": docs, "benchmark": benchmark_items}.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        1: random_sentence(1),
        2: None,
        3: "12 34 !",
        4: f"{random_sentence(1)} river",
        5: f"{random_sentence(5)} {random_sentence('quiz', 12)}",
        6: f"{random_sentence(6)} password=not-a-real-one",
        7: random_sentence(7, 50_000),
        8: "",
        None: random_sentence(9),
    }
    rows = [
        (doc_id, text, None if doc_id == 6 else "en", None, None)
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*rows, rows[0]], [(0, random_sentence("quiz", 12))]
    )
    docs, doc_ids_by_stage = read_table(spark, corpus_dir, "documents"), []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        conflicting_columns_df = docs.selectExpr(
            "*", "0 AS score", "0 AS ids", "0 AS spans"
        )
        stage(spark, conflicting_columns_df, corpus_dir).write.parquet(
            f"{corpus_dir}/{name}"
        )
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        doc_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [0, 1, 1, 4, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
    ]
    decoded = dict(
        docs.filter("round_trip")
        .select("doc_id", decode_ids("ids", load_vocabulary()))
        .collect()
    )
    assert decoded == {1: texts[1], 6: f"{random_sentence(6)} [REDACTED]", 7: texts[7]}


def test_language_filter_keeps_languages_with_single_document(spark):
    alphabets = [
        "abcde",
        "абвгд",
        "αβγδε",
        "אבגדה",
        "აბგდე",
        "աբգդե",
        "กขคงจ",
        "あいうえお",
        "一二三四五",
    ]
    texts = [
        " ".join(
            "".join(random.Random(seed).choices(letters, k=5)) for seed in range(30)
        )
        for letters in alphabets
    ]
    rows = [
        (doc_id, text, f"lang{doc_id}", None, None) for doc_id, text in enumerate(texts)
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_local_df(spark, rows, SCHEMAS["documents"]), ""
    )
    assert collect_sorted_rows(filtered_df) == rows


def test_language_filter_keeps_texts_with_letters_in_unlabeled_corpus(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([random_sentence(1), "日本語", "12 !", "", None])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_local_df(spark, rows, SCHEMAS["documents"]), ""
    )
    assert collect_sorted_rows(filtered_df) == rows[:2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        [],
    )
