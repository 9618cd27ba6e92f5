"""Test that each operator returns one result per row when rows share a doc_id but have different text."""

import random

import pytest

from gridheat.llm.decontamination import find_contamination
from gridheat.llm.jaccard import similarity_groups
from gridheat.llm.language_model import score_texts, train_model
from gridheat.llm.licenses import scan_licenses
from gridheat.llm.queries import token_report
from gridheat.llm.repeats import remove_repeats
from gridheat.llm.secret_scan import redact_secrets
from gridheat.sources.tables import create_local_df
from tests.llm.corpora import random_text, collect_sorted_rows

OPERATORS = {
    "decontamination": lambda docs: find_contamination(
        docs, docs.selectExpr("string(doc_id) AS item_id", "text")
    ),
    "jaccard": similarity_groups,
    "language model": lambda docs: score_texts(docs, train_model(docs)),
    "licenses": scan_licenses,
    "repeats": remove_repeats,
    "secrets": redact_secrets,
    "tokenization": lambda docs: token_report(docs).filter("round_trip"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_with_duplicate_ids(spark, name):
    # The credentials are fake, and the invalid UTF-8 text is intentional.
    long_text = f"{random_text(random.Random(0), 60)} token=not-a-real-one. All rights reserved."
    rows = [
        (1, long_text),
        (1, "secret: also-made-up"),
        (1, None),
        (2, long_text),
        (2, "short"),
    ]
    invalid_utf8_df = spark.sql("SELECT 3, CAST(X'61FF2062E2' AS string)")
    docs = create_local_df(spark, rows, "doc_id int, text string").union(
        invalid_utf8_df
    )
    assert collect_sorted_rows(OPERATORS[name](docs).checkpoint(), "doc_id") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
    ]
