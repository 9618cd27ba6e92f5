"""Test word hashing, record packing, batch slicing and workspace cleanup."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridheat.llm.arrays import slice_text_batches
from gridheat.llm.packing import pack, unpack
from gridheat.llm.staging import workspace
from gridheat.llm.words import ALPHANUMERIC, NON_SPACE, split_words
from gridheat.sources.folders import list_names, get_checkpoint_folder
from tests.llm.corpora import fold_case

TEXTS = st.lists(st.none() | st.text("aaAb \n,\0é😀", max_size=40), max_size=6)
RECORDS = st.lists(
    st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9))
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([ALPHANUMERIC, NON_SPACE]))
def test_hashes_match_only_for_equal_words(texts, char_class):
    expected = [re.findall(f"{char_class}+", fold_case(text)) for text in texts]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], char_class)
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes, strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(st.lists(RECORDS, min_size=1))
def test_pack_unpack_round_trip(batches):
    columns = [
        np.array(records, np.int64).reshape(-1, 2).T.copy() for records in batches
    ]
    packed = pa.Table.from_batches(
        [pack(bucket, value=value) for bucket, value in columns]
    )
    expected = [
        value
        for records in batches
        for _, value in sorted(records, key=lambda record: record[0])
    ]
    assert unpack(packed, "value").tolist() == expected


def test_slices_are_bounded_and_do_not_split_texts():
    texts = ["a" * size for size in (10, 5000, 10, 0, 900, 900, 900, 900)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 2000)
    ]
    assert [text for batch in slices for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) < 2000 for batch in slices)


def test_workspace_removes_staged_tables_and_restores_config(spark):
    initial_entries = list_names(spark, get_checkpoint_folder(spark))
    with workspace(spark, "test") as store:
        assert store(spark.range(5).repartition(2)).count() == 5
    assert list_names(spark, get_checkpoint_folder(spark)) == initial_entries
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
