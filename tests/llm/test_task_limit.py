"""Results stay the same when there are more chunks, buckets and shards than tasks."""

import random

import pytest
from pyspark.sql import functions as F

from gridheat.llm.jaccard import similarity_groups
from gridheat.llm.language_model import score_texts, train_model
from gridheat.llm.nearest import build_index, nearest_neighbours
from gridheat.llm.packing import map_buckets
from gridheat.llm.repeats import remove_repeats
from gridheat.llm.staging import MAX_TASKS, group_round_robin
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    make_corpus,
    random_text,
    collect_sorted_rows,
)


@pytest.fixture
def three_tasks(spark):
    spark.conf.set(MAX_TASKS, "3")
    yield
    spark.conf.unset(MAX_TASKS)


def scores_both_ways(docs):
    model = train_model(docs)
    assert model.n_shards > 3
    return score_texts(docs, model).union(score_texts(docs, model, broadcast_bytes=0))


def neighbours(docs):
    vector = F.array(*(F.sin(F.hash("doc_id", F.lit(dim))) for dim in range(4)))
    embeddings = docs.select(F.col("doc_id").alias("vec_id"), vector.alias("embedding"))
    return nearest_neighbours(embeddings, build_index(embeddings, shard_rows=12))


@pytest.mark.parametrize(
    "operator", [similarity_groups, remove_repeats, scores_both_ways, neighbours]
)
def test_task_limit_does_not_change_results(spark, request, monkeypatch, operator):
    monkeypatch.setattr("gridheat.llm.language_model._SHARD_BYTES", 4000)
    rng = random.Random(0)
    originals = [random_text(rng, 80) for _ in range(20)]
    docs = make_docs_df(
        spark,
        make_corpus(
            [
                apply_random_edits(rng, text, n_edits)
                for text in originals
                for n_edits in range(3)
            ]
        ),
    )
    expected = collect_sorted_rows(operator(docs))
    request.getfixturevalue("three_tasks")
    assert collect_sorted_rows(operator(docs)) == expected


def test_partition_count_is_capped_at_max_tasks(spark, three_tasks):
    df = spark.range(0, 20_000_000, 100_003).selectExpr("CAST(id AS INT) AS bucket")
    grouped = group_round_robin(df, 20_000_000, "bucket").applyInArrow(
        lambda group: group, "bucket int"
    )
    streamed = map_buckets(df, 20_000_000, lambda batches: batches, "bucket int")
    assert grouped.rdd.getNumPartitions() == streamed.rdd.getNumPartitions() == 3
    assert sorted(grouped.collect()) == streamed.collect() == df.collect()
