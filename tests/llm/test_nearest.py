"""Test approximate nearest-neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridheat.llm.hnsw import EMPTY, Graph
from gridheat.llm.nearest import build_index, nearest_neighbours
from gridheat.llm.queries import embedding_neighbours
from gridheat.sources.tables import create_local_df
from tests.llm.corpora import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(neighbours_df, vectors):
    """Return mean recall@5 over every 50th vector, and assert that its neighbours' scores and ranks are correct."""
    vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = collect_sorted_rows(neighbours_df)
    recalls = []
    for query_id in range(0, len(unit_vectors), 50):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        _, ranks, ids, scores = zip(
            *(row for row in rows if row[0] == query_id), strict=True
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        recalls.append(
            len(set(ids) & set(np.argsort(-similarities, kind="stable")[:5])) / 5
        )
    return np.mean(recalls)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = (
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert recall(embedding_neighbours(spark, sample_dir), vectors) >= 0.95


def test_recall_across_shards_and_blocks_with_exact_and_near_duplicates(
    spark, both_sizes
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 1e-3 * rng.normal(size=(2000, 32))
    embeddings_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(embeddings_df, shard_rows=2000)
    assert index.selectExpr("sum(size(vec_ids))", "count(DISTINCT shard)").first() == (
        6000,
        3,
    )
    assert (
        recall(
            nearest_neighbours(
                embeddings_df.filter("vec_id % 50 = 0"), index, block_rows=50
            ),
            vectors,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (9, [2, 0]),
        (4, [1, 0]),
        (7, [0, 1]),
        (5, [0, -1]),
        (20, [1, 2, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    embeddings_df = create_local_df(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 100)], SCHEMA
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "1 AS shard", "2 AS score", "3 AS vector"
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 20"), build_index(embeddings_df)
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 5, 0.0),
        (0, 4, 7, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert nearest_neighbours(empty_df, build_index(empty_df)).collect() == []


def test_hnsw_neighbours_are_distinct_nodes_in_same_layer():
    vectors = np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32)
    levels = np.repeat([2, 1, 0], [4, 36, 560])
    graph = Graph.build(vectors, levels, degree=4, beam=16)
    for node, level in enumerate(levels):
        slots = graph.neighbours[graph.bounds[node] : graph.bounds[node + 1]]
        for layer, neighbours in enumerate(np.split(slots, 8 + 4 * np.arange(level))):
            neighbours = neighbours[neighbours != EMPTY]
            assert (
                0 < len(neighbours) == len(set(neighbours) - {node})
                and (levels[neighbours] >= layer).all()
            )
