"""Approximate nearest neighbour search by cosine similarity, merging the results of one HNSW graph per shard.

Rows are hash-partitioned by id, so duplicate vectors spread evenly across shards and collapse into one node within
each. A task holds one shard and one block of queries, both of bounded size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridheat.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    build_list_array,
    mix64,
    concat_ranges,
    run_lengths,
    run_starts,
)
from gridheat.llm.hnsw import EMPTY, SEARCH_BATCH_SIZE, Graph
from gridheat.llm.staging import (
    broadcast_or_salted_join,
    group_round_robin,
    checkpoint_result,
)

_INDEX_SCHEMA = (
    "dimensions int, shard int, degree int, node int, "
    "vec_ids array<bigint>, vector array<double>, neighbours array<int>"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings_df: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Build an index of the valid `vec_id` and `embedding` rows, as a storable table with one row per graph node.

    A row is invalid if its id is null or its vector is null, empty, zero, or has a null or non-finite component.
    Vectors of different dimensions go to separate shards and are never compared. Duplicate rows are indexed once.
    """

    def index_shard(rows: pa.Table) -> pa.Table:
        vectors, vec_ids = _deduplicate_vectors(rows)
        hashes = mix64(
            vec_ids.values.to_numpy()[vec_ids.offsets.to_numpy()[:-1]].view(np.uint64)
            + GOLDEN_GAMMA
        )
        order = np.argsort(hashes, kind="stable")
        levels = (-np.log((hashes[order] + 1.0) / 2.0**64) / np.log(degree)).astype(
            np.int64
        )
        graph = Graph.build(_l2_normalize(vectors[order]), levels, degree, beam_width)
        columns = {
            name: pa.repeat(rows[name][0], len(order))
            for name in ("dimensions", "shard")
        }
        columns["degree"] = np.full(len(order), degree, np.int32)
        columns["node"] = np.arange(len(order), dtype=np.int32)
        columns["vec_ids"] = vec_ids.take(order)
        columns["vector"] = build_list_array(
            np.full(len(order), vectors.shape[1]), vectors[order].ravel()
        )
        columns["neighbours"] = build_list_array(
            np.diff(graph.bounds), graph.neighbours
        )
        return pa.table(columns)

    valid_df = _filter_valid_embeddings(embeddings_df)
    plan_df = checkpoint_result(
        valid_df.groupBy("dimensions").agg(
            F.ceil(F.count("*") / shard_rows).alias("n_shards")
        )
    )
    sharded_df = broadcast_or_salted_join(
        valid_df, plan_df, ["dimensions"], spread_by=["vec_id"]
    ).withColumn("shard", _hash_partition_id("n_shards"))
    shards = _group_round_robin(
        sharded_df,
        ["dimensions", "shard"],
        F.col("shard"),
        _count_total_tasks(plan_df, F.col("n_shards")),
    )
    return checkpoint_result(shards.applyInArrow(index_shard, _INDEX_SCHEMA))


def nearest_neighbours(
    queries_df: DataFrame,
    index_df: DataFrame,
    k: int = 5,
    beam_width: int = 192,
    block_rows: int = 10_000,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each valid query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
    Self-matches are excluded by id and queries are deduplicated. A larger `beam_width` increases recall and cost.
    """

    def search_shard(block: pa.Table, nodes: pa.Table) -> pa.Table:
        return (
            _search_shard(block, nodes.sort_by("node"), k, max(beam_width, k + 1))
            if block and nodes
            else _SEARCH_RESULT_SCHEMA.empty_table()
        )

    valid_df = _filter_valid_embeddings(queries_df)
    block_counts_df = valid_df.groupBy("dimensions").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks")
    )
    plan_df = checkpoint_result(
        block_counts_df.join(
            index_df.groupBy("dimensions").agg((F.max("shard") + 1).alias("n_shards")),
            "dimensions",
        )
    )
    n_tasks = _count_total_tasks(plan_df, F.col("n_blocks") * F.col("n_shards"))

    def replicate_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        replicated_df = df.withColumn(
            partition_col,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{partition_col}s") - 1)),
        )
        group_id = F.col("block") * F.col("n_shards") + F.col("shard")
        return _group_round_robin(
            replicated_df, ["dimensions", "shard", "block"], group_id, n_tasks
        )

    blocks_df = broadcast_or_salted_join(
        valid_df, plan_df, ["dimensions"], "inner", ["vec_id"]
    ).withColumn("block", _hash_partition_id("n_blocks"))
    shards_df = broadcast_or_salted_join(
        index_df, plan_df, ["dimensions"], "inner", ["node"]
    )
    cogrouped = replicate_and_group(blocks_df, "shard").cogroup(
        replicate_and_group(shards_df, "block")
    )
    candidates_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_embeddings(embeddings_df: DataFrame) -> DataFrame:
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # A null component makes this null and Spark orders NaN above infinity, so the range check rejects both.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    return vectors_df.filter(is_valid).withColumn("dimensions", F.size("vector"))


def _hash_partition_id(n_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_partitions_col).cast("int")


def _count_total_tasks(plan_df: DataFrame, n_tasks: Column) -> int:
    return plan_df.agg(F.sum(n_tasks)).first()[0] or 1


def _group_round_robin(
    df: DataFrame, keys: Sequence[str], group_id: Column, n_tasks: int
) -> GroupedData:
    """Group by `keys` and assign groups to tasks round-robin by `group_id`. Hashing would assign them unevenly."""
    assigned_df = df.withColumn(
        "task", F.pmod(group_id + F.col("dimensions"), F.lit(n_tasks))
    )
    return group_round_robin(
        assigned_df.toDF(*assigned_df.columns), n_tasks, "task", *keys
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct vectors and a sorted list of ids for each."""
    vectors, node_ids = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    node_ids, vec_ids = np.unique([node_ids, rows["vec_id"].to_numpy()], axis=1)
    return vectors, build_list_array(np.bincount(node_ids), vec_ids)


def _search_shard(
    block: pa.Table, nodes: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return each query's top `k` ids in one shard. All beam candidates are rescored exactly before truncation."""
    vectors = _to_matrix(nodes)
    neighbours = nodes["neighbours"].combine_chunks()
    vec_ids = nodes["vec_ids"].combine_chunks()
    offsets = lengths_to_offsets(neighbours.value_lengths().to_numpy())
    graph = Graph(
        _l2_normalize(vectors),
        neighbours.flatten().to_numpy(),
        offsets,
        nodes["degree"][0].as_py(),
    )
    norms = _l2_norms(vectors)
    n_ids = np.minimum(vec_ids.value_lengths().to_numpy(), k + 1)
    block = block.take(np.unique(block["vec_id"].to_numpy(), return_index=True)[1])
    results = []
    for start in range(0, len(block), SEARCH_BATCH_SIZE):
        queries, query_ids = (
            _to_matrix(block.slice(start, SEARCH_BATCH_SIZE)),
            block["vec_id"].slice(start, SEARCH_BATCH_SIZE).to_numpy(),
        )
        candidates = graph.search(_l2_normalize(queries), beam_width)
        dot_products = np.stack(
            [(queries * vectors[column]).sum(axis=1) for column in candidates.T], axis=1
        )
        similarities = dot_products / (_l2_norms(queries)[:, None] * norms[candidates])
        query_idx, beam_idx = np.nonzero(candidates != EMPTY)
        node_ids = candidates[query_idx, beam_idx]
        candidate_ids = vec_ids.values.to_numpy()[
            concat_ranges(vec_ids.offsets.to_numpy()[node_ids], n_ids[node_ids])
        ]
        query_id, score = (
            np.repeat(values, n_ids[node_ids])
            for values in (query_ids[query_idx], similarities[query_idx, beam_idx])
        )
        order = np.lexsort((candidate_ids, -score, query_id))
        order = order[candidate_ids[order] != query_id[order]]
        order = order[concat_ranges(0, run_lengths(run_starts(query_id[order]))) < k]
        results.append(
            pa.table(
                [query_id[order], candidate_ids[order], score[order]],
                schema=_SEARCH_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)
