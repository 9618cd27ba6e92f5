"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Identical sets are deduplicated to one representative. Sets that share a prefix signature (see `signatures`) are
candidates, but candidate pairs are never fully enumerated. Each set is first verified against the signature's most
typical set, its leader, which connects a cluster of near-duplicates in linear time. Only sets that remain in
different components and pass the positional filter are then compared pairwise, in blocks of bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridheat.llm.arrays import parent_indices, sorted_distinct
from gridheat.llm.signatures import build_set_signatures
from gridheat.llm.staging import (
    CheckpointFn,
    broadcast_or_salted_join,
    checkpoint_result,
    workspace,
)
from gridheat.llm.tables import select_documents, wrap_rows_in_struct
from gridheat.operators.components import propagate_min_labels
from gridheat.operators.kernels import label_components
from gridheat.operators.skew import salted_join, repartition_evenly

# Fixed per-set overhead added to the token count, which bounds the number of sets in a block.
_SET_WEIGHT = 128
_TOKENS_AT_ONCE = 1024


@dataclass(frozen=True)
class _Candidates:
    """Each document's representative, the distinct `sets`, each signature's `followers`, and their `links` to leaders."""

    membership: DataFrame
    sets: DataFrame
    followers: DataFrame
    links: DataFrame


def similarity_groups(
    docs: DataFrame, n: int = 5, percent: int = 75, block_tokens: int = 200_000
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct `n`-word
    sequences, or a single shingle if it has fewer than `n` words. Two documents are linked if their intersection is
    at least `percent` of their union (the threshold is inclusive). `block_tokens` only affects task size.

    Texts are not truncated. Null and empty texts never match, not even each other. Rows with a null id are
    dropped, and duplicate rows get the same result.
    """
    with workspace(docs.sparkSession, "jaccard") as checkpoint:
        candidates = _generate_candidates(docs, n, percent, checkpoint)
        labels = propagate_min_labels(candidates.links, checkpoint).toDF(
            "doc_id", "label"
        )
        labelled = broadcast_or_salted_join(
            candidates.followers, labels, ["doc_id"]
        ).withColumn("label", F.coalesce("label", "doc_id"))
        probes = checkpoint(_postings_outside_largest_component(labelled, checkpoint))
        if not probes.isEmpty():
            cross_component_edges = _probe_postings(
                probes,
                labelled,
                candidates.sets,
                percent,
                block_tokens,
                _spanning_forest_edges,
                checkpoint,
            )
            labels = propagate_min_labels(
                cross_component_edges.union(labels), checkpoint
            )
        components = labels.toDF("representative", "label")
        groups = broadcast_or_salted_join(
            candidates.membership, components, ["representative"], spread_by=["doc_id"]
        )
        return checkpoint_result(
            groups.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(label, representative) AS component_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame, n: int = 5, percent: int = 75, block_tokens: int = 200_000
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs `a` < `b` of distinct sets, and each document's `representative`.

    The representative is the smallest id with an identical set. Similarity is defined as in `similarity_groups`.
    The number of pairs is quadratic in the size of a near-duplicate cluster.
    """
    with workspace(docs.sparkSession, "jaccard") as checkpoint:
        candidates = _generate_candidates(docs, n, percent, checkpoint)
        postings = candidates.followers.withColumn("label", F.col("doc_id"))
        links = _probe_postings(
            postings,
            postings,
            candidates.sets,
            percent,
            block_tokens,
            pa.table,
            checkpoint,
        ).union(candidates.links)
        return checkpoint_result(
            links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        ), checkpoint_result(candidates.membership)


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Keep one row with the smallest id per `similarity_groups` component, preserving all columns."""
    groups = similarity_groups(docs, n, percent).groupBy("doc_id")
    keep_flags = groups.agg(
        F.expr("min(component_id) = doc_id AS stays"), F.count("*").alias("n_rows")
    )
    duplicates = checkpoint_result(
        keep_flags.filter("NOT stays OR n_rows > 1").drop("n_rows")
    )
    rows = broadcast_or_salted_join(wrap_rows_in_struct(docs), duplicates, ["doc_id"])
    deduplicated = rows.filter(F.col("stays").isNull())
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            rows.filter("stays").dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def _generate_candidates(
    docs: DataFrame, n: int, percent: int, checkpoint: CheckpointFn
) -> _Candidates:
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive, and percent from 1 to 100")
    doc_signatures = checkpoint(
        build_set_signatures(select_documents(docs), n, percent)
    )
    by_digest = (
        doc_signatures.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    doc_signatures = broadcast_or_salted_join(
        doc_signatures,
        checkpoint(by_digest.filter("n > 1").drop("n")),
        ["digest"],
        spread_by=["doc_id"],
    )
    doc_signatures = doc_signatures.withColumn(
        "representative", F.coalesce("first", "doc_id")
    )
    representatives = doc_signatures.filter("doc_id = representative")
    sets = representatives.filter("size(signatures) > 0").select(
        "doc_id", "size", "shared"
    )

    postings = representatives.select(
        "doc_id", "size", "typicality", F.inline("signatures")
    )
    leader_sort_key = F.struct(-F.col("typicality"), "doc_id", "size", "max_partner")
    leaders = postings.groupBy("signature").agg(
        F.count("*").alias("n_sets"), F.min(leader_sort_key).alias("best")
    )
    leaders = leaders.filter("n_sets > 1").selectExpr(
        "signature",
        "n_sets",
        "best.doc_id AS leader",
        "best.size AS other_size",
        "best.max_partner AS other_max",
    )
    followers = salted_join(
        postings.drop("typicality"), checkpoint(leaders), ["signature"], ["doc_id"]
    )
    followers = followers.filter("doc_id != leader").withColumn(
        "may_match_leader", _candidate_filter()
    )
    followers = checkpoint(
        followers.filter("may_match_leader OR n_sets > 2").drop(
            "other_size", "other_max"
        )
    )
    pairs = checkpoint(
        followers.filter("may_match_leader").select("doc_id", "leader").distinct()
    )
    return _Candidates(
        membership=doc_signatures.select(
            "doc_id", F.col("size").alias("n_shingles"), "representative"
        ),
        sets=sets,
        followers=followers.filter("n_sets > 2").drop("n_sets", "may_match_leader"),
        links=_verify_pairs(pairs, sets, percent),
    )


def _candidate_filter() -> Column:
    """Return the length and positional filters for a posting against another, or the loosest bounds of several."""
    return F.expr("size <= other_max AND other_size <= max_partner")


def _loosest_filter_bounds(
    size_col: str = "size", max_partner_col: str = "max_partner"
) -> list[Column]:
    return [
        F.min(size_col).alias("other_size"),
        F.max(max_partner_col).alias("other_max"),
    ]


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    with_leader_sets = salted_join(
        pairs, sets.toDF("leader", "other_size", "other_shared"), ["leader"], ["doc_id"]
    )
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("bigint")
    is_similar = overlap * (100 + percent) >= percent * (
        F.col("size") + F.col("other_size")
    )
    return (
        with_leader_sets.join(sets, "doc_id")
        .filter(is_similar)
        .selectExpr("doc_id AS a", "leader AS b")
    )


def _postings_outside_largest_component(
    labelled: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return postings outside their signature's largest component. Every missing link has one as an endpoint."""
    by_label = labelled.groupBy("signature", "label").agg(
        F.count("*").alias("n"), *_loosest_filter_bounds()
    )
    label_aggs = F.count("*").alias("n_labels"), F.max_by("label", "n").alias("largest")
    signature_stats = by_label.groupBy("signature").agg(
        *label_aggs, *_loosest_filter_bounds("other_size", "other_max")
    )
    with_stats = broadcast_or_salted_join(
        labelled,
        checkpoint(signature_stats.filter("n_labels > 1")),
        ["signature"],
        "inner",
        ["doc_id"],
    )
    return with_stats.filter(
        (F.col("label") != F.col("largest")) & _candidate_filter()
    ).select(*labelled.columns)


def _probe_postings(
    probes: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    percent: int,
    block_tokens: int,
    reduce_edges: Callable[[pa.Table], pa.Table],
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return edges `a`-`b` between the labels of the probes and of similar postings that share their signatures.

    Signatures are grouped by leader, so a set is shuffled once per leader rather than once per signature.
    Each task compares one block from each side and applies `reduce_edges` to the resulting edges.
    """
    probe_bounds = checkpoint(
        probes.groupBy("signature").agg(*_loosest_filter_bounds())
    )
    candidates = broadcast_or_salted_join(
        postings, probe_bounds, ["signature"], "inner", ["doc_id"]
    ).filter(_candidate_filter())
    columns = ["leader", "doc_id", "label", "size"]
    sides = probes.select(*columns, F.lit(True).alias("probes")).union(
        candidates.select(*columns, F.lit(False))
    )
    sides = checkpoint(sides.distinct())
    weight = F.least((F.col("size") + _SET_WEIGHT) / block_tokens, F.lit(1))
    n_rows, n_columns = (
        F.ceil(F.sum(F.when(F.col("probes") == is_probe, weight)))
        for is_probe in (True, False)
    )
    block_counts = checkpoint(
        sides.groupBy("leader").agg(
            n_rows.alias("n_rows"), n_columns.alias("n_columns")
        )
    )
    members = broadcast_or_salted_join(
        sides, block_counts, ["leader"], spread_by=["doc_id"]
    ).join(sets.drop("size"), "doc_id")

    def partition_into_blocks(
        side: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        block_index = F.pmod(F.xxhash64("doc_id"), f"n_{hash_axis}s").alias(hash_axis)
        replica_index = F.explode(
            F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)
        ).alias(replicate_axis)
        replicated = side.select(
            "leader", "label", "size", "shared", block_index, replica_index
        )
        return repartition_evenly(
            replicated.toDF(*replicated.columns), "leader", "row", "column"
        ).groupBy("leader", "row", "column")

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        return reduce_edges(_compute_block_edges(left, right, percent))

    by_row = partition_into_blocks(members.filter("probes"), "row", "column")
    by_column = partition_into_blocks(members.filter("NOT probes"), "column", "row")
    return by_row.cogroup(by_column).applyInArrow(compare_blocks, "a bigint, b bigint")


def _compute_block_edges(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    row, column = np.nonzero(
        _intersection_sizes(left, right) * (100 + percent) >= percent * size_sums
    )
    a = left["label"].to_numpy()[row]
    b = right["label"].to_numpy()[column]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying their incidence matrices."""
    sides = [side["shared"].combine_chunks() for side in (left, right)]
    common_tokens = np.intersect1d(
        *(sorted_distinct(side.flatten().to_numpy()) for side in sides),
        assume_unique=True,
    )
    entries = []
    for side in sides:
        order = np.argsort(side.flatten().to_numpy())
        entries.append(
            (
                side.flatten().to_numpy()[order],
                parent_indices(side.value_lengths().to_numpy())[order],
                len(side),
            )
        )

    def build_incidence_matrix(
        batch_tokens: np.ndarray,
        sorted_tokens: np.ndarray,
        set_indices: np.ndarray,
        n_sets: int,
    ) -> np.ndarray:
        token_range = slice(
            np.searchsorted(sorted_tokens, batch_tokens[0]),
            np.searchsorted(sorted_tokens, batch_tokens[-1], side="right"),
        )
        column_indices = np.searchsorted(batch_tokens, sorted_tokens[token_range])
        in_batch = batch_tokens[column_indices] == sorted_tokens[token_range]
        matrix = np.zeros((n_sets, len(batch_tokens)), np.float32)
        matrix[set_indices[token_range][in_batch], column_indices[in_batch]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common_tokens), _TOKENS_AT_ONCE):
        left_matrix, right_matrix = (
            build_incidence_matrix(
                common_tokens[start : start + _TOKENS_AT_ONCE], *side
            )
            for side in entries
        )
        overlaps += left_matrix @ right_matrix.T
    return overlaps


def _spanning_forest_edges(links: pa.Table) -> pa.Table:
    """Reduce `links` to one edge per label while preserving the connected components."""
    return label_components(links).rename_columns(["a", "b"])
