"""Shingle sets and their k-wise prefix signatures (based on Wang et al., "Local similarity search", 2016).

Tokens are ordered from rare to frequent. Rare tokens are signatures on their own; frequent tokens are combined in
pairs and very frequent ones in triples, which far fewer unrelated sets share. A set with none of the k-combinations
of n tokens can still contain k - 1 of them, so those tokens guarantee only n - k + 1 differences (their coverage).
The prefix is extended until its coverage exceeds the number of differences allowed for a similar set, so any two
similar sets share a signature.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridheat.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_to_bucket,
    build_list_array,
    mix64,
    concat_ranges,
    run_lengths,
    run_starts,
    sorted_distinct,
    build_struct_list_array,
)
from gridheat.llm.packing import pack, packed_schema, unpack
from gridheat.llm.routing import RESPONSE_SCHEMA, scatter_gather, build_responses
from gridheat.llm.staging import group_round_robin, task_count
from gridheat.llm.tables import estimate_text_bytes
from gridheat.llm.words import NON_SPACE, split_words

_CHUNK_BYTES = 6 * 2**20
# A token's level is log2 of its document frequency. These are the minimum levels for pairs and triples.
_CLASS_LEVELS = (5, 10)
_SETS_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, typicality double, shared array<bigint>, "
    "signatures array<struct<signature bigint, max_partner bigint>>"
)


def build_set_signatures(docs: DataFrame, n: int, threshold_pct: int) -> DataFrame:
    """Return each document's shingle set `size` and `digest`, the shingles `shared` with others, and `signatures`.

    Each signature includes the maximum size of a similar set for which it is the first shared signature.
    `typicality` is the mean level of the set's tokens. Among identical sets, shared tokens and signatures are
    populated for at least the one with the smallest id.
    """
    n_chunks = task_count(docs.sparkSession, estimate_text_bytes(docs), _CHUNK_BYTES)

    def count_shingles(chunk: pa.RecordBatch) -> pa.RecordBatch:
        _, token_idx, unique_hashes = _shingle_sets(chunk["text"], n)
        # 32 hash bits suffice within a bucket: a collision only inflates both frequencies, equally for all documents.
        return pack(
            hash_to_bucket(unique_hashes, n_chunks),
            key=unique_hashes & 0xFFFFFFFF,
            count=np.bincount(token_idx),
        )

    def compute_levels(counts: pa.Table) -> pa.Table:
        _, token_idx = np.unique(unpack(counts, "key"), return_inverse=True)
        return build_responses(
            counts, np.log2(np.bincount(token_idx, unpack(counts, "count")))[token_idx]
        )

    def compute_levels_by_bucket(counts: DataFrame) -> DataFrame:
        return group_round_robin(counts, n_chunks, "bucket").applyInArrow(
            compute_levels, RESPONSE_SCHEMA
        )

    return scatter_gather(
        docs,
        n_chunks,
        ask=count_shingles,
        question_schema=packed_schema("key", "count"),
        answer=compute_levels_by_bucket,
        conclude=lambda chunk, levels: _build_signature_batch(
            chunk.sort_by("doc_id"), levels, n, threshold_pct
        ),
        schema=_SETS_SCHEMA,
    )


def _shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, shingle index) pairs as two arrays, and the sorted shingle hashes."""
    words = split_words(texts, NON_SPACE)
    hashes = words.grams(n)
    is_shingle_start = words.room >= n
    short_text_starts = np.flatnonzero((words.position == 0) & ~is_shingle_start)
    word_idx = concat_ranges(short_text_starts, words.room[short_text_starts])
    positional_hashes = mix64(
        words.hashes[word_idx] + words.position[word_idx].view(np.uint64) * GOLDEN_GAMMA
    )
    hashes[short_text_starts], is_shingle_start[short_text_starts] = (
        _segment_sums(positional_hashes, words.room[short_text_starts]),
        True,
    )
    unique_hashes, token_idx = np.unique(hashes[is_shingle_start], return_inverse=True)
    packed_pairs = sorted_distinct(words.owner[is_shingle_start] << 32 | token_idx)
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, unique_hashes


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(values.view(np.int64))[lengths_to_offsets(lengths)]
    ).view(np.uint64)


def _build_signature_batch(
    chunk: pa.RecordBatch, levels: np.ndarray, n: int, threshold_pct: int
) -> pa.RecordBatch:
    set_idx, token_idx, unique_hashes = _shingle_sets(chunk["text"], n)
    hashes = unique_hashes[token_idx]
    token_levels = levels[token_idx]
    sizes = np.bincount(set_idx, minlength=len(chunk))
    digests = np.stack(
        [_segment_sums(hashes, sizes), _segment_sums(mix64(hashes), sizes)], axis=1
    )
    is_first_copy = np.zeros(len(chunk), bool)
    is_first_copy[np.unique(digests, axis=0, return_index=True)[1]] = True
    mean_level = np.bincount(set_idx, token_levels, len(chunk)) / np.maximum(sizes, 1)

    shared_idx = np.flatnonzero((token_levels > 0) & is_first_copy[set_idx])
    shared_idx = shared_idx[
        np.argsort(set_idx[shared_idx] << 8 | token_levels[shared_idx], kind="stable")
    ]
    sig_set_idx, signature, max_partner_size = prefix_signatures(
        set_idx[shared_idx],
        hashes[shared_idx],
        token_levels[shared_idx],
        sizes,
        threshold_pct,
    )
    columns = {"doc_id": chunk["doc_id"], "size": sizes}
    columns["digest"] = pa.array(
        [digest.tobytes() for digest in digests], pa.binary(), mask=sizes == 0
    )
    columns["typicality"] = mean_level
    columns["shared"] = build_list_array(
        np.bincount(set_idx[shared_idx], minlength=len(chunk)),
        hashes[shared_idx].view(np.int64),
    )
    columns["signatures"] = build_struct_list_array(
        sig_set_idx, len(chunk), signature=signature, max_partner=max_partner_size
    )
    return pa.record_batch(columns)


def prefix_signatures(
    set_idx: np.ndarray,
    tokens: np.ndarray,
    levels: np.ndarray,
    sizes: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Compute set index, signature and maximum partner size arrays from each set's globally ordered shared tokens.

    Tokens are hash-partitioned and combined only within a partition, so a set has about as many signatures as
    tokens. The partition count depends on the set size. Two sets match at the smaller set's partition count, so
    signatures are generated for every count that a similar set of equal or smaller size can have.
    """
    min_partner_size = -(-sizes * threshold_pct // 100)
    max_bits = _partition_bits(sizes, threshold_pct)
    min_bits = _partition_bits(min_partner_size, threshold_pct)
    n_unshared = sizes - np.bincount(set_idx, minlength=len(sizes))
    batches = [np.empty((3, 0), np.int64)]
    for step in range((max_bits - min_bits).max() + 1):
        is_active = (max_bits - step >= min_bits)[set_idx]
        sig_set_idx = set_idx[is_active]
        n_bits = (max_bits - step)[set_idx[is_active]]
        k = np.where(
            n_bits < 0,
            1,
            1 + np.searchsorted(_CLASS_LEVELS, levels[is_active], side="right"),
        )
        partition = tokens[is_active].view(np.int64) & (1 << np.maximum(n_bits, 0)) - 1
        sig_set_idx, signature, coverage = _prefix_combinations(
            sig_set_idx,
            tokens[is_active],
            k,
            partition,
            sizes - min_partner_size - n_unshared,
        )
        max_overlap = sizes[sig_set_idx] - n_unshared[sig_set_idx] - coverage
        batches.append(
            [
                sig_set_idx,
                signature,
                max_overlap * (100 + threshold_pct) // threshold_pct
                - sizes[sig_set_idx],
            ]
        )
    signatures = np.hstack(batches)
    signatures = signatures[
        :, np.lexsort((-signatures[2], signatures[1], signatures[0]))
    ]
    return signatures[:, run_starts(signatures[0], signatures[1])]


def _partition_bits(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return log2 of the partition count, or -1 for sets so small that they use only single-token signatures.

    Pairs and triples make a partition's coverage three less than its token count. At this partition count, the total
    loss is at most half of the tokens beyond the standard prefix, so the extended prefix always fits in the set.
    """
    return (
        np.frexp(np.maximum(sizes * threshold_pct // 100 - 1, 0) // 6)[1].astype(
            np.int64
        )
        - 1
    )


def _prefix_combinations(
    set_idx: np.ndarray,
    tokens: np.ndarray,
    k: np.ndarray,
    partition: np.ndarray,
    max_differences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the k-combinations of each set's prefix, which ends once its coverage exceeds `max_differences`.

    Return each combination's set index and hash, and the coverage of the tokens preceding its last token.
    """
    group_key = set_idx << 32 | partition << 2 | k
    sort_order = np.argsort(group_key, kind="stable")
    rank_in_group = concat_ranges(0, run_lengths(run_starts(group_key[sort_order])))
    adds_coverage = np.zeros(len(tokens), bool)
    adds_coverage[sort_order] = rank_in_group >= k[sort_order] - 1
    cumulative_coverage = lengths_to_offsets(adds_coverage)
    coverage = (
        cumulative_coverage[:-1]
        - cumulative_coverage[np.searchsorted(set_idx, set_idx)]
    )

    # Build combinations backwards from the last token, extending with each earlier token in the group.
    first_pos = np.flatnonzero(
        (adds_coverage & (coverage <= max_differences[set_idx]))[sort_order]
    )
    last_idx = sort_order[first_pos]
    signature = tokens[sort_order[first_pos]]
    for size in range(1, len(_CLASS_LEVELS) + 1):
        is_partial = k[last_idx] > size
        fanout = np.where(is_partial, rank_in_group[first_pos], 1)
        last_idx = np.repeat(last_idx, fanout)
        signature = np.repeat(signature, fanout)
        is_partial = np.repeat(is_partial, fanout)
        first_pos = np.repeat(first_pos, fanout) - concat_ranges(1, fanout) * is_partial
        signature[is_partial] = (
            mix64(signature[is_partial]) + tokens[sort_order[first_pos[is_partial]]]
        )
    return set_idx[last_idx], signature.view(np.int64), coverage[last_idx]
