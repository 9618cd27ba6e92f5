"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window of words, so two
texts that share a window also share a fingerprint inside it. The fingerprints are joined, and each match is extended
word by word in both directions.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.llm.arrays import build_list_array, concat_ranges, build_struct_list_array
from gridheat.llm.spans import total_span_length, merge_spans, null_to_empty_array
from gridheat.llm.staging import broadcast_or_salted_join, checkpoint_result, workspace
from gridheat.llm.tables import (
    select_documents,
    map_texts,
    sanitized_text,
    wrap_rows_in_struct,
)
from gridheat.llm.words import ALPHANUMERIC, HashedWords, split_words

_FINGERPRINTS_SCHEMA = "array<struct<fingerprint bigint, window int, k int, at int, before array<bigint>, after array<bigint>>>"
# Cap the prefilter at 32 MiB. A denser bitmap passes more false positives to the join, but has no false negatives.
_MAX_PREFILTER_BITS = 2**28


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, k: int = 6
) -> DataFrame:
    """Report each document's overlap with the benchmark: `n_words`, matched word `spans`, `n_hit` and `item_ids`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it is part of
    an occurrence of `window_size` consecutive words from an item, or of an entire shorter item. `k` only trades
    fingerprint count against spurious candidate matches; it never changes the result.

    Texts are compared in full; null and empty texts have no words and match nothing. Documents with a null id are
    dropped, and duplicate documents produce duplicate rows. Rows with the same `item_id` count as one item. An item
    with a null id still matches words but is omitted from `item_ids`.
    """
    if not 1 <= k <= window_size:
        raise ValueError("k must be from 1 to the window's length")
    with workspace(docs.sparkSession, "decontamination") as materialize:
        item_fingerprints = materialize(_item_fingerprints(benchmark, window_size, k))
        doc_fingerprints = materialize(
            _document_fingerprints(select_documents(docs), item_fingerprints, k)
        )
        matches = materialize(
            _extend_matches(
                doc_fingerprints.select("doc_id", F.inline("prints")), item_fingerprints
            )
        )
        item_ids = matches.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        matches_by_doc = merge_spans(matches.drop("item_id").distinct()).join(
            item_ids, "doc_id"
        )
        report = doc_fingerprints.drop("prints").join(matches_by_doc, "doc_id", "left")
        spans = null_to_empty_array("spans")
        return checkpoint_result(
            report.select(
                "doc_id",
                "n_words",
                total_span_length(spans).alias("n_hit"),
                null_to_empty_array("item_ids"),
                spans,
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows that have a null id or any match from `find_contamination`, preserving all columns."""
    contaminated = (
        find_contamination(docs, benchmark, window_size, min(window_size, 6))
        .filter("n_hit > 0")
        .select("doc_id", "n_hit")
    )
    return (
        broadcast_or_salted_join(wrap_rows_in_struct(docs), contaminated, ["doc_id"])
        .filter(F.col("n_hit").isNull())
        .select("row.*")
    )


def _item_fingerprints(benchmark: DataFrame, window_size: int, k: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"], ALPHANUMERIC)
        item_window_sizes = np.minimum(words.counts, window_size)[words.owner]
        fingerprints = _compute_fingerprints(
            words,
            range(1, window_size + 1),
            k,
            lambda size, indices, _: item_window_sizes[indices] == size,
        )
        return pa.record_batch({"item_id": batch["item_id"], "prints": fingerprints})

    items = benchmark.select("item_id", sanitized_text().alias("text"))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, prints {_FINGERPRINTS_SCHEMA}"
    return (
        map_texts(items, fingerprint_batch, schema)
        .select("item_id", F.inline("prints"))
        .drop("at")
        .distinct()
    )


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, k: int
) -> DataFrame:
    """Return each document's word count and the fingerprints that pass a prefilter built from `item_fingerprints`."""
    n_fingerprints, window_sizes = item_fingerprints.agg(
        F.count("*"), F.collect_set("window")
    ).first()
    n_bits = min(_MAX_PREFILTER_BITS, 4096 << n_fingerprints.bit_length())
    prefilter = docs.sparkSession.sparkContext.broadcast(
        _build_prefilter(item_fingerprints, n_bits)
    )

    def may_match(_size: int, _indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (n_bits - 1)
        return (prefilter.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"], ALPHANUMERIC)
        fingerprints = _compute_fingerprints(words, window_sizes or [k], k, may_match)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": words.counts, "prints": fingerprints}
        )

    return map_texts(
        docs,
        fingerprint_batch,
        f"doc_id bigint, n_words bigint, prints {_FINGERPRINTS_SCHEMA}",
    )


def _build_prefilter(item_fingerprints: DataFrame, n_bits: int) -> np.ndarray:
    """Build a membership bitmap indexed by the low bits of each item fingerprint."""
    bit_indices = item_fingerprints.select(
        F.col("fingerprint").bitwiseAND(n_bits - 1).cast("int").alias("slot")
    )
    cells = (
        bit_indices.groupBy(F.expr("slot >> 6 AS cell"))
        .agg(F.expr("bit_or(1L << (slot & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _compute_fingerprints(
    words: HashedWords,
    window_sizes: Sequence[int],
    k: int,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.ListArray:
    """Return each text's fingerprints that satisfy `predicate`, for every window size.

    Each fingerprint includes the hashes of the context words that can share a window with it.
    """
    parts = []
    for size in window_sizes:
        gram_hashes = words.grams(min(k, size))
        indices = winnow(gram_hashes, words.room >= size, size - min(k, size) + 1)
        indices = indices[predicate(size, indices, gram_hashes[indices])]
        parts.append(
            [indices, np.full(len(indices), size), gram_hashes[indices].view(np.int64)]
        )
    selected = np.concatenate(parts, axis=1)
    indices, size, fingerprints = selected[:, np.argsort(selected[0], kind="stable")]
    gram_size = np.minimum(size, k)
    n_before = np.minimum(size - gram_size, words.position[indices])
    n_after = np.minimum(size, words.room[indices]) - gram_size
    word_hashes = words.hashes.view(np.int64)
    return build_struct_list_array(
        words.owner[indices],
        len(words.counts),
        fingerprint=fingerprints,
        window=size.astype(np.int32),
        k=gram_size.astype(np.int32),
        at=words.position[indices].astype(np.int32),
        before=build_list_array(
            n_before, word_hashes[-concat_ranges(1 - indices, n_before)]
        ),
        after=build_list_array(
            n_after, word_hashes[concat_ranges(indices + gram_size, n_after)]
        ),
    )


def winnow(hashes: np.ndarray, is_window_start: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of the minimum hash in each sliding window of `width` hashes, keeping all ties."""
    n_windows = max(len(hashes) - width + 1, 0)
    minima = hashes[:n_windows].copy()
    for i in range(1, width):
        np.minimum(minima, hashes[i : i + n_windows], out=minima)
    selected = np.zeros(len(hashes), bool)
    for i in range(width):
        selected[i : i + n_windows] |= is_window_start[:n_windows] & (
            hashes[i : i + n_windows] == minima
        )
    return np.flatnonzero(selected)


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprints, extend each match in both directions and keep spans at least one window long."""

    def common_prefix_length(column: str) -> Column:
        is_equal = F.zip_with(
            column,
            f"item_{column}",
            lambda left, right: F.coalesce(left == right, F.lit(False)),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    lookup = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    return (
        broadcast_or_salted_join(
            doc_fingerprints,
            lookup,
            ["fingerprint", "window", "k"],
            "inner",
            spread_by=["doc_id"],
        )
        .withColumns(
            {
                "start": F.col("at") - common_prefix_length("before"),
                "end": F.col("at") + F.col("k") + common_prefix_length("after"),
            }
        )
        .filter(F.col("end") - F.col("start") >= F.col("window"))
        .select("doc_id", "item_id", "start", "end")
    )
