"""Find duplicate word windows by shuffling one hash per window.

Any earlier occurrence proves that a window is a duplicate, so each task deduplicates locally and forwards only the
earliest occurrences for comparison. Even a passage in a third of all documents therefore creates no hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridheat.llm.arrays import (
    hash_to_bucket,
    mix64,
    run_lengths,
    run_starts,
    slice_text_batches,
)
from gridheat.llm.packing import pack, packed_schema, reduce_buckets, unpack
from gridheat.llm.staging import task_count
from gridheat.llm.tables import estimate_text_bytes, use_small_batches
from gridheat.llm.words import NON_SPACE, split_words

# Windows per section. Source documents are split into sections so that a long one can be spread across shards.
SECTION_SIZE = 512

_TASK_BYTES = 2**23
_WINDOW_COLUMNS = ("hash", "doc_id", "start")
_LINK_COLUMNS = ("doc_id", "start", "source_id", "source_start")


def find_recurring_runs(docs_df: DataFrame, window_size: int) -> DataFrame:
    """Find runs of `n_windows` windows at `doc_id`, `start` whose hashes match those at `source_id`, `source_start`.

    The source occurs earlier and lies within one section of `SECTION_SIZE` windows. Every window with an earlier
    occurrence belongs to a run. For contiguous runs from the same source section, `n_joined` holds the total window
    count on the first run and 0 on the rest.
    """
    n_buckets = task_count(
        docs_df.sparkSession, estimate_text_bytes(docs_df), _TASK_BYTES
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _TASK_BYTES):
            earliest, links = _link_to_earliest(_hash_windows(batch, window_size))
            # Bucket every window by its hash, even if resolved locally, so that none is lost when a retried task
            # reads its rows in a different order and resolves different windows.
            unresolved = pack(
                hash_to_bucket(earliest[0], n_buckets),
                **dict(zip(_WINDOW_COLUMNS, earliest, strict=True))
            )
            resolved = pack(
                hash_to_bucket(links[0], n_buckets),
                **dict(zip(_LINK_COLUMNS, links[1:], strict=True))
            )
            yield from pa.concat_tables(
                map(pa.table, (unresolved, resolved)), promote_options="default"
            ).to_batches()

    def pack_by_document(links: np.ndarray) -> pa.RecordBatch:
        return pack(
            hash_to_bucket(mix64(links[0]), n_buckets),
            **dict(zip(_LINK_COLUMNS, links, strict=True))
        )

    def compare_windows(loads: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        earliest = np.empty((len(_WINDOW_COLUMNS), 0), np.int64)
        for chunk in loads:
            unresolved, resolved = chunk.filter(chunk["hash"].is_valid()), chunk.filter(
                chunk["hash"].is_null()
            )
            earliest, links = _link_to_earliest(
                np.hstack(
                    [earliest, [unpack(unresolved, name) for name in _WINDOW_COLUMNS]]
                )
            )
            yield pack_by_document(
                np.hstack(
                    [links[1:], [unpack(resolved, name) for name in _LINK_COLUMNS]]
                )
            )

    use_small_batches(docs_df.sparkSession)
    hashed_df = docs_df.mapInArrow(hash_windows, packed_schema("hash", *_LINK_COLUMNS))
    links_df = reduce_buckets(
        hashed_df, n_buckets, compare_windows, packed_schema(*_LINK_COLUMNS)
    )
    schema = "doc_id bigint, start int, source_id bigint, source_start int, n_windows int, n_joined int"
    return reduce_buckets(links_df, n_buckets, _merge_links_into_runs, schema)


def _hash_windows(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    words = split_words(batch["text"], NON_SPACE, lower=False)
    is_full_window = words.room >= window_size
    doc_id = batch["doc_id"].to_numpy()[words.owner[is_full_window]]
    return np.stack(
        [
            words.grams(window_size)[is_full_window].view(np.int64),
            doc_id,
            words.position[is_full_window],
        ]
    )


def _link_to_earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest window per hash, and each later duplicate with the earliest one's position appended."""
    order = np.argsort(windows[0])
    group_sizes = run_lengths(run_starts(windows[0][order]))
    recurring_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    recurring_idx = recurring_idx[np.lexsort(windows[::-1, recurring_idx])]
    is_first = run_starts(windows[0][recurring_idx])
    duplicate_idx = recurring_idx[~is_first]
    source_idx = np.repeat(recurring_idx[is_first], run_lengths(is_first) - 1)
    links = np.vstack(
        [windows.take(duplicate_idx, axis=1), windows[1:].take(source_idx, axis=1)]
    )
    is_earliest = np.ones(windows.shape[1], bool)
    is_earliest[duplicate_idx] = False
    # Drop self-links: windows from a duplicate input row share their source's position, so are not later occurrences.
    return windows.compress(is_earliest, axis=1), links.compress(
        (links[1:3] != links[3:]).any(axis=0), axis=1
    )


def _merge_links_into_runs(loads: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive links into runs for one bucket of documents, which holds at most one link per word."""
    links = np.hstack(
        [[unpack(chunk, name) for name in _LINK_COLUMNS] for chunk in loads]
    )
    doc_id, start, source_id, source_start = links.take(
        np.lexsort(links[1::-1]), axis=1
    )
    link_idx = np.arange(len(start))
    is_run_start = run_starts(
        doc_id,
        source_id,
        start - link_idx,
        source_start - link_idx,
        source_start // SECTION_SIZE,
    )
    is_chain_start = run_starts(
        doc_id, source_id, start - link_idx, source_start // SECTION_SIZE
    )
    n_joined = np.zeros(len(start), np.int32)
    n_joined[is_chain_start] = run_lengths(is_chain_start)
    columns = [
        doc_id[is_run_start],
        start[is_run_start].astype(np.int32),
        source_id[is_run_start],
        source_start[is_run_start].astype(np.int32),
    ]
    counts = [run_lengths(is_run_start).astype(np.int32), n_joined[is_run_start]]
    yield pa.record_batch(
        [*columns, *counts], [*_LINK_COLUMNS, "n_windows", "n_joined"]
    )
