"""NumPy and Arrow helpers for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def hash_to_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map each hash to one of `n_buckets` equal-width ranges, preserving sort order."""
    return (
        ((hashes.view(np.uint64) >> 32) * np.asarray(n_buckets, np.uint64)) >> 32
    ).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first row and wherever any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_lengths(start_mask: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask from `run_starts`."""
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Many times faster than the hash-based `np.unique` for 64-bit keys."""
    values = np.sort(values)
    return values[run_starts(values)]


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split flat values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def build_struct_list_array(
    list_indices: np.ndarray, n_lists: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build Arrow lists of structs from the given fields. Rows must be sorted by `list_indices`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return build_list_array(np.bincount(list_indices, minlength=n_lists), structs)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `target_bytes` of `text` to bound memory usage. Texts are never split."""
    for batch in batches:
        # Apply a minimum size to short and empty texts to account for per-row overhead.
        sizes = np.maximum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), 512)
        start_mask = run_starts(lengths_to_offsets(sizes)[:-1] // target_bytes)
        for start, length in zip(
            np.flatnonzero(start_mask), run_lengths(start_mask), strict=True
        ):
            yield batch.slice(start, length)
