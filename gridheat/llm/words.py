"""Vectorized tokenization of texts into 64-bit word hashes, computed directly from their UTF-8 bytes.

Operators treat words and n-grams with equal hashes as equal. The collision probability is about 1 in 2^64
per comparison.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridheat.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

# Word character classes. Both include all non-ASCII characters, so they also work on raw bytes.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class HashedWords:
    """The flattened word `hashes` of a batch of texts, with the word `counts` per text."""

    hashes: np.ndarray
    counts: np.ndarray

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.position

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Results are only valid where `room` is at least `n`."""
        ngram_hashes = self.hashes + np.uint64(n)
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-offset] += self.hashes[offset:]
        return mix64(ngram_hashes)


def split_words(texts: pa.Array, char_class: str, lower: bool = True) -> HashedWords:
    """Hash each maximal run of `char_class` as a word, optionally lowercasing A-Z. Null texts yield no words."""
    data, text_offsets = concat_text_bytes(texts)
    class_table = bytes(bool(re.match(char_class, chr(byte))) for byte in range(256))
    is_word_byte = np.frombuffer(data.translate(class_table) + b"\0", bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    hashes = hash_spans(data.lower() if lower else data, starts, ends - starts)
    return HashedWords(hashes, np.diff(np.searchsorted(starts, text_offsets)))


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each prefixed with a space, and return the bytes and offsets of the prefixed texts."""
    raw = texts.fill_null("").cast(pa.large_binary())
    return b" ".join([b"", *raw.to_numpy(zero_copy_only=False)]), lengths_to_offsets(
        pc.binary_length(raw).to_numpy() + 1
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of `data`, reading eight bytes at a time."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, n_extra)
    offset = 8 * concat_ranges(1, n_extra)
    extra_blocks = (
        blocks[starts[span_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(extra_blocks) + offset.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_extra)[:-1],
    )
    return hashes
