"""Fallback tokenization for the rare words too long for the lattice aggregation, such as a long line of dashes.

Spark arrays are immutable, so the aggregation copies its paths at every character. This module traverses the same
edges in a single pass, using one byte of memory per character, and produces the same token ids.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.llm.pieces import Vocabulary, iter_bpe_merges

_PAIR_CACHE_SIZE = 2**16


def segment_long_words(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of each `word`. Runs in time linear in the word length."""

    @F.arrow_udf("array<int>")
    def segment(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(_encode_word(text.as_py(), vocabulary)) for text in texts),
            pa.list_(pa.int32()),
        )

    return words_df.withColumn("ids", segment("word"))


def _encode_word(word: str, vocabulary: Vocabulary) -> Iterator[int]:
    start = 0
    for length in (
        _bpe_piece_lengths if vocabulary.by_merges else _unigram_piece_lengths
    )(word, vocabulary):
        piece = word[start : start + length]
        if piece in vocabulary.ids:
            yield vocabulary.ids[piece]
        else:
            yield from (vocabulary.first_byte_id + byte for byte in piece.encode())
        start += length


def _bpe_piece_lengths(word: str, vocabulary: Vocabulary) -> Iterable[int]:
    """Return the piece lengths of the unique path where BPE re-encodes each adjacent pair as the same two pieces."""
    ranks = vocabulary.ranks
    max_piece_length = vocabulary.longest

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_pair(left: str, right: str) -> bool:
        merges = [
            (start, end) for _, start, end in iter_bpe_merges(left + right, ranks)
        ]
        return (len(left), len(left + right)) in merges and not any(
            start < len(left) < end for start, end in merges
        )

    last_length = bytearray(len(word) + 1)
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(end - max_piece_length, 0), end - 1)
            if word[start:end] in ranks
        )
        valid_starts = (
            start
            for start in starts
            if is_valid_pair(word[start - last_length[start] : start], word[start:end])
        )
        last_length[end] = end - next(valid_starts, end - 1)

    lengths, end = bytearray(), len(word)
    while end:
        lengths.append(last_length[end])
        end -= last_length[end]
    return reversed(lengths)


def _unigram_piece_lengths(word: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Yield the piece lengths of the best unigram segmentation, using a backward Viterbi pass."""
    # Paths are ordered by cost, with ties broken by the end and length of the first multi-character piece.
    suffix_paths = deque([(0, len(word) + 1, 1)], vocabulary.longest)
    first_length = bytearray(len(word))
    for start in reversed(range(len(word))):
        candidates = [(suffix_paths[0], 1)]
        for length in range(2, len(suffix_paths) + 1):
            if (cost := vocabulary.costs.get(word[start : start + length])) is not None:
                candidates.append(
                    (
                        (cost + suffix_paths[length - 1][0], start + length, length),
                        length,
                    )
                )
        best_path, first_length[start] = min(candidates)
        suffix_paths.appendleft(best_path)

    start = 0
    while start < len(word):
        yield first_length[start]
        start += first_length[start]
