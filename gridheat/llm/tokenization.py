"""Encode texts as SentencePiece token ids and decode them back.

Texts are split into words at boundaries no piece can span, so `lattice` segments each distinct word only once.
The ids of frequent words are broadcast, up to the size limit. The remaining words are looked up with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    parent_indices,
    concat_ranges,
    slice_text_batches,
)
from gridheat.llm.lattice import segment_words
from gridheat.llm.long_words import segment_long_words
from gridheat.llm.pieces import Vocabulary
from gridheat.llm.staging import (
    CheckpointFn,
    broadcast_or_salted_join,
    checkpoint_result,
    split_by_count,
    task_count,
    workspace,
)
from gridheat.llm.tables import select_documents, map_texts
from gridheat.llm.words import hash_spans, concat_text_bytes

# The lattice fold is quadratic in word length, so longer words use `long_words`, which produces the same ids.
_FOLDED_BYTES = 256
_COUNTING_BYTES = 2**23
_LATTICE_BYTES = 2**18
_ID_BATCH_SIZE = 2**20
_WORD_END = -1


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each full text as `ids`, without control tokens, and flag whether they decode back to it (`round_trip`).

    The ids match SentencePiece, except that a literal U+2581 is encoded as bytes rather than treated as a space, so
    that it round-trips. Ties between unigram paths go to the one whose longer pieces end first. Null and empty texts
    produce no ids, rows with a null id are dropped, and duplicate rows get the same result.
    """
    joinable_pairs = vocabulary.bonds()
    decode_table = _build_decode_table(vocabulary)
    texts = select_documents(docs, F.xxhash64("text").alias("text_hash"))
    with workspace(docs.sparkSession, "tokenization") as materialize:
        # Most distinct words occur once and are needed by only one task, so exclude them from the broadcast.
        head, tail = split_by_count(
            _build_word_dictionary(texts, vocabulary, joinable_pairs, materialize),
            "word",
            "ids",
            min_count=2,
        )
        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            vars(_FrequentWords.of(head))
        )
        if tail is None:
            texts = texts.withColumn("rare_ids", F.array().cast("array<int>"))
        else:
            texts = broadcast_or_salted_join(
                texts,
                checkpoint_result(
                    _lookup_rare_word_ids(
                        texts, tail, frequent_bc, joinable_pairs, materialize
                    )
                ),
                ["doc_id", "text_hash"],
            )

    def encode(
        batch: pa.RecordBatch, words: pa.ListArray, lookup_idx: np.ndarray
    ) -> pa.RecordBatch:
        rare_ids = batch["rare_ids"].flatten().to_numpy()
        ids = _assemble_token_ids(
            words.offsets.to_numpy(),
            lookup_idx,
            _FrequentWords(**frequent_bc.value),
            rare_ids,
        )
        round_trip = pc.equal(
            _decode_to_bytes(ids, decode_table), batch["text"].cast(pa.binary())
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
        )

    return _map_words(
        texts,
        encode,
        "doc_id bigint, ids array<int>, round_trip boolean",
        frequent_bc,
        joinable_pairs,
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    A null array is treated as empty. Control, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_table = _build_decode_table(vocabulary)

    @F.arrow_udf("binary")
    def decode(sequences: pa.Array) -> pa.Array:
        step = len(sequences) * _ID_BATCH_SIZE // (len(sequences.values) + 1) + 1
        return pa.concat_arrays(
            [
                _decode_to_bytes(sequences[i : i + step], decode_table)
                for i in range(0, len(sequences), step)
            ]
        )

    column = F.col(ids) if isinstance(ids, str) else ids
    return F.make_valid_utf8(decode(column.cast("array<int>")).cast("string"))


def pretokenize(texts: pa.Array, joinable_pairs: np.ndarray) -> pa.ListArray:
    """Prefix each non-empty text with a space and split it between adjacent bytes that no piece can span."""
    has_text = pc.binary_length(texts).to_numpy() > 0
    data, text_offsets = concat_text_bytes(texts.filter(has_text))
    raw = np.frombuffer(data, np.uint8)
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = ~joinable_pairs.ravel()[
        raw[:-1].astype(np.uint16) << 8 | raw[1:]
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    counts = np.zeros(len(texts), np.int64)
    counts[has_text] = np.diff(np.searchsorted(word_offsets, text_offsets))
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )
    return build_list_array(counts, words)


def _build_decode_table(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Build an id-to-bytes lookup table with a trailing empty entry for out-of-range ids."""
    return pa.array([*vocabulary.surfaces, b""])


def _decode_to_bytes(
    sequences: pa.ListArray, decode_table: pa.BinaryArray
) -> pa.BinaryArray:
    """Decode each id sequence to bytes, stripping the leading space added during encoding."""
    ids = sequences.flatten().fill_null(-1).to_numpy()
    pieces = decode_table.take(np.minimum(ids.view(np.uint32), len(decode_table) - 1))
    decoded = pc.binary_join(
        build_list_array(sequences.value_lengths().fill_null(0).to_numpy(), pieces), b""
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )


@dataclass(frozen=True)
class _FrequentWords:
    """Lookup table of word `hashes`, their flattened token `ids`, and each word's offsets into them (`bounds`)."""

    hashes: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, dictionary: pa.Table) -> "_FrequentWords":
        ids = dictionary["ids"].combine_chunks()
        hashes = np.concatenate(
            [
                np.empty(0, np.uint64),
                *map(_hash_words, filter(len, dictionary["word"].chunks)),
            ]
        )
        return cls(
            hashes,
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy()).astype(np.int32),
        )


def _hash_words(words: pa.StringArray) -> np.ndarray:
    _, offsets_buffer, data = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        words.offset : words.offset + len(words) + 1
    ].astype(np.int64)
    return hash_spans(data.to_pybytes(), offsets[:-1], np.diff(offsets))


def _build_word_dictionary(
    texts: DataFrame,
    vocabulary: Vocabulary,
    joinable_pairs: np.ndarray,
    materialize: CheckpointFn,
) -> DataFrame:
    """Return each distinct `word` in the texts with its `count` and token `ids`."""

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            pretokenize(batch["text"], joinable_pairs).values.value_counts().flatten(),
            ["word", "count"],
        )

    partial_counts = map_texts(
        texts.select("text"), count_words, "word string, count bigint", _COUNTING_BYTES
    )
    words = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    word_bytes = F.octet_length("word")
    length_filters = word_bytes <= _FOLDED_BYTES, word_bytes > _FOLDED_BYTES
    byte_totals = words.agg(
        *(F.sum(F.when(condition, word_bytes)) for condition in length_filters)
    ).first()
    short_words, long_words = (
        words.where(condition).repartition(
            task_count(texts.sparkSession, total_bytes or 0, _LATTICE_BYTES), "word"
        )
        for condition, total_bytes in zip(length_filters, byte_totals, strict=True)
    )
    return materialize(
        segment_words(short_words, vocabulary).union(
            segment_long_words(long_words, vocabulary)
        )
    )


def _map_words(
    texts: DataFrame,
    kernel: Callable[[pa.RecordBatch, pa.ListArray, np.ndarray], pa.RecordBatch],
    schema: str,
    frequent_bc: Broadcast,
    joinable_pairs: np.ndarray,
) -> DataFrame:
    """Apply `kernel` to each text batch, its words, and their indices in the frequent-word table (-1 if absent)."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_index = pd.Index(frequent_bc.value["hashes"])
        for batch in slice_text_batches(batches):
            words = pretokenize(batch["text"], joinable_pairs)
            yield kernel(
                batch, words, hash_index.get_indexer(_hash_words(words.values))
            )

    return texts.mapInArrow(process_batches, schema)


def _lookup_rare_word_ids(
    texts: DataFrame,
    tail: DataFrame,
    frequent_bc: Broadcast,
    joinable_pairs: np.ndarray,
    materialize: CheckpointFn,
) -> DataFrame:
    """Return the token ids of each text's non-broadcast words in order, with `_WORD_END` after each word."""

    def extract_rare_words(
        batch: pa.RecordBatch, words: pa.ListArray, lookup_idx: np.ndarray
    ) -> pa.RecordBatch:
        n_rare = np.diff(lengths_to_offsets(lookup_idx < 0)[words.offsets.to_numpy()])
        keys = batch.drop_columns("text").take(parent_indices(n_rare))
        return keys.append_column("place", concat_ranges(0, n_rare)).append_column(
            "word", words.values.filter(lookup_idx < 0)
        )

    schema = "doc_id bigint, text_hash bigint, place bigint, word string"
    rare_words = materialize(
        _map_words(
            texts.select("doc_id", "text_hash", "text"),
            extract_rare_words,
            schema,
            frequent_bc,
            joinable_pairs,
        )
    )
    # These words are all in the tail, so there are no hot keys. Deduplication reuses the join's shuffle.
    encoded = rare_words.repartition("word").distinct().join(tail, "word")
    sorted_words = F.sort_array(
        F.collect_list(F.struct("place", F.array_append("ids", _WORD_END).alias("ids")))
    )
    return encoded.groupBy("doc_id", "text_hash").agg(
        F.flatten(sorted_words["ids"]).alias("rare_ids")
    )


def _assemble_token_ids(
    text_offsets: np.ndarray,
    lookup_idx: np.ndarray,
    frequent_words: _FrequentWords,
    rare_ids: np.ndarray,
) -> pa.ListArray:
    """Each text's ids, from those of its frequent words and the next of `rare_ids` for each other word."""
    is_frequent = lookup_idx >= 0
    is_word_end = rare_ids == _WORD_END
    starts = frequent_words.bounds[lookup_idx[is_frequent]]
    lengths = np.zeros(len(lookup_idx), np.int64)
    lengths[is_frequent] = frequent_words.bounds[lookup_idx[is_frequent] + 1] - starts
    lengths[~is_frequent] = np.diff(np.flatnonzero(is_word_end), prepend=-1) - 1
    frequent_id_mask = np.repeat(is_frequent, lengths)
    ids = np.empty(len(frequent_id_mask), np.int32)
    ids[frequent_id_mask] = frequent_words.ids[
        concat_ranges(starts, lengths[is_frequent])
    ]
    ids[~frequent_id_mask] = rare_ids[~is_word_end]
    return build_list_array(np.diff(lengths_to_offsets(lengths)[text_offsets]), ids)
