"""An n-gram language model whose counts live in a log-frequency Bloom filter, and scoring texts with it.

Every n-gram of the training texts is counted; none is pruned. The filter is built in shards and broadcast to the
workers if it measures small enough. A larger one stays in its shards and the probes travel to it, with equal results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.llm.arrays import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    build_list_array,
    mix64,
    sorted_distinct,
)
from gridheat.llm.bloom import (
    EMPTY_SHARD,
    FrequencyFilter,
    build_shard,
    levels_to_counts,
    key_in_shard,
)
from gridheat.llm.packing import (
    map_buckets,
    pack,
    packed_schema,
    reduce_buckets,
    unpack,
)
from gridheat.llm.routing import RESPONSE_SCHEMA, scatter_gather, build_responses
from gridheat.llm.staging import (
    broadcast_or_salted_join,
    checkpoint_result,
    split_by_count,
    task_count,
)
from gridheat.llm.tables import (
    select_documents,
    map_texts,
    estimate_text_bytes,
    sanitized_text,
)
from gridheat.llm.words import NON_SPACE, HashedWords, split_words

_SHARD_BYTES = 2**23
_SLICE_BYTES = 2**21
_END_TOKEN_HASH = GOLDEN_GAMMA
# Added to every token count so that unseen tokens have a nonzero probability.
_SMOOTHING_PSEUDOCOUNT = 0.1
# Upper bound on a history's interpolation weight. A history seen `_HALF_WEIGHT_COUNT` times gets half of it.
_MAX_INTERPOLATION_WEIGHT = 0.7
_HALF_WEIGHT_COUNT = 100
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double, rare array<bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """The filter's `shards` (`bucket`, `cells`) in order, the exact `vocabulary` (`key`, `count`), and their sizes."""

    order: int
    shards: DataFrame
    vocabulary: DataFrame
    n_shards: int
    filter_bytes: int
    n_tokens: int
    n_distinct: int


def train_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train a model by counting the n-grams up to `order` in every `text`.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token per text, which also serves
    as the history of the first word. Null is treated as an empty text, and duplicate rows are counted each time.
    """
    texts = docs.select(sanitized_text().alias("text"))
    n_shards = estimate_text_bytes(texts) * max(order - 1, 1) // _SHARD_BYTES + 1

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(
            _NGrams(batch["text"], order).all_keys(), return_counts=True
        )
        return pack(hash_to_bucket(keys, n_shards), key=keys, count=counts)

    partial_counts = map_texts(
        texts, count_ngrams, packed_schema("key", "count"), _SHARD_BYTES
    )
    schema = "bucket int, cells binary, key array<bigint>, count array<bigint>"
    shard_rows = checkpoint_result(
        reduce_buckets(partial_counts, n_shards, _build_shard, schema)
    )
    n_tokens = F.aggregate(
        "count", F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    totals = shard_rows.agg(
        F.sum(F.length("cells")), F.sum(n_tokens), F.sum(F.size("key"))
    ).first()
    shards = shard_rows.select("bucket", "cells")
    vocabulary = shard_rows.select(F.inline(F.arrays_zip("key", "count")))
    return LanguageModel(
        order, shards, vocabulary, n_shards, *(total or 0 for total in totals)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 2**27
) -> DataFrame:
    """Return each document's `n_tokens`, in-vocabulary token count (`n_known`), and two log10 probabilities.

    `score` interpolates all orders, with counts read from the filter. `unigram_score` is a baseline that uses exact
    token counts with additive smoothing of 0.1. `broadcast_bytes` is the maximum filter size to broadcast.

    Texts are not truncated; a null or empty text is just the end token. Rows with a null id are dropped, and
    duplicate rows get the same result. A model trained on empty input gives every text probability 1.
    """
    sc = docs.sparkSession.sparkContext
    order = model.order
    smoothed_total = model.n_tokens + _SMOOTHING_PSEUDOCOUNT * (model.n_distinct + 1)
    frequent_vocab, rare_vocab = _broadcast_frequent(model.vocabulary)
    emit_rare_tokens = rare_vocab is not None

    def score(
        batch: pa.RecordBatch, ngrams: _NGrams, levels: np.ndarray
    ) -> pa.RecordBatch:
        return _score_batch(
            batch["doc_id"],
            ngrams,
            levels,
            *frequent_vocab.value,
            smoothed_total,
            emit_rare_tokens,
        )

    if model.filter_bytes <= broadcast_bytes:
        broadcast_filter = sc.broadcast(
            vars(FrequencyFilter.from_shards(_fetch_shards(model)))
        )

        def probe_and_score(batch: pa.RecordBatch) -> pa.RecordBatch:
            ngrams = _NGrams(batch["text"], order)
            return score(
                batch,
                ngrams,
                FrequencyFilter(**broadcast_filter.value).levels(
                    sorted_distinct(ngrams.all_keys())
                ),
            )

        scored = map_texts(
            select_documents(docs), probe_and_score, _SCORE_SCHEMA, _SLICE_BYTES
        )
    else:
        n_shards = model.n_shards

        def build_requests(chunk: pa.RecordBatch) -> pa.RecordBatch:
            keys = sorted_distinct(_NGrams(chunk["text"], order).all_keys())
            return pack(hash_to_bucket(keys, n_shards), key=key_in_shard(keys))

        scored = scatter_gather(
            select_documents(docs),
            task_count(
                docs.sparkSession, estimate_text_bytes(docs) * order, _SHARD_BYTES
            ),
            build_requests,
            packed_schema("key"),
            answer=lambda requests: _probe_shards(requests, model),
            conclude=lambda chunk, levels: score(
                chunk, _NGrams(chunk["text"], order), levels
            ),
            schema=_SCORE_SCHEMA,
        )
    return (
        scored.drop("rare")
        if rare_vocab is None
        else _adjust_for_rare_tokens(checkpoint_result(scored), rare_vocab)
    )


class _NGrams:
    """A batch's `tokens` and, per order, the `keys` of the n-grams ending at each token and a validity mask (`fits`)."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = split_words(texts, NON_SPACE)
        self.tokens = HashedWords(
            np.insert(words.hashes, np.cumsum(words.counts), _END_TOKEN_HASH),
            words.counts + 1,
        )
        # The lowest bit distinguishes unigrams from longer n-grams. `np.roll` also puts an end token before the first text.
        self.keys = [self.tokens.hashes | 1]
        for _ in range(1, order):
            self.keys.append(
                mix64(np.roll(self.keys[-1], 1) * GOLDEN_GAMMA + self.keys[0])
                & ~np.uint64(1)
            )
        self.fits = [
            self.tokens.position >= history_length - 1
            for history_length in range(order)
        ]

    def all_keys(self) -> np.ndarray:
        return np.concatenate(
            [keys[mask] for keys, mask in zip(self.keys, self.fits, strict=True)]
        )


def _build_shard(loads: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    keys, counts, bucket = np.empty(0, np.int64), np.empty(0), None
    for chunk in loads:
        keys, inverse = np.unique(
            np.append(keys, unpack(chunk, "key")), return_inverse=True
        )
        counts, bucket = (
            np.bincount(inverse, np.append(counts, unpack(chunk, "count"))),
            chunk["bucket"][0],
        )
    is_unigram = keys & 1 == 1
    unigram_columns = [
        build_list_array([is_unigram.sum()], column[is_unigram].astype(np.int64))
        for column in (keys, counts)
    ]
    yield pa.record_batch(
        [[bucket], [build_shard(keys, counts)], *unigram_columns],
        ["bucket", "cells", "key", "count"],
    )


def _broadcast_frequent(vocabulary: DataFrame) -> tuple[Broadcast, DataFrame | None]:
    """Broadcast the sorted keys and counts of as many frequent tokens as fit. Also return the remainder, if any."""
    frequent_vocab, rare_vocab = split_by_count(vocabulary, "key", "count")
    # NumPy releases freed memory immediately. Arrow's pool would still hold it while the filter is fetched.
    keys, counts = (
        np.concatenate([np.empty(0, np.int64), *column.chunks])
        for column in frequent_vocab.columns
    )
    counts = counts[np.argsort(keys)]
    keys.sort()
    return vocabulary.sparkSession.sparkContext.broadcast([keys, counts]), rare_vocab


def _fetch_shards(model: LanguageModel) -> Iterator[bytes]:
    """Yield each shard's cells in order, so that only one shard is transferred to the driver at a time."""
    next_bucket = 0
    for bucket, cells in model.shards.toLocalIterator(prefetchPartitions=True):
        yield from [*[EMPTY_SHARD] * (bucket - next_bucket), cells]
        next_bucket = bucket + 1
    yield from [EMPTY_SHARD] * (model.n_shards - next_bucket)


def _probe_shards(requests: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up packed keys in their shard's partition. The shard sorts first, so any number of requests can be streamed."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = FrequencyFilter.from_shards([EMPTY_SHARD])
        for rows in map(pa.table, batches):
            if cells := rows["cells"].drop_null().to_pylist():
                shard = FrequencyFilter.from_shards(cells)
            request_rows = rows.filter(rows["cells"].is_null())
            yield from build_responses(
                request_rows, shard.levels(unpack(request_rows, "key"))
            ).to_batches()

    requests_and_shards = requests.unionByName(model.shards, allowMissingColumns=True)
    return map_buckets(
        requests_and_shards,
        model.n_shards,
        probe,
        RESPONSE_SCHEMA,
        F.col("cells").isNull(),
    )


def _score_batch(
    doc_ids: pa.Array,
    ngrams: _NGrams,
    levels: np.ndarray,
    frequent_keys: np.ndarray,
    frequent_counts: np.ndarray,
    smoothed_total: float,
    emit_rare_tokens: bool,
) -> pa.RecordBatch:
    """Score texts from the filter's `levels` of their sorted, distinct keys, and the counts of frequent tokens."""
    distinct_keys, inverse = np.unique(ngrams.all_keys(), return_inverse=True)
    counts_by_order = np.split(
        levels_to_counts(levels)[inverse],
        np.cumsum([mask.sum() for mask in ngrams.fits])[:-1],
    )
    text_indices = ngrams.tokens.owner
    n_texts = len(doc_ids)

    unigram_indices = np.flatnonzero(distinct_keys & 1 == 1)
    unigram_keys = distinct_keys[unigram_indices].view(np.int64)
    left = np.searchsorted(frequent_keys, unigram_keys)
    right = np.searchsorted(frequent_keys, unigram_keys, side="right")
    exact_counts = np.zeros(len(distinct_keys))
    exact_counts[unigram_indices[right > left]] = frequent_counts[left[right > left]]
    exact_counts = exact_counts[inverse[: len(text_indices)]]
    is_rare = (exact_counts == 0) & emit_rare_tokens

    columns = {"doc_id": doc_ids, "n_tokens": ngrams.tokens.counts}
    columns["n_known"] = np.bincount(text_indices[exact_counts > 0], minlength=n_texts)
    columns["unigram_score"] = np.bincount(
        text_indices, np.log10((exact_counts + _SMOOTHING_PSEUDOCOUNT) / smoothed_total)
    )
    columns["score"] = np.bincount(
        text_indices,
        np.log10(_interpolate(counts_by_order, ngrams.fits, smoothed_total)),
    )
    columns["rare"] = build_list_array(
        np.bincount(text_indices[is_rare], minlength=n_texts),
        ngrams.keys[0][is_rare].view(np.int64),
    )
    return pa.record_batch(columns)


def _interpolate(
    counts_by_order: list[np.ndarray],
    masks_by_order: list[np.ndarray],
    smoothed_total: float,
) -> np.ndarray:
    """Return each token's probability, interpolating each order with the next lower one, weighted by history count."""
    lower_order_counts = counts_by_order[0]
    probability = np.minimum(
        (lower_order_counts + _SMOOTHING_PSEUDOCOUNT) / smoothed_total, 1
    )
    for estimated_counts, mask in zip(
        counts_by_order[1:], masks_by_order[1:], strict=True
    ):
        history_counts = np.roll(lower_order_counts, 1) * mask
        counts = np.zeros(len(mask))
        # An n-gram cannot be more frequent than its parts. This cap corrects many of the filter's false positives.
        counts[mask] = np.minimum(
            estimated_counts, np.minimum(history_counts, lower_order_counts)[mask]
        )
        weight = (
            _MAX_INTERPOLATION_WEIGHT
            * history_counts
            / (history_counts + _HALF_WEIGHT_COUNT)
        )
        probability = (
            weight * counts / np.maximum(history_counts, 1) + (1 - weight) * probability
        )
        lower_order_counts = counts
    return probability


def _adjust_for_rare_tokens(scored: DataFrame, rare_vocab: DataFrame) -> DataFrame:
    """Correct `n_known` and `unigram_score` for tokens scored as unknown because they appear only in `rare_vocab`."""
    rare_tokens = scored.select(
        "doc_id", F.posexplode("rare").alias("place", "key")
    ).distinct()
    gain = F.sum(F.log10(1 + F.col("count") / _SMOOTHING_PSEUDOCOUNT)).alias("gain")
    adjustments = (
        broadcast_or_salted_join(rare_tokens, rare_vocab, ["key"], "inner", ["doc_id"])
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rare"), gain)
    )
    return (
        scored.drop("rare")
        .join(adjustments, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(n_rare, 0) AS n_known",
            "unigram_score + coalesce(gain, 0) AS unigram_score",
            "score",
        )
    )
