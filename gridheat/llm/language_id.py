"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of signs. An n-gram binds its letters: each vector is rotated by its position
and the results are multiplied. A text's profile bundles (sums) its n-grams, and a language's prototype bundles its
texts. A text is assigned the language whose prototype has the highest cosine similarity to its profile.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    build_list_array,
    mix64,
    parent_indices,
    run_starts,
    slice_text_batches,
)
from gridheat.llm.tables import map_texts, use_small_batches, sanitized_text

UNDETERMINED = "und"

_MAX_LANGUAGES = 4096
_NGRAM_SIZE = 3
_CODE_BITS = 21
_SPACE = 0
# The number of distinct n-grams whose vectors are in memory at once.
_NGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes: the sorted `languages`, with one row of `vectors` per language."""

    languages: list[str]
    vectors: np.ndarray


def train_prototypes(labelled: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Train one prototype per `lang` by bundling all of its `text` values.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time. Each task
    pre-aggregates its input, so only one vector per language is shuffled, regardless of language skew.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The number of dimensions must be a positive multiple of 64")

    def bundle_languages(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch["lang"].dictionary_encode()
        ngrams, text_indices = _extract_char_ngrams(batch["text"])
        vectors = _bundle(
            ngrams,
            languages.indices.to_numpy()[text_indices],
            len(languages.dictionary),
            dimensions,
        )
        sums = build_list_array(
            np.full(len(vectors), dimensions), vectors.astype(np.int64).ravel()
        )
        return pa.record_batch({"lang": languages.dictionary, "vector": sums})

    texts = labelled.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).where(F.col("lang").isNotNull())
    totals = (
        map_texts(texts, bundle_languages, "lang string, vector array<bigint>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "vector"
            )
        )
        .where(F.exists("vector", lambda total: total != 0))
    )
    rows = sorted(totals.take(_MAX_LANGUAGES + 1))
    if len(rows) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {_MAX_LANGUAGES} different values"
        )
    vectors = np.array([row.vector for row in rows], float).reshape(-1, dimensions)
    return Prototypes([row.lang for row in rows], vectors)


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred` and `score` (cosine similarity, from 0 to 1), replacing any existing columns with these names.

    Only `text` is read, without truncation. Every row gets a result, including duplicates. The result is `und` with
    score 0 if the text is null or has no letters, or if there are no prototypes. Ties go to the language that sorts
    first.
    """
    prediction = _predict_language(docs, prototypes)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, prototypes: Prototypes, min_score: float = 0.15
) -> DataFrame:
    """Return the rows, unchanged, for which `identify_language` predicts a language with at least `min_score`.

    A few sentences of a trained language score 0.5 or more. Other languages in the same alphabet and random letters
    score about 0.1, and so may a text of one or two words.
    """
    prediction = _predict_language(docs, prototypes)
    return docs.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, prototypes: Prototypes) -> Column:
    labels = [*prototypes.languages, UNDETERMINED]
    unit_vectors = prototypes.vectors / np.linalg.norm(
        prototypes.vectors, axis=1, keepdims=True
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(unit_vectors)

    def classify(texts: pa.Array) -> pa.StructArray:
        profiles = _bundle(
            *_extract_char_ngrams(texts), len(texts), broadcast_vectors.value.shape[1]
        ).astype(float)
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        # The last column is the `und` fallback, selected only if the profile is empty or there are no prototypes.
        cosines = np.einsum(
            "td,ld->tl", profiles, broadcast_vectors.value
        ) / np.maximum(norms, 1)
        cosines = np.hstack(
            [np.where(norms > 0, cosines, -3), np.full((len(texts), 1), -2)]
        )
        predicted_labels = pa.array(labels).take(cosines.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_labels, cosines.max(axis=1).clip(0, 1)], ["lang", "score"]
        )

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                classify(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    use_small_batches(docs.sparkSession)
    return predict(sanitized_text())


def _extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram as three packed code points, along with the index of its text.

    Letters are lowercased, runs of non-letters collapse to one space, and each text starts and ends with a space.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts.to_pylist()).encode("utf-32-le"),
        np.uint32,
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
    normalization_table = np.full(code_points.max() + 1, _SPACE, np.int32)
    for code_point in pd.unique(code_points):
        if chr(code_point).isalpha():
            normalization_table[code_point] = ord(chr(code_point).lower()[0])
    symbols = normalization_table[code_points]
    keep_mask = (symbols != _SPACE) | run_starts(symbols)
    keep_mask[offsets[:-1]] = True
    symbols = symbols[keep_mask].astype(np.int64)
    text_indices = parent_indices(np.add.reduceat(keep_mask, offsets[:-1]))
    in_same_text = text_indices[2:] == text_indices[:-2]
    return ((symbols[:-2] << _CODE_BITS | symbols[1:-1]) << _CODE_BITS | symbols[2:])[
        in_same_text
    ], text_indices[2:][in_same_text]


def _bundle(
    ngrams: np.ndarray, profile_indices: np.ndarray, n_profiles: int, dimensions: int
) -> np.ndarray:
    """Sum the n-gram vectors of each profile, as a matrix product of n-gram counts and n-gram vectors."""
    ngram_indices, distinct_ngrams = pd.factorize(ngrams)
    packed_pairs, counts = np.unique(
        ngram_indices << 32 | profile_indices, return_counts=True
    )
    ngram_indices = packed_pairs >> 32
    profile_indices = packed_pairs & 0xFFFFFFFF
    positions = np.arange(_NGRAM_SIZE)
    letters, letter_indices = np.unique(
        distinct_ngrams >> _CODE_BITS * positions[:, None] & 2**_CODE_BITS - 1,
        return_inverse=True,
    )
    rotated = [
        np.roll(_letter_vectors(letters, dimensions), position, axis=1)
        for position in positions
    ]

    bundles = np.zeros((n_profiles, dimensions), np.float32)
    for start in range(0, len(distinct_ngrams), _NGRAM_BATCH_SIZE):
        last, middle, first = (
            rotated[position][
                letter_indices[position, start : start + _NGRAM_BATCH_SIZE]
            ]
            for position in positions
        )
        batch_slice = slice(
            *np.searchsorted(ngram_indices, [start, start + _NGRAM_BATCH_SIZE])
        )
        row_indices, batch_profiles = pd.factorize(profile_indices[batch_slice])
        weights = np.zeros((len(batch_profiles), len(last)), np.float32)
        weights[row_indices, ngram_indices[batch_slice] - start] = counts[batch_slice]
        bundles[batch_profiles] += weights @ (first * middle * last).astype(np.float32)
    return bundles


def _letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return random sign vectors seeded only by the code point, so all tasks agree without a shared lookup table."""
    bits = mix64(
        mix64(code_points + 1)[:, None]
        + np.arange(dimensions // 64, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * 2 - 1
