"""Load a SentencePiece vocabulary and expose it as a lookup table for the lattice join."""

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from gridheat.sources.tables import create_local_df

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each path step is bit-packed into one integer. Merges sort by rank, end position and length, which matches the BPE
# merge order. Tokens sort after all merges and store their id in the lowest bits.
LENGTH_SHIFT = 24
END_SHIFT = 32
TOKEN = 2**62
_RANK_SHIFT = 42
_COST_UNIT = 2**32

_SPACE_MARK = "▁"
# Extra cost of an out-of-vocabulary character relative to the highest-cost piece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """The decoded bytes of each id (`surfaces`), the `ids` and `scores` of normal pieces, and the id of byte 0.

    Pieces are stored with plain spaces. Scores give the BPE merge order if `by_merges` is set, and are log
    probabilities otherwise.
    """

    surfaces: list[bytes]
    ids: Mapping[str, int]
    scores: Mapping[str, float]
    first_byte_id: int
    by_merges: bool

    @cached_property
    def longest(self) -> int:
        """The maximum piece length in characters."""
        return max(map(len, self.ids))

    @cached_property
    def ranks(self) -> dict[str, int]:
        """The BPE merge rank of each piece. Pieces with equal scores share a rank."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        return {piece: rank_by_score[score] for piece, score in self.scores.items()}

    @cached_property
    def costs(self) -> dict[str, int]:
        """The fixed-point unigram cost of each piece, relative to encoding its characters individually."""
        fallback_score = min(self.scores.values()) - _FALLBACK_PENALTY
        char_score_sums = {
            piece: sum(self.scores.get(char, fallback_score) for char in piece)
            for piece in self.ids
        }
        return {
            piece: round((char_score_sums[piece] - self.scores[piece]) * _COST_UNIT)
            for piece in self.ids
        }

    def piece_table(self, spark: SparkSession) -> DataFrame:
        """Return each multi-character `piece` and its `steps` (cost or merges, then token) for end position 0."""
        pieces = [piece for piece in self.ids if len(piece) > 1]
        if self.by_merges:
            merges_by_piece = {
                piece: _merge_steps(piece, self.ranks) for piece in pieces
            }
            steps_by_piece = {
                piece: merges
                for piece, merges in merges_by_piece.items()
                if len(merges) == len(piece) - 1
            }
        else:
            steps_by_piece = {piece: [self.costs[piece]] for piece in pieces}
        rows = [
            (piece, [*steps, TOKEN | len(piece) << LENGTH_SHIFT | self.ids[piece]])
            for piece, steps in steps_by_piece.items()
        ]
        return create_local_df(spark, rows, "piece string, steps array<bigint>")

    def bonds(self) -> np.ndarray:
        """Return a mask of byte pairs adjacent within a piece or character. Text can be split at any other pair."""
        pair_mask = np.zeros((256, 256), bool)
        pair_mask[:, 0x80:0xC0] = True
        for piece in self.ids:
            for pair in pairwise(piece.encode()):
                pair_mask[pair] = True
        return pair_mask


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model's vocabulary. The model must have byte fallback and only normalise by adding a leading space.

    Defaults to `DEFAULT_MODEL` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    first_byte_id = model.piece_to_id("<0x00>")
    if (
        not model.is_byte(first_byte_id)
        or model.normalize(" Ａ  b").replace(_SPACE_MARK, " ") != "  Ａ  b"
    ):
        raise ValueError(
            f"{path} lacks byte fallback or normalises text, so it cannot encode without loss"
        )
    surfaces, ids = [], {}
    for token_id in range(len(model)):
        if model.is_byte(token_id):
            surfaces.append(bytes([token_id - first_byte_id]))
        elif (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_unused(token_id)
        ):
            surfaces.append(b"")
        else:
            piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            surfaces.append(piece.encode())
            ids[piece] = token_id
    scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
    # BPE models store negated merge ranks as scores.
    return Vocabulary(
        surfaces,
        ids,
        scores,
        first_byte_id,
        all(score.is_integer() for score in scores.values()),
    )


def iter_bpe_merges(
    text: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the rank, start and end of each BPE merge. Intended for short texts of one or two pieces."""
    boundaries = list(range(len(text) + 1))
    while candidates := [
        (ranks[text[a:b]], a, b)
        for a, b in zip(boundaries, boundaries[2:], strict=False)
        if text[a:b] in ranks
    ]:
        rank, start, end = min(candidates)
        del boundaries[boundaries.index(start) + 1]
        yield rank, start, end


def _merge_steps(piece: str, ranks: Mapping[str, int]) -> list[int]:
    return [
        (rank << _RANK_SHIFT)
        + (end - len(piece) << END_SHIFT)
        + (end - start << LENGTH_SHIFT)
        for rank, start, end in iter_bpe_merges(piece, ranks)
    ]
