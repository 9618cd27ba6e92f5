"""Subword segmentation on a relational lattice, using only built-in Spark functions.

A word's substrings are joined to the piece table, the resulting edges are grouped by word, and a Viterbi fold picks
the best path. For a unigram model that is the minimum-cost path. For a BPE model, each path implies a set of merges.
BPE always applies the highest-priority merge available, so its result is the path whose sorted merges are
lexicographically smallest. The same fold therefore produces the exact ids for both model types.

A path is encoded as an integer array: its cost or its merges, followed by its tokens. The smaller array is the better
path. Costs are relative to encoding a piece character by character, so single-character edges have zero cost. These
edges exist in every lattice and stay implicit; characters not covered by the best path get their ids at the end.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.llm.pieces import END_SHIFT, LENGTH_SHIFT, TOKEN, Vocabulary
from gridheat.llm.staging import broadcast_or_salted_join


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token `ids` of each distinct `word` of 1 to 1000 characters. Rows partitioned by word are not shuffled."""
    end = F.col("end")
    length = F.col("length")
    max_piece_length = vocabulary.longest
    substrings = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS end")
        .selectExpr(
            "*",
            f"explode(sequence(least(end, 2), least(end, {max_piece_length}))) AS length",
        )
        .withColumn("piece", F.substring("word", end - length + 1, length))
    )
    pieces = broadcast_or_salted_join(
        substrings,
        vocabulary.piece_table(words.sparkSession),
        ["piece"],
        spread_by=["word"],
    )
    edge = F.when(
        F.col("steps").isNotNull(),
        F.struct(_offset(end).alias("offset"), "length", "steps"),
    )
    # Keep the first character's row so that words without edges are not dropped.
    edges = pieces.filter("steps IS NOT NULL OR end = 1")
    lattice = edges.groupBy(*words.columns).agg(F.collect_list(edge).alias("edges"))
    segmented = lattice.withColumn(
        "tokens", F.filter(_best_path(vocabulary), lambda step: step >= TOKEN)
    )
    return segmented.select(*words.columns, _path_to_ids(vocabulary).alias("ids"))


def _offset(end: Column) -> Column:
    """Return the offset to add to a packed step to set its end position to `end`."""
    return F.shiftleft(end.cast("bigint"), END_SHIFT)


def _best_path(vocabulary: Vocabulary) -> Column:
    """Run Viterbi over the word's characters, accumulating the best path to each position in reverse order."""
    extend_path = _add_merges if vocabulary.by_merges else _add_cost

    def advance(best_paths: Column, offset: Column) -> Column:
        def relax_edge(path: Column, edge: Column) -> Column:
            return F.least(
                path,
                extend_path(
                    F.element_at(best_paths, edge["length"]), edge["steps"], offset
                ),
            )

        return F.array_prepend(
            best_paths,
            F.aggregate(
                F.filter("edges", lambda e: e["offset"] == offset),
                best_paths[0],
                relax_edge,
            ),
        )

    # Every path ends with a sentinel token just past the word, so that an extended path sorts before its prefix.
    sentinel = _offset(F.length("word") + 1) + (TOKEN | 1 << LENGTH_SHIFT)
    initial_path = (
        F.array(sentinel) if vocabulary.by_merges else F.array(F.lit(0), sentinel)
    )
    offsets = F.sequence(
        _offset(F.lit(1)), _offset(F.length("word")), _offset(F.lit(1))
    )
    return F.aggregate(offsets, F.array(initial_path), advance)[0]


def _add_merges(path: Column, steps: Column, offset: Column) -> Column:
    return F.sort_array(
        F.aggregate(steps, path, lambda acc, step: F.array_append(acc, step + offset))
    )


def _add_cost(path: Column, steps: Column, offset: Column) -> Column:
    return F.sort_array(
        F.concat(
            F.array(path[0] + steps[0], steps[1] + offset),
            F.slice(path, 2, F.size(path)),
        )
    )


def _path_to_ids(vocabulary: Vocabulary) -> Column:
    """Convert a path's `tokens` to ids, filling the gap before each token with single-character ids."""

    def get_end_position(token: Column) -> Column:
        return F.shiftright(token - TOKEN, END_SHIFT).cast("int")

    def encode_gap_and_token(token: Column, index: Column) -> Column:
        previous_end = F.coalesce(
            get_end_position(F.get("tokens", index - 1)), F.lit(0)
        )
        start = get_end_position(token) - F.shiftright(token, LENGTH_SHIFT).bitwiseAND(
            0xFF
        ).cast("int")
        gap_positions = F.sequence(previous_end + 1, start)
        char_ids = F.flatten(
            F.transform(
                gap_positions,
                lambda position: _character_ids(
                    F.substring("word", position, 1), vocabulary
                ),
            )
        )
        gap_ids = F.when(previous_end < start, char_ids).otherwise(F.array())
        token_id = token.bitwiseAND(2**LENGTH_SHIFT - 1).cast("int")
        return F.when(
            index < F.size("tokens") - 1, F.array_append(gap_ids, token_id)
        ).otherwise(gap_ids)

    return F.flatten(F.transform("tokens", encode_gap_and_token))


def _character_ids(character: Column, vocabulary: Vocabulary) -> Column:
    """Return a character's id, falling back to its byte ids if it is not in the vocabulary."""
    alphabet = {
        piece: piece_id for piece, piece_id in vocabulary.ids.items() if len(piece) == 1
    }
    ids = F.from_json(
        F.lit(json.dumps([[piece_id] for piece_id in alphabet.values()])),
        "array<array<int>>",
    )
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    byte_ids = F.transform(
        hex_bytes,
        lambda hex_byte: F.conv(hex_byte, 16, 10).cast("int")
        + vocabulary.first_byte_id,
    )
    return F.coalesce(
        F.get(ids, F.position(character, F.lit("".join(alphabet))) - 1), byte_ids
    )
