"""License notice detection using an exact set-similarity join between text blocks and templates.

Tokens are ordered by their block frequency in the corpus. A block can only reach the containment threshold if it has
one of the template's rarest tokens (the prefix filter), enough tokens in total (the length filter), and enough tokens
from that position onward (the positional filter; Xiao et al., 2008). The remaining candidates are then verified.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridheat.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    parent_indices,
    run_lengths,
    run_starts,
    sorted_distinct,
    build_struct_list_array,
)
from gridheat.llm.license_texts import PHRASES, TEMPLATES
from gridheat.llm.spans import null_to_empty_array
from gridheat.llm.staging import broadcast_or_salted_join, checkpoint_result, workspace
from gridheat.llm.tables import select_documents, map_texts
from gridheat.llm.words import ALPHANUMERIC, HashedWords, split_words
from gridheat.sources.tables import create_local_df

LabelledTexts = Sequence[tuple[str, str]]

# A block ends at a line that ends a sentence, or at a blank line. Wrapped lines stay together, even in comments.
_BLOCK_END = r"""[.!?][ \t\r"')*/]*\n|\n[ \t\r#*/;-]*\n"""
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, mentions array<struct<start bigint, label string>>, "
    "blocks array<struct<start bigint, end bigint, tokens array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each document's `n_words`, `notices` and `mentions`. Templates and phrases are (label, text) pairs.

    A notice (`start`, `end`, `label`, `containment`) is a block that contains at least `threshold` of a template's
    distinct words. It is marked `best` unless another template matches the same words better, as the Lesser GPL
    template can for the GPL one. A mention (`start`, `label`) is an exact word-for-word match of a phrase.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0. Texts are not
    truncated; null and empty texts have no words. Rows with a null id are dropped, duplicate rows get the same
    result, and tied templates are all marked `best`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    template_words = split_words(
        pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC
    )
    token_ids, vocabulary = pd.factorize(template_words.hashes)
    token_sets = [
        (label, set(token_ids[template_words.owner == index]))
        for index, (label, _) in enumerate(templates)
    ]
    with workspace(docs.sparkSession, "licenses") as checkpoint:
        scanned = checkpoint(
            map_texts(
                select_documents(docs),
                lambda batch: _scan_batch(batch, vocabulary, phrases),
                _SCAN_SCHEMA,
            )
        )
        blocks = scanned.select("doc_id", F.inline("blocks"))
        matches = _containment_join(
            blocks, token_sets, _frequency_ranks(blocks, len(vocabulary)), threshold
        )
        report = scanned.drop("blocks").join(
            _collect_notices(matches), "doc_id", "left"
        )
        return checkpoint_result(
            report.select(
                "doc_id", "n_words", null_to_empty_array("notices"), "mentions"
            )
        )


def _scan_batch(
    batch: pa.RecordBatch, vocabulary: np.ndarray, phrases: LabelledTexts
) -> pa.RecordBatch:
    """Split documents into blocks, each a set of template tokens. Other words do not affect containment."""
    block_texts = pc.split_pattern_regex(batch["text"], _BLOCK_END)
    n_blocks = block_texts.value_lengths().to_numpy()
    block_words = split_words(block_texts.flatten(), ALPHANUMERIC)
    block_offsets = lengths_to_offsets(block_words.counts)
    doc_words = HashedWords(
        block_words.hashes, np.diff(block_offsets[lengths_to_offsets(n_blocks)])
    )

    token_ids = pd.Index(vocabulary).get_indexer(block_words.hashes)
    packed_pairs = sorted_distinct(
        (block_words.owner << 32 | token_ids)[token_ids >= 0]
    )
    is_block_start = run_starts(packed_pairs >> 32)
    block_indices = packed_pairs[is_block_start] >> 32
    start = doc_words.position[block_offsets[block_indices]]
    tokens = build_list_array(
        run_lengths(is_block_start), packed_pairs.astype(np.int32)
    )
    blocks = build_struct_list_array(
        parent_indices(n_blocks)[block_indices],
        len(batch),
        start=start,
        end=start + block_words.counts[block_indices],
        tokens=tokens,
    )
    columns = [
        batch["doc_id"],
        doc_words.counts,
        _find_mentions(doc_words, phrases),
        blocks,
    ]
    return pa.record_batch(columns, ["doc_id", "n_words", "mentions", "blocks"])


def _find_mentions(words: HashedWords, phrases: LabelledTexts) -> pa.ListArray:
    phrase_words = split_words(
        pa.array([text for _, text in phrases], pa.string()), ALPHANUMERIC
    )
    matches_by_phrase = [np.empty((2, 0), np.int64)]
    for phrase_index in np.flatnonzero(phrase_words.counts):
        phrase = phrase_words.hashes[phrase_words.owner == phrase_index]
        starts = np.flatnonzero(
            (words.hashes == phrase[0]) & (words.room >= len(phrase))
        )
        starts = starts[
            (words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                axis=1
            )
        ]
        matches_by_phrase.append([starts, np.full(len(starts), phrase_index)])
    matches = np.concatenate(matches_by_phrase, axis=1)
    starts, phrase_index = matches[:, np.argsort(matches[0], kind="stable")]
    labels = pa.array([label for label, _ in phrases], pa.string()).take(phrase_index)
    return build_struct_list_array(
        words.owner[starts],
        len(words.counts),
        start=words.position[starts],
        label=labels,
    )


def _frequency_ranks(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Return each template token's global frequency rank, rarest first. Collects one count per token to the driver."""
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return np.argsort(
        sorted(range(n_tokens), key=lambda token: frequency.get(token, 0))
    ).tolist()


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, set[int]]],
    ranks: list[int],
    threshold: float,
) -> DataFrame:
    """Return every (block, template) pair that reaches the containment threshold, with their `common` tokens."""
    prefixes = []
    for label, tokens in templates:
        ranked = sorted(ranks[token] for token in tokens)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranked))
        prefixes += [
            (rank, label, min_overlap, ranked)
            for rank in ranked[: len(ranked) - min_overlap + 1]
        ]
    prefix_index = create_local_df(
        blocks.sparkSession,
        prefixes,
        "rank int, label string, needed int, template array<int>",
    )

    rank_lookup = F.lit(np.array(ranks, np.int32))
    ranked = blocks.withColumn(
        "tokens",
        F.sort_array(F.transform("tokens", lambda token: F.get(rank_lookup, token))),
    )
    probes = ranked.select("*", F.posexplode("tokens").alias("place", "rank"))
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("place") >= F.col("needed")
    return (
        broadcast_or_salted_join(
            probes, prefix_index, ["rank"], "inner", spread_by=["doc_id"]
        )
        .where(length_filter & positional_filter)
        .withColumn("common", F.array_intersect("template", "tokens"))
        # A pair can join on several tokens, so deduplicate by keeping only the row for the first common token.
        .where(
            (F.size("common") >= F.col("needed"))
            & (F.array_min("common") == F.col("rank"))
        )
        .selectExpr(
            "doc_id",
            "start",
            "end",
            "label",
            "common",
            "size(common) / size(template) AS containment",
        )
    )


def _collect_notices(matches: DataFrame) -> DataFrame:
    """Aggregate each document's matches into a sorted list. A block has at most one match per template."""
    block_matches = F.collect_list(F.struct("common", "containment")).over(
        Window.partitionBy("doc_id", "start")
    )
    has_better_match = F.expr(
        "exists(rivals, rival -> size(array_except(common, rival.common)) = 0"
        " AND (size(rival.common) > size(common) OR rival.containment > containment))"
    )
    notice = F.struct(
        "start", "end", "label", "containment", (~has_better_match).alias("best")
    )
    by_document = matches.withColumn("rivals", block_matches).groupBy("doc_id")
    return by_document.agg(F.sort_array(F.collect_set(notice)).alias("notices"))
