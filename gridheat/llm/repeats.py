"""Remove passages that occur earlier in the corpus, using sharded Aho-Corasick automata.

1. `recurrences` hashes every window of every document to find repeated passages and their candidate locations.
2. The text of those passages is compiled into automata of bounded size, one per shard.
3. The documents are streamed through the automata, which locate occurrences by exact text matching.

Each document segment is routed only to the shard that can match it. Sending whole documents to every shard
would give the same result, but at a cost quadratic in the corpus size.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridheat.llm.arrays import lengths_to_offsets, run_starts
from gridheat.llm.recurrences import SECTION_SIZE, find_recurring_runs
from gridheat.llm.spans import (
    slices_outside_spans,
    total_span_length,
    merge_spans,
    null_to_empty_array,
)
from gridheat.llm.staging import (
    CheckpointFn,
    broadcast_or_salted_join,
    group_round_robin,
    checkpoint_result,
    task_count,
    workspace,
)
from gridheat.llm.tables import select_documents
from gridheat.llm.words import NON_SPACE

# Longer words are replaced by their digest, so an automaton's size is bounded by its word count.
_MAX_LITERAL_WORD_LENGTH = 32
# Ratio of the words a task streams to the words in its automaton.
_STREAM_TO_PATTERN_RATIO = 4


def find_repeated_spans(
    docs: DataFrame, window: int = 20, automaton_words: int = 200_000
) -> DataFrame:
    """Return the word `spans` covered by windows that also occur earlier, for each document that has any.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. A first occurrence is
    only covered where it overlaps another repeat. Words are split on ASCII whitespace and are not normalized.
    `automaton_words` controls task size and does not affect the result.
    """
    texts = select_documents(docs)
    with workspace(docs.sparkSession, "repeats") as materialize:
        runs = materialize(find_recurring_runs(texts, window))
        segments = materialize(
            _build_source_passages(runs, window).unionByName(
                _build_search_streams(runs, window)
            )
        )
        assignments, n_tasks = _assign_shards_and_tasks(
            segments, automaton_words, materialize
        )
        # A large share of documents have segments, so skip the broadcast size check and use a sort-merge join.
        excerpts = texts.join(assignments.hint("merge"), "doc_id").select(
            "doc_id", "cuts", _words().alias("words")
        )
        in_bounds_segments = F.filter(
            "cuts", lambda segment: segment["end"] <= F.size("words")
        )
        excerpts = excerpts.select(
            "doc_id", F.inline(F.transform(in_bounds_segments, _with_text))
        )
        shard_groups = group_round_robin(excerpts, n_tasks, "task", "shard")
        return checkpoint_result(
            merge_spans(
                shard_groups.applyInArrow(
                    _find_later_occurrences, "doc_id bigint, start bigint, end bigint"
                )
            )
        )


def remove_repeats(
    docs: DataFrame, window: int = 20, automaton_words: int = 200_000
) -> DataFrame:
    """Return each document's `n_words`, repeated `spans`, `n_removed` word count, and remaining words as `text`.

    The remaining words are joined by single spaces. Texts are not truncated; null and empty texts have no words and
    produce an empty text. Rows with a null id are dropped. Duplicate rows get the same result, since neither copy
    is earlier than the other.
    """
    docs_with_spans = broadcast_or_salted_join(
        select_documents(docs),
        find_repeated_spans(docs, window, automaton_words),
        ["doc_id"],
    )
    return docs_with_spans.select(
        "doc_id", _words().alias("words"), null_to_empty_array("spans")
    ).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        total_span_length(F.col("spans")).alias("n_removed"),
        "spans",
        F.array_join(
            F.flatten(slices_outside_spans(F.col("words"), F.col("spans"))), " "
        ).alias("text"),
    )


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(f"{NON_SPACE}+"), 0)


def _section_key(doc_id_col: str, start_col: str) -> Column:
    return F.xxhash64(doc_id_col, F.expr(f"{start_col} div {SECTION_SIZE}")).alias(
        "section"
    )


def _build_source_passages(runs: DataFrame, window: int) -> DataFrame:
    """Return the repeated passages of the source documents, split at every run boundary.

    No window belongs to two passages, so the text per source is bounded regardless of how many documents repeat it.
    """
    start_event = F.struct(
        F.col("source_start").alias("start"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        (F.col("source_start") + F.col("n_windows")).alias("start"),
        F.lit(-1).alias("change"),
    )
    events = runs.select(
        F.col("source_id").alias("doc_id"), F.inline(F.array(start_event, end_event))
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    return (
        events.groupBy("doc_id", "start")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n_repeats": F.sum("change").over(window_spec),
                "end": F.lead("start").over(window_spec) + window - 1,
            }
        )
        .filter("n_repeats > 0")
        .select(
            "doc_id",
            "start",
            "end",
            _section_key("doc_id", "start"),
            F.lit(True).alias("is_passage"),
        )
    )


def _build_search_streams(runs: DataFrame, window: int) -> DataFrame:
    end = F.col("start") + F.col("n_joined") + window - 1
    section = _section_key("source_id", "source_start")
    merged_runs = runs.filter("n_joined > 0")
    return merged_runs.select(
        "doc_id", "start", end.alias("end"), section, F.lit(False).alias("is_passage")
    )


def _assign_shards_and_tasks(
    segments: DataFrame, automaton_words: int, materialize: CheckpointFn
) -> tuple[DataFrame, int]:
    """Assign each segment a shard and task. Return the segments per document as `cuts`, and the task count.

    A shard with a lot of text to stream is split into sub-partitions (lanes), each compiling its own automaton.
    """
    n_words = F.col("end") - F.col("start")
    is_passage = F.col("is_passage")
    n_pattern_words = segments.filter(is_passage).agg(F.sum(n_words)).first()[0] or 0
    n_shards = task_count(segments.sparkSession, n_pattern_words, automaton_words)
    sharded = segments.withColumn(
        "shard", F.pmod("section", F.lit(n_shards)).cast("int")
    )
    n_lanes = F.ceil(F.sum(n_words) / (_STREAM_TO_PATTERN_RATIO * automaton_words))
    lane_counts = materialize(
        sharded.filter(~is_passage).groupBy("shard").agg(n_lanes.alias("n_lanes"))
    )
    n_tasks = max(n_shards, lane_counts.agg(F.sum("n_lanes")).first()[0] or 0)

    all_lanes = F.sequence(F.lit(0), F.col("n_lanes") - 1)
    hashed_lane = F.pmod(F.xxhash64("doc_id", "start"), "n_lanes")
    # Each shard's first lane goes to a distinct task. Additional lanes are hash-distributed across all tasks.
    task = F.when(F.col("lane") == 0, F.col("shard")).otherwise(
        F.pmod(F.xxhash64("shard", "lane"), F.lit(n_tasks))
    )
    segment = F.struct(
        task.cast("int").alias("task"), "shard", "is_passage", "start", "end"
    )
    assignments = broadcast_or_salted_join(
        sharded, lane_counts, ["shard"], spread_by=["doc_id"]
    )
    assignments = assignments.withColumn(
        "lane", F.explode(F.when(is_passage, all_lanes).otherwise(F.array(hashed_lane)))
    )
    return (
        assignments.groupBy("doc_id").agg(F.collect_set(segment).alias("cuts")),
        n_tasks,
    )


def _with_text(cut: Column) -> Column:
    def hash_if_long(word: Column) -> Column:
        # Words never contain tabs, so a tab-prefixed digest cannot collide with a literal word.
        return F.when(F.octet_length(word) <= _MAX_LITERAL_WORD_LENGTH, word).otherwise(
            F.concat(F.lit("\t"), F.md5(word))
        )

    words = F.slice("words", cut["start"] + 1, cut["end"] - cut["start"])
    return cut.withField("text", F.array_join(F.transform(words, hash_if_long), " "))


def _find_later_occurrences(excerpts: pa.Table) -> pa.Table:
    """Match one shard's passages against its streams and return the matches that start after their source passage."""
    is_passage = excerpts["is_passage"].to_numpy()
    # Sort descending so that the earliest of any identical passages is added last and overwrites the others.
    passages = excerpts.filter(is_passage).sort_by(
        [("doc_id", "descending"), ("start", "descending")]
    )
    streams = excerpts.filter(~is_passage)
    passage_idx, stream_idx, end_offset = _find_occurrences(
        passages["text"].to_pylist(), streams["text"].to_pylist()
    )

    source_id, source_start, source_end = (
        passages[name].to_numpy()[passage_idx] for name in ("doc_id", "start", "end")
    )
    doc_id = streams["doc_id"].to_numpy()[stream_idx]
    end = streams["start"].to_numpy()[stream_idx] + end_offset
    start = end - (source_end - source_start)
    is_later = (doc_id > source_id) | ((doc_id == source_id) & (start > source_start))
    return _merge_consecutive_spans(doc_id[is_later], start[is_later], end[is_later])


def _find_occurrences(
    passages: list[str], streams: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's passage index, stream index, and end offset in words within the stream."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, passage in enumerate(passages):
        automaton.add_word(f" {passage} ", i)
    automaton.make_automaton()
    # Space padding enforces word boundaries, and the double space prevents a match from spanning two streams.
    text = "".join(f" {stream} " for stream in streams)
    match_ends, passage = np.fromiter(automaton.iter(text), (np.int64, 2)).T
    space_positions = np.flatnonzero(
        np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
    )
    stream_offsets = lengths_to_offsets([len(stream) + 2 for stream in streams])
    stream = np.searchsorted(stream_offsets, match_ends, side="right") - 1
    return (
        passage,
        stream,
        np.searchsorted(space_positions, match_ends)
        - np.searchsorted(space_positions, stream_offsets[stream]),
    )


def _merge_consecutive_spans(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Merge each run of consecutive overlapping or adjacent spans into a single row."""
    is_run_start = run_starts(doc_id)
    is_run_start[1:] |= (start[1:] > end[:-1]) | (end[1:] < start[:-1])
    run_offsets = np.flatnonzero(is_run_start)
    columns = [
        doc_id[run_offsets],
        np.minimum.reduceat(start, run_offsets),
        np.maximum.reduceat(end, run_offsets),
    ]
    return pa.table(columns, ["doc_id", "start", "end"])
