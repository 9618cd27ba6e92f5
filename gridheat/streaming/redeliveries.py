"""Deduplication of redelivered trips across micro-batches, with no time limit."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.functions.bitsets import bit_mask_sql, word_index_sql
from gridheat.sources.folders import checkpoint
from gridheat.sources.store import StoredTable


class SeenTrips:
    """A persistent bitset of all processed trip IDs.

    IDs never expire, so a streaming `dropDuplicates` would hold one state entry for every trip ever seen.
    The bitset stores consecutive IDs in one bit each, and a micro-batch accesses only the partitions for its IDs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._words = StoredTable(
            spark,
            path,
            "word bigint, bits bigint",
            F.expr("pmod(shiftright(word, 20), 256)"),
        )

    @contextmanager
    def first_deliveries(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch's unseen trips, deduplicated. Rows with the same `trip_id` must be identical.

        Trips are marked as seen only after the `with` block succeeds, so retrying a failed batch loses no data.
        """
        word_index = word_index_sql("trip_id")
        bit_mask = bit_mask_sql("trip_id")
        trips = checkpoint(batch_df.distinct())
        batch_words = trips.selectExpr(f"{word_index} AS word", f"{bit_mask} AS bits")
        stored_words = self._words.read(self._words.partitions_of(batch_words))
        yield trips.join(
            stored_words,
            F.expr(f"{word_index} = word AND {bit_mask} & bits != 0"),
            "left_anti",
        )
        self._words.replace(
            stored_words.union(batch_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
