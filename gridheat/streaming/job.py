"""Base classes and helpers for running streaming jobs and applying each micro-batch exactly once."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridheat.sources.folders import (
    exists,
    write_text_atomically,
    read_text,
    temporary_checkpoints,
)
from gridheat.sources.store import StoredTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs in `folder`, which must be on shared storage.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query with the given `trigger` options, e.g. `processingTime="1 minute"`."""
        writer = (
            self.writer(stream_df).trigger(**trigger)
            if trigger
            else self.writer(stream_df)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class MergingJob(StreamJob):
    """A job that merges every micro-batch into stored tables.

    Spark may replay the last micro-batch after a restart, so `apply` must be idempotent. Idempotency
    relies on batch IDs, so the job fails if its original checkpoint has been replaced.
    """

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch of prepared rows."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(self._apply_from_stream)

    def _apply_from_stream(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            read_text(self.spark, f"{self.folder}/checkpoint/metadata")
        )["id"]
        query_id_path = f"{self.folder}/query-id"
        if not exists(self.spark, query_id_path):
            write_text_atomically(self.spark, query_id_path, query_id)
        elif read_text(self.spark, query_id_path) != query_id:
            raise RuntimeError(
                f"The checkpoint in {self.folder} was replaced. Restore it, or start in a new folder"
            )
        with temporary_checkpoints(self.spark):
            self.apply(batch_df, batch_id)


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether the micro-batch is already committed to the table.

    Spark only ever replays the last batch, so an older batch ID raises an error.
    """
    last_batch_id = table.progress().get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"Micro-batch {batch_id} follows {last_batch_id}: the checkpoint was replaced by an older one"
        )
    return batch_id == last_batch_id


def merge_batch_idempotently(
    table: StoredTable,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a micro-batch's changes into the table, unless the batch is already committed."""
    if not is_batch_applied(table, batch_id):
        table.merge(changes, merge_fn, batch_id=batch_id)
