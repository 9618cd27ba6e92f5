"""A partitioned Parquet table with exactly-once updates for incremental jobs."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from gridheat.sources.folders import (
    checkpoint,
    list_names,
    list_partition_folders,
    write_text_atomically,
    read_text,
    delete_owned_path,
    temporary_checkpoints,
)
from gridheat.sources.tables import create_local_df

# A snapshot stays readable until the writer has committed this many newer versions.
RETAINED_VERSIONS = 3


class Journal:
    """A single-writer log of numbered JSON files, where the latest entry holds a job's current state.

    The writer retains its last `RETAINED_VERSIONS` entries and deletes its older ones. Entries from previous
    runs are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._written: deque[str] = deque()

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        version = self._last_number()
        return (
            json.loads(read_text(self._spark, self._file(version))) if version else {}
        )

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry atomically."""
        entry_path = self._file(self._last_number() + 1)
        write_text_atomically(self._spark, entry_path, json.dumps(entry))
        self._written.append(entry_path)
        if len(self._written) > RETAINED_VERSIONS:
            delete_owned_path(self._spark, self._written.popleft())

    def _last_number(self) -> int:
        file_names = [
            name
            for name in list_names(self._spark, self._folder)
            if name.endswith(".json")
        ]
        return int(file_names[-1].removesuffix(".json")) if file_names else 0

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


class StoredTable:
    """A partitioned Parquet table with a manifest that tracks each partition's current folder.

    An update writes only the changed partitions to a new folder, then commits a new manifest. The manifest
    also stores the job's progress metadata, so data and progress are committed atomically. Files are never
    overwritten, so an interrupted update leaves the table unchanged.

    Only one writer is supported at a time. It deletes the folders it wrote once none of the last
    `RETAINED_VERSIONS` versions references them. Folders from previous runs are never deleted; use
    `list_stale_folders` to find the stale ones.

    `partition` is the partition key expression. It must be low-cardinality and never null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: Column
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition.cast("string")
        self._manifests = Journal(spark, f"{path}/manifests")
        self._recent: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)
        self._written: dict[str, set[str]] = {}

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata from all commits, with the latest value for each key."""
        return self._manifests.latest().get("progress", {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        partition_folders = self._manifests.latest().get("folders", {})
        selected = (
            partition_folders.keys()
            if partitions is None
            else partition_folders.keys() & set(partitions)
        )
        if not selected:
            return create_local_df(self._spark, [], self._schema)
        paths = [
            f"{self._path}/data/{partition_folders[name]}" for name in sorted(selected)
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def replace(
        self, df: DataFrame, partitions: Collection[str] = (), **progress: Any
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others listed in `partitions`."""
        self.replace_clustered(self.cluster(df), partitions, **progress)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so small partitions are written as one file each and large ones are split across tasks."""
        return (
            df.withColumn("part", self._partition)
            .hint("rebalance", "part")
            .drop("part")
        )

    def replace_clustered(
        self, df: DataFrame, partitions: Collection[str] = (), **progress: Any
    ) -> None:
        """Like `replace`, but skip the shuffle. Use for data from `cluster` or directly from `read`."""
        commit_id = uuid.uuid4().hex
        commit_path = f"{self._path}/data/{commit_id}"
        df.withColumn("part", self._partition).write.partitionBy("part").parquet(
            commit_path
        )

        manifest = {"folders": {}, "progress": {}} | self._manifests.latest()
        folders = {
            name: folder
            for name, folder in manifest["folders"].items()
            if name not in partitions
        }
        new_folders = {
            name: f"{commit_id}/{folder}"
            for name, folder in list_partition_folders(
                self._spark, commit_path, "part"
            ).items()
        }
        self._manifests.append(
            {
                "folders": folders | new_folders,
                "progress": manifest["progress"] | progress,
            }
        )
        self._written[commit_id] = set(new_folders.values())
        self._recent.append(set((folders | new_folders).values()))
        self._remove_superseded()

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> set[str]:
        """Rewrite the affected partitions by applying `merge_fn` to the union of their rows and `changes`.

        Returns the affected partition values. No other partition is read or written.
        """
        with temporary_checkpoints(self._spark):
            changes = checkpoint(changes)
            affected_partitions = self.partitions_of(changes)
            self.replace(
                merge_fn(self.read(affected_partitions).unionByName(changes)),
                affected_partitions,
                **progress,
            )
        return affected_partitions

    def _remove_superseded(self) -> None:
        in_use = set().union(*self._recent)
        for commit_id, folders in self._written.items():
            for folder in folders - in_use if folders & in_use else [commit_id]:
                delete_owned_path(self._spark, f"{self._path}/data/{folder}")
        self._written = {
            commit_id: folders & in_use
            for commit_id, folders in self._written.items()
            if folders & in_use
        }


def list_stale_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the non-current partition folders of a `StoredTable`. Delete them only when the table is not in use."""
    current_folders = set(
        Journal(spark, f"{table_path}/manifests").latest().get("folders", {}).values()
    )
    return [
        f"{table_path}/data/{commit_id}/{folder}"
        for commit_id in list_names(spark, f"{table_path}/data")
        for folder in list_partition_folders(
            spark, f"{table_path}/data/{commit_id}", "part"
        ).values()
        if f"{commit_id}/{folder}" not in current_folders
    ]
