"""Resumable backfills that write one report partition per source file in an archive."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridheat.jobs.analyses import SCORED_CELL_REPORT_SCHEMA, ZONE_REPORT_SCHEMA
from gridheat.operators.parsing import parse_pickups, parse_points
from gridheat.operators.scoring import hot_cells
from gridheat.operators.skew import repartition_evenly
from gridheat.operators.spatial_join import TiledRectangles
from gridheat.operators.zones import count_in_tiled_zones, deduplicate_rectangles
from gridheat.sources.delimited import csv_writer, read_csv, with_line_numbers
from gridheat.sources.folders import list_names, list_partition_folders
from gridheat.sources.store import Journal
from gridheat.sources.tables import create_local_df, list_source_files


@dataclass(frozen=True)
class Backfill:
    """Runs an analysis on each `source_file` alone, into `<output>/source_file=<name>`.

    A few files are analysed together in one Spark job, a *wave*, whose filter on `source_file` reaches the scan.
    A file is noted as finished once its wave is written, so a stop costs only the waves that were under way.

    `analyse` turns raw trips into rows with `source_file`, the `order` column and those of `schema`.
    """

    spark: SparkSession
    output: str
    analyse: Callable[[DataFrame], DataFrame]
    order: str
    schema: str

    def run(
        self,
        trips: DataFrame,
        redo: Collection[str] = (),
        files_per_batch: int = 8,
        max_workers: int = 3,
    ) -> list[str]:
        """Process the files that are unfinished or listed in `redo`, and return their names.

        Batches run concurrently, so one batch's scan keeps the cluster busy while another writes its small reports.
        """
        journal = Journal(self.spark, f"{self.output}/_progress")
        finished_files = set(journal.latest().get("finished", []))
        if redo:
            finished_files -= set(redo)
            journal.append({"finished": sorted(finished_files)})
        pending_files = sorted({*list_source_files(trips), *redo} - finished_files)
        batches = list(batched(pending_files, files_per_batch))
        pool = ThreadPoolExecutor(max_workers)
        try:
            for batch, _ in zip(
                batches,
                pool.map(lambda batch: self._write_wave(trips, batch), batches),
                strict=True,
            ):
                finished_files.update(batch)
                journal.append({"finished": sorted(finished_files)})
        finally:
            pool.shutdown(cancel_futures=True)
        return pending_files

    def read(self) -> DataFrame:
        """Read all reports, returning `source_file`, the line number `pos` and the report columns."""
        schema = f"{self.schema}, source_file string"
        if not list_partition_folders(self.spark, self.output, "source_file"):
            return create_local_df(
                self.spark, [], f"source_file string, pos bigint, {self.schema}"
            )
        lines = with_line_numbers(read_csv(self.spark, self.output, schema))
        return lines.fillna("", ["source_file"]).select(
            "source_file", "pos", *self._columns
        )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _write_wave(self, trips: DataFrame, batch: Sequence[str]) -> None:
        existing_partitions = list_partition_folders(
            self.spark, self.output, "source_file"
        )
        folders = [
            f"{self.output}/{existing_partitions[name]}"
            for name in batch
            if name in existing_partitions
        ]
        files_before_write = {
            folder: list_names(self.spark, folder) for folder in folders
        }

        reports = self.analyse(trips.filter(F.col("source_file").isin(*batch)))
        ordered = repartition_evenly(
            reports, F.xxhash64("source_file")
        ).sortWithinPartitions("source_file", self.order)
        writer = csv_writer(ordered.select("source_file", *self._columns)).partitionBy(
            "source_file"
        )
        writer.save(self.output, partitionOverwriteMode="dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear their stale reports explicitly.
        for folder, files in files_before_write.items():
            if list_names(self.spark, folder) == files:
                csv_writer(create_local_df(self.spark, [], self.schema)).save(folder)


def create_cell_backfill(spark: SparkSession, output: str) -> Backfill:
    """Create a backfill of the top cells and their scores per source file. Malformed trips are skipped."""

    def analyse(trips: DataFrame) -> DataFrame:
        return hot_cells(parse_pickups(trips, "skip"), by=["source_file"])

    return Backfill(spark, output, analyse, "pos", SCORED_CELL_REPORT_SCHEMA)


def create_zone_backfill(zones: DataFrame, output: str) -> Backfill:
    """Create a backfill of pickup counts in the parsed `zones` per source file. Malformed trips are skipped."""
    tiled_zones = TiledRectangles(deduplicate_rectangles(zones))

    def analyse(trips: DataFrame) -> DataFrame:
        return count_in_tiled_zones(
            parse_points(trips, "skip"), tiled_zones, by=["source_file"]
        )

    return Backfill(
        zones.sparkSession, output, analyse, "rectangle", ZONE_REPORT_SCHEMA
    )
