"""Incrementally maintained tables. Each load rewrites only the partitions it affects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.functions.clock import quarter_start
from gridheat.grid import CITY_GRID, Grid
from gridheat.operators.corrections import (
    TRIP_VERSION_SCHEMA,
    corrections_to_versions,
    latest_statements,
    get_corrected_trips,
    trips_to_versions,
)
from gridheat.operators.cube import add_counts, count_by_cell_and_date
from gridheat.operators.parsing import parse_pickups
from gridheat.operators.skew import fits_broadcast
from gridheat.sources.store import StoredTable
from gridheat.sources.tables import list_source_files

DAILY_COUNT_SCHEMA = "x int, y int, pickup_date date, n_points bigint"


class DailyCube:
    """Pickup counts per cell and date, with each source file loaded exactly once."""

    def __init__(self, spark: SparkSession, path: str, grid: Grid = CITY_GRID) -> None:
        self._grid = grid
        self._table = StoredTable(
            spark, path, DAILY_COUNT_SCHEMA, quarter_start("pickup_date")
        )

    def loaded_files(self) -> list[str]:
        """Return the names of the source files already loaded."""
        return self._table.progress().get("loaded_files", [])

    def load(self, trips: DataFrame) -> list[str]:
        """Load raw trips from source files not yet loaded, and return those file names.

        Counts and file names are committed atomically, so an interrupted load is safe to retry.
        """
        loaded = self.loaded_files()
        new_files = sorted(set(list_source_files(trips)) - set(loaded))
        if new_files:
            pickups = parse_pickups(
                trips.filter(F.col("source_file").isin(new_files)), "skip"
            )
            self._table.merge(
                count_by_cell_and_date(pickups, self._grid),
                add_counts,
                loaded_files=loaded + new_files,
            )
        return new_files

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self._table.read()


class RestatedTrips:
    """A merge-on-read table of each trip's latest pickup. Loads are idempotent and may arrive out of order.

    Corrections do not rewrite the base files. The latest correction per trip, including voids, is stored in a small
    change table and merged on read until `compact` applies it to the base table.

    Ranges of `2 ** run_bits` consecutive ids are assigned round-robin to `partitions` partitions, so a load of
    recent trips affects few of them. Both settings must stay fixed for the lifetime of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, run_bits: int = 20, partitions: int = 256
    ) -> None:
        partition_expr = F.pmod(F.shiftright("trip_id", run_bits), F.lit(partitions))
        self._base = StoredTable(
            spark, f"{path}/base", TRIP_VERSION_SCHEMA, partition_expr
        )
        self._changes = StoredTable(
            spark, f"{path}/changes", TRIP_VERSION_SCHEMA, partition_expr
        )

    def load_trips(self, trips: DataFrame) -> None:
        """Upsert raw trips into the base table."""
        self._merge_into_base(trips_to_versions(trips))

    def apply_corrections(self, corrections: DataFrame) -> None:
        """Apply corrections that update, insert or void trips, unless superseded by a later correction."""
        self._changes.merge(corrections_to_versions(corrections), latest_statements)

    def compact(self) -> None:
        """Merge pending corrections into the base table. An interrupted compaction does not affect reads."""
        self._changes.replace(
            self._changes.read([]), self._merge_into_base(self._changes.read())
        )

    def read(self) -> DataFrame:
        """Read the latest version of each non-voided trip, with the `origin` of its pickup."""
        unchanged, merged = _upsert_corrections(self._base.read(), self._changes.read())
        return get_corrected_trips(unchanged.unionByName(merged))

    def _merge_into_base(self, updates: DataFrame) -> set[str]:
        affected_partitions = self._base.partitions_of(updates)
        unchanged, merged = _upsert_corrections(
            self._base.read(affected_partitions), updates
        )
        self._base.replace_clustered(
            unchanged.unionByName(self._base.cluster(merged)), affected_partitions
        )
        return affected_partitions


def _upsert_corrections(
    base: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest versions as (unchanged, merged). If the update ids fit a broadcast, others skip the shuffle."""
    updated_ids = updates.select("trip_id")
    if not base.inputFiles() or not fits_broadcast(updated_ids):
        return base.filter(F.lit(False)), latest_statements(base.unionByName(updates))
    affected, unchanged = (
        base.join(F.broadcast(updated_ids), "trip_id", how) for how in ("semi", "anti")
    )
    return unchanged, latest_statements(affected.unionByName(updates))
