"""Streaming ingestion of trip files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridheat.jobs.ingest import read_ingested, route_lines
from gridheat.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Appends each line from `read_trip_line_stream` to the typed table or the quarantine table.

    Spark's file sink guarantees exactly-once writes. Read the tables from `output` with `gridheat.jobs.ingest`.
    """

    @property
    def output(self) -> str:
        return f"{self.folder}/lines"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            route_lines(stream_df)
            .writeStream.format("parquet")
            .partitionBy("table")
            .option("path", self.output)
        )

    def result(self) -> DataFrame:
        """Return the ingested line count and pickup time range per `source_file` and `status`."""
        lines = read_ingested(self.spark, self.output)
        return lines.groupBy("source_file", "status").agg(
            F.count("*").alias("n_lines"),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
        )
