"""Helpers for zero-based, half-open [`start`, `end`) spans of words or characters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per `doc_id`."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.select("doc_id", "start", "end", group_start.alias("opening"))
        .withColumn(
            "start",
            F.max("opening").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("start", "end").cast("struct<start int, end int>")
                )
            ).alias("spans")
        )
    )


def null_to_empty_array(column: str) -> Column:
    """Replace null with an empty array, preserving the column name."""
    return F.coalesce(column, F.array()).alias(column)


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def slices_outside_spans(items: Column, spans: Column) -> Column:
    """Return the slices of an array before, between and after the given sorted, disjoint spans."""

    def extract_slices(array: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(array))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                array, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )

    # Bind the array to a lambda argument so that it is evaluated once rather than once per slice.
    return F.transform(F.array(items), extract_slices)[0]
