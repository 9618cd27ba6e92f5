"""Read corpus tables from a data folder and prepare the `doc_id` and `text` columns used by text operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridheat.llm.arrays import slice_text_batches

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from the file or folder `<name>.parquet` in `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitized_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, sanitized `text` and any extra columns from rows with a non-null id."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_cols,
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Return rows with a non-null id as `doc_id` and a `row` struct, to avoid column name collisions in joins."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a small per-row overhead. Triggers a Spark job."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already configures a size.

    Each batch is copied several times off-heap. At Spark's default of 64 MiB, this can add a gigabyte of memory
    overhead per executor.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    n_bytes: int = 2**21,
) -> DataFrame:
    """Apply `kernel` to batches containing about `n_bytes` of `text`, without a shuffle."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(kernel, slice_text_batches(batches, n_bytes)), schema
    )
