"""Readers and writers for headerless delimited text: trip files, zone files and sorted reports.

An input path may be a file, a folder or a glob pattern. Subfolders are read recursively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

# Field order of trip files (semicolon-delimited) and zone files (tab-delimited).
TRIP_FIELDS = (
    "fleet",
    "pickup_time",
    "dropoff_time",
    "passengers",
    "miles",
    "pickup_point",
    "rate_code",
    "stored_flag",
    "dropoff_point",
    "payment",
    "fare",
    "remark",
)
ZONE_FIELDS = ("rectangle", "caption")

TRIP_FILE_SCHEMA = ", ".join(f"{name} string" for name in TRIP_FIELDS)
ZONE_FILE_SCHEMA = ", ".join(f"{name} string" for name in ZONE_FIELDS)

# Spark reports URI-encoded file names. Escape literal plus signs so that url_decode does not turn them into spaces.
FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Each record is one line, so line breaks in a field are escaped with U+241B, as is the escape character itself.
_ESCAPE_SEQUENCES = (("␛", "␛e"), (r"\n", "␛n"), (r"\r", "␛r"))

Paths = str | list[str]


def read_trip_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read trip files as string columns. Missing fields are null and extra fields are ignored."""
    return _unescape_columns(
        spark.read.csv(
            paths,
            schema=TRIP_FILE_SCHEMA,
            sep=";",
            escape='"',
            recursiveFileLookup=True,
        )
    )


def read_zone_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read zone files as string columns. The caption is optional."""
    # Read as text: the CSV reader would skip a record with only empty fields, since tabs are whitespace.
    lines = spark.read.text(paths, recursiveFileLookup=True).filter("trim(value) != ''")
    record = F.from_csv("value", ZONE_FILE_SCHEMA, {"sep": "\t", "escape": '"'})
    return _unescape_columns(lines.select(F.inline(F.array(record))))


def read_trip_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the unparsed lines of trip files as `source_file` and `raw_line`."""
    lines = spark.read.text(paths, recursiveFileLookup=True)
    return lines.selectExpr(f"{FILE_NAME_SQL} AS source_file", "value AS raw_line")


def write_trip_files(
    trips: DataFrame, path: str, folder_by: Sequence[str] = ()
) -> None:
    """Overwrite `path` with trip files, optionally partitioned by the `folder_by` columns."""
    _write_records(trips, TRIP_FIELDS, ";", path, folder_by)


def write_zone_files(
    zones: DataFrame, path: str, folder_by: Sequence[str] = ()
) -> None:
    """Overwrite `path` with zone files, optionally partitioned by the `folder_by` columns."""
    _write_records(zones, ZONE_FIELDS, "\t", path, folder_by)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a headerless CSV writer that overwrites existing output and preserves text, including whitespace."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(partitionOverwriteMode="static", **options)
    )


def read_csv(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read CSV files written by `csv_writer`."""
    return spark.read.csv(paths, schema=schema, escape='"', multiLine=True)


def write_ordered_file(
    report: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> None:
    """Overwrite the folder `path` with a single CSV file containing `columns`, sorted by `order_by`.

    A single task writes the file, so this is intended for reports. Upstream stages still run in parallel.
    """
    csv_writer(
        report.repartition(1).sortWithinPartitions(*order_by).select(*columns)
    ).save(path)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Prepend `pos`, each row's line number within its file. `df` must come directly from a file reader."""
    with_metadata = df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _row",
    )
    file_window = Window.partitionBy("_file").orderBy("_split", "_row")
    return with_metadata.select(
        F.row_number().over(file_window).cast("bigint").alias("pos"), *df.columns
    )


def _write_records(
    df: DataFrame,
    fields: Sequence[str],
    separator: str,
    path: str,
    folder_by: Sequence[str],
) -> None:
    escaped_fields = [
        f"{_replace_all_sql(name, _ESCAPE_SEQUENCES)} AS {name}" for name in fields
    ]
    csv_writer(df.selectExpr(*escaped_fields, *folder_by)).partitionBy(*folder_by).save(
        path, sep=separator
    )


def _unescape_columns(df: DataFrame) -> DataFrame:
    replacements = [(escaped, raw) for raw, escaped in reversed(_ESCAPE_SEQUENCES)]
    return df.selectExpr(
        *(f"{_replace_all_sql(name, replacements)} AS {name}" for name in df.columns)
    )


def _replace_all_sql(expr: str, replacements: Sequence[tuple[str, str]]) -> str:
    for old, new in replacements:
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr
