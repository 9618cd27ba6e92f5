"""Hadoop file system helpers, including the shared folder for checkpoints and temporary data."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# The folder name that Spark uses for a null or empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File and folder names that Spark's readers ignore.
_HIDDEN_NAME = re.compile(r"\..*|_[^=]*|.*\._COPYING_")
# Paths of the checkpoints created so far in the innermost `temporary_checkpoints` block.
_TEMPORARY_CHECKPOINTS: ContextVar[list[str] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a new folder in the scratch area of its default
    Hadoop file system.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if folder is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/gridheat-{uuid.uuid4().hex}"
    if current_folder is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (checkpoint_paths := _TEMPORARY_CHECKPOINTS.get()) is not None:
        checkpoint_paths.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that this thread created in the block. They must not be used afterwards."""
    checkpoint_paths: list[str] = []
    token = _TEMPORARY_CHECKPOINTS.set(checkpoint_paths)
    try:
        yield
    finally:
        _TEMPORARY_CHECKPOINTS.reset(token)
        for path in checkpoint_paths:
            delete_owned_path(spark, path)


def create_unique_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named folder under the checkpoint folder, and return its path."""
    folder = f"{get_checkpoint_folder(spark)}/gridheat-{label}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a folder from `create_unique_folder`, and delete it on exit."""
    folder = create_unique_folder(spark, label)
    try:
        yield folder
    finally:
        delete_owned_path(spark, folder)


def delete_owned_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or folder that the caller created earlier in this run."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map each partition value to the name of its `column=value` subfolder."""
    prefix = f"{column}="
    encoded_values = {
        name: name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    }
    return {
        "" if value == _EMPTY_PARTITION else unquote(value): name
        for name, value in encoded_values.items()
    }


def has_data_files(spark: SparkSession, pattern: str) -> bool:
    """Recursively check a file, folder or glob pattern for a non-empty file that Spark would read."""
    file_system, path = _get_fs_and_path(spark, pattern)
    pending = [match.getPath() for match in file_system.globStatus(path) or []]
    while pending:
        for entry in file_system.listStatus(pending.pop()):
            if _HIDDEN_NAME.fullmatch(entry.getPath().getName()):
                continue
            if entry.isDirectory():
                pending.append(entry.getPath())
            elif entry.getLen():
                return True
    return False


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_fs_and_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small UTF-8 file atomically by renaming a temporary file. `file_path` must not already exist."""
    temp_path = f"{file_path}.{uuid.uuid4().hex}.draft"
    file_system, path = _get_fs_and_path(spark, temp_path)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, file_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system. `target` must not already exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
