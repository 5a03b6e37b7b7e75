"""File utilities built on Hadoop's FileSystem API, so they work on any storage Spark can access."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def _get_hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _get_hadoop_fs_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rsplit('/', 1)[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def copy_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Copy a small folder to a new location on the same file system."""
    fs, path = _get_fs_and_path(spark, folder)
    _get_hadoop_fs_class(spark, "FileUtil").copy(
        fs, path, fs, _get_fs_and_path(spark, target)[1], False, fs.getConf()
    )


def write_unless_empty(
    spark: SparkSession, parent: str, write_fn: Callable[[str], object]
) -> str | None:
    """Write Parquet to a new folder under `parent` and return its path. If it has no rows, delete it and return None."""
    folder = f"{parent}/{uuid4().hex}"
    write_fn(folder)
    fs, path = _get_fs_and_path(spark, folder)
    entries = fs.globStatus(_get_fs_and_path(spark, f"{escape_glob(folder)}/[^_.]*")[1])
    if len(entries) > 1 or (
        len(entries) == 1
        and (entries[0].isDirectory() or _has_row_groups(spark, entries[0]))
    ):
        return folder
    fs.delete(path, True)
    return None


def _has_row_groups(spark: SparkSession, parquet_file) -> bool:
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        not reader.readFooter(spark._jsc.hadoopConfiguration(), parquet_file)
        .getBlocks()
        .isEmpty()
    )


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    location = f"{parent}/{prefix}-{uuid4().hex}"
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder that is deleted when the context exits."""
    location = create_temp_dir(spark, parent, prefix)
    try:
        yield location
    finally:
        fs, path = _get_fs_and_path(spark, location)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
