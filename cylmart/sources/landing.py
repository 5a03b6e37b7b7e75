"""Read submitted files as rows of (filepath, folder, landedat, body).

Submissions are stored either as rows of a table, which is preferred for large landing areas, or as raw
JSON files, one per form, in the forms' upload folders.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cylmart.operators.literals import create_literal_df
from cylmart.schemas import LANDING_FILES
from cylmart.sources import files
from cylmart.sources.tables import Table

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Matches paths that Spark's file sources skip because a file or folder name looks hidden or like metadata.
_HIDDEN_PATH_PATTERN = r"(?s)(?:\A|/)(?:\.|_(?!metadata|common_metadata|[^/]*=))"
# By default a file stream skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
# Limit the micro-batch size so that a failure does not reprocess the entire backlog.
_BATCH_BYTES_PER_CORE = 1 << 30
# JSON compresses so well that a table below this size per core has too few row groups to use every core.
_PACKED_BYTES_PER_CORE = 32 << 20


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read <folder>/<table>.parquet as a stream. It may be a single file or a folder that receives new files."""
    # The file stream source accepts a glob but not a single file, so express the name as a glob.
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(f"{folder}/{{{table.name}}}.parquet")
    )


@dataclass(frozen=True)
class LandingTable:
    """Submissions stored in <location>/landing_files.parquet."""

    spark: SparkSession
    location: str

    def read(self) -> DataFrame:
        return self._spread(
            self.spark.read.schema(LANDING_FILES.schema).parquet(self._path)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._spread(
            stream_table(self.spark, self.location, LANDING_FILES, files_per_batch)
        )

    def overlooked(self) -> None:
        """Return None, since streaming from a table skips no rows."""

    @property
    def _path(self) -> str:
        return f"{self.location}/{LANDING_FILES.name}.parquet"

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition a small table across all cores for parsing. A large table keeps its input partitioning."""
        cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            files.size_in_bytes(self.spark, self._path) < cores * _PACKED_BYTES_PER_CORE
        )
        return df.repartition(cores, "filepath") if is_small else df


@dataclass(frozen=True)
class LandingFolders:
    """Submissions stored as files under `location`. A file's modification time is used as its landing time.

    If `folders` is set, only files directly in those folders are read. Otherwise all files are read recursively.
    """

    spark: SparkSession
    location: str
    folders: Sequence[str] = ()

    def read(self) -> DataFrame:
        if self.folders and not any(
            files.exists(self.spark, f"{self._root}/{folder}")
            for folder in self.folders
        ):
            return LANDING_FILES.empty(self.spark)
        return self._load(self.spark.read).union(self.overlooked())

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream files as they arrive, excluding those returned by `overlooked`."""
        return self._load(_build_stream_reader(self.spark, files_per_batch))

    def overlooked(self) -> DataFrame:
        """Read the files that Spark skips: empty files and those whose name starts with a dot or an underscore.

        File names begin with customer input, so these are submissions too. Executors list and read them through
        PyArrow file systems each time the DataFrame is evaluated.
        """
        root_uri = re.sub(r"\As3[an]:", "s3:", quote(self._root, safe="/:@"))
        is_recursive = not self.folders

        def list_skipped_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = fs.FileSystem.from_uri(root_uri)
            for folder in (
                folder for batch in batches for folder in batch["folder"].to_pylist()
            ):
                entries = arrow_fs.get_file_info(
                    fs.FileSelector(f"{root}/{folder}".rstrip("/"), True, is_recursive)
                )
                files_by_path = {
                    file.path.removeprefix(f"{root}/"): file
                    for file in entries
                    if file.is_file
                }
                for path, file in files_by_path.items():
                    crc_match = re.fullmatch(r"(?s)(.*/|)\.([^/]+)\.crc", path)
                    is_internal = path.endswith("._COPYING_") or (
                        crc_match and crc_match[1] + crc_match[2] in files_by_path
                    )
                    if (
                        file.size == 0 or re.search(_HIDDEN_PATH_PATTERN, path)
                    ) and not is_internal:
                        yield pa.record_batch(
                            {"filepath": [path], "millis": [file.mtime_ns // 1_000_000]}
                        )

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = fs.FileSystem.from_uri(root_uri)
            for record in (
                batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
            ):
                with arrow_fs.open_input_file(
                    f"{root}/{record['filepath'][0].as_py()}"
                ) as input_file:
                    yield record.append_column("content", pa.array([input_file.read()]))

        folders_df = create_literal_df(
            self.spark, folder=self.folders or [""]
        ).repartition(max(len(self.folders), 1))
        paths_df = folders_df.mapInArrow(
            list_skipped_files, "filepath string, millis bigint"
        ).hint("rebalance")
        contents_df = paths_df.mapInArrow(
            read_contents, "filepath string, millis bigint, content binary"
        )
        return _to_landing_schema(
            contents_df.withColumn("landedat", F.timestamp_millis("millis"))
        )

    @property
    def _root(self) -> str:
        return files.qualify_path(self.spark, self.location)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        pattern = files.escape_glob(self._root) + (
            f"/{{{','.join(self.folders)}}}" if self.folders else ""
        )
        files_df = reader.load(
            pattern, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=not self.folders
        )
        filepath = F.regexp_replace("path", rf"\A{re.escape(self._root)}/", "")
        return _to_landing_schema(
            files_df.withColumns(
                {"filepath": filepath, "landedat": F.col("modificationTime")}
            )
        )


def _to_landing_schema(files_df: DataFrame) -> DataFrame:
    # Images and other content that is not valid UTF-8 get a null body.
    body_expr = "try_validate_utf8(string(content)) AS body"
    return files_df.selectExpr(
        "filepath",
        r"regexp_extract(filepath, r'(?s)\A(.*)/', 1) AS folder",
        "landedat",
        body_expr,
    )


def open_landing(
    spark: SparkSession, location: str, folders: Sequence[str] = ()
) -> LandingTable | LandingFolders:
    """Open the table- or file-based landing area at a location. `folders` restricts which raw files are read."""
    if not files.exists(spark, location):
        raise FileNotFoundError(f"No landing area at {location}")
    is_table = f"{LANDING_FILES.name}.parquet" in files.list_dir(spark, location)
    return (
        LandingTable(spark, location)
        if is_table
        else LandingFolders(spark, location, folders)
    )
