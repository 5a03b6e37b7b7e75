"""Scratch storage in the cluster's shared checkpoint directory."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cylmart.sources import files

_SINGLE_MACHINE = re.compile(r"local(-cluster)?(\[.*])?")
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_scope: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _SINGLE_MACHINE.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cylmart-"))
    return sc.getCheckpointDir()


def new_output_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique output path for a job that has none configured."""
    return f"{get_checkpoint_dir(spark)}/cylmart-{purpose}-{uuid4().hex}"


@cache
def _application_scope(spark: SparkSession) -> tuple[SparkSession, str]:
    return spark, files.create_temp_dir(
        spark, get_checkpoint_dir(spark), "cylmart-scratch"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Bind DataFrames materialized in this context to the given session, and delete their files on exit."""
    with files.temporary_folder(
        spark, get_checkpoint_dir(spark), "cylmart-scratch"
    ) as folder:
        token = _scope.set((spark, folder))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame,
    compression: str | None = None,
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Evaluate a DataFrame once by writing it to shared scratch storage as Parquet and reading it back.

    The copy survives executor loss, truncates lineage, and gives later steps column pruning and accurate size
    statistics for join planning. Outside a `scratch_scope` it is retained until the application exits.

    Spark sizes input partitions by bytes and file count. When rows compress to a few bytes each, set
    `max_records_per_file` to keep a single task from reading too many rows.
    """
    spark, folder = _scope.get() or _application_scope(df.sparkSession)
    location = f"{folder}/{uuid4().hex}"
    writer = (
        df.write.option("maxRecordsPerFile", max_records_per_file)
        if max_records_per_file
        else df.write
    )
    writer.option(_SUCCESS_MARKER, False).parquet(location, compression=compression)
    return spark.read.schema(df.schema).parquet(location)
