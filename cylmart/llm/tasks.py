"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.util import find_spec
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cylmart.llm.arrays import slice_by_weight
from cylmart.sources import files
from cylmart.sources.scratch import new_output_location

# Small enough that a chunk's per-word and per-byte arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Sending a batch to Python creates several copies, all outside the executor heap. Spark's default is 64 MB.
BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Output of a map function: zero or more batches, each a sequence of columns in output schema order.
Results = Iterable[Iterable[np.ndarray | pa.Array | list]]


def _executors_have_library(spark: SparkSession) -> bool:
    def check_importable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"found": [find_spec("cylmart") is not None]})
            for _ in batches
        )

    return (
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    )


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors via shared storage, unless they can already import it."""
    if _executors_have_library(spark):
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    location = files.qualify_path(spark, f"{new_output_location(spark, 'code')}.zip")
    files.create_file(spark, location, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(location)


def _prepare_session(spark: SparkSession) -> None:
    """Prepare a session for Python tasks: lower the Arrow batch size unless explicitly set, and ship this package."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _release_memory() -> None:
    """Return unused Arrow and C allocator memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_byte_sizes(column: pa.Array) -> np.ndarray:
    return (
        (column if pa.types.is_integer(column.type) else pc.binary_length(column))
        .fill_null(0)
        .to_numpy()
    )


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    arrays = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    return (
        array[row_slice]
        for array in arrays
        for row_slice in slice_by_weight(_get_byte_sizes(array), limit)
    )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], by: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most `limit` bytes, or one oversized row. Column `by` holds the data or its size in bytes."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_weight(_get_byte_sizes(batch[by]), limit)
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Results], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            result = pa.record_batch(list(columns), schema=arrow_schema)
            if result.num_rows:
                yield result
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Results],
    schema: str,
    by: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows produced by `iter_row_chunks`."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Results:
        for chunk in iter_row_chunks(batches, by, limit):
            yield from func(chunk)

    return map_partitions(df, process_chunks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Results],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call `func` with batches of complete groups and their group offsets. Each group is sorted by `order_by`.

    Grouping keys must be integers, and the caller must bound the group size. Unlike `applyInArrow`, which incurs
    one transfer per group, this scales to millions of groups of two or three rows.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])

    def get_last_key(batch: pa.RecordBatch) -> list[pa.Scalar]:
        return [batch[key][-1] for key in keys]

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Results:
        pending_batches = []
        for batch in batches:
            if pending_batches and get_last_key(batch) == get_last_key(
                pending_batches[0]
            ):
                pending_batches.append(batch)
                continue
            batch = pa.concat_batches([*pending_batches, batch])
            complete_offsets = get_group_offsets(batch)[:-1]
            pending_batches = [batch[complete_offsets[-1] :]]
            if complete_offsets[-1]:
                yield from func(batch[: complete_offsets[-1]], complete_offsets)
        if pending_batches:
            batch = pa.concat_batches(pending_batches)
            yield from func(batch, get_group_offsets(batch))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a text column in chunks, never splitting an individual text."""
    _prepare_session(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])
        _release_memory()
        return results

    # Mark as nondeterministic so the optimizer does not evaluate the UDF once for a filter and again for the output.
    return F.arrow_udf(process_texts, return_type).asNondeterministic()


def select_texts(documents: DataFrame) -> DataFrame:
    """Select doc_id and text, cast to the types that text operators expect."""
    return documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )
