"""A compact binary format for the token ids of a corpus.

Ids are replaced by their frequency rank in the corpus, so that the 256 most frequent take one byte, and the ranks are
encoded with Stream VByte. An output location contains:

    parts/          Parquet files, range-partitioned and sorted by doc_id. Each row is one document: doc_id, n_tokens,
                    `control` bytes, `data` bytes, its `part`, and the `offset` of its first token within that part.
    manifest.json   the rank-to-id mapping, the starting token offset of each part, and the end token id. It is written
                    last, so a location without it is incomplete.

Parquet is only the container: it lets Spark commit, split and prune the files on any file system.

A null text is treated as empty and encodes to just the end token. Duplicate rows are kept and written in full. Rows
with a null doc_id sort first, and rows with the same doc_id are ordered by a hash of their token ids, so they can span
multiple parts. Empty input produces a location that reads back as an empty DataFrame.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cylmart.llm import stream_vbyte
from cylmart.llm.arrays import lengths_to_offsets, from_binary, to_binary
from cylmart.llm.tasks import (
    Results,
    map_partitions,
    map_chunks,
    iter_row_chunks,
    select_texts,
)
from cylmart.llm.tokenizing import ENCODING_CHUNK_BYTES, shared_encoder
from cylmart.operators.grouping import aggregate_by
from cylmart.sources import files
from cylmart.sources.scratch import materialize, scratch_scope

FORMAT = "ranked-stream-vbyte-1"
TOKENS_PER_PART = 1 << 25
_PARTS_SCHEMA = "doc_id bigint, n_tokens bigint, control binary, data binary, part int, offset bigint"


def _tokenize_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    def tokenize(batch: pa.RecordBatch) -> Results:
        ids, offsets = (
            shared_encoder(tokenizer_path).encode(batch["text"]).ended_with(end_id)
        )
        yield batch["doc_id"], to_binary(ids.astype(dtype), offsets)

    return map_chunks(
        select_texts(documents),
        tokenize,
        "doc_id bigint, ids binary",
        limit=ENCODING_CHUNK_BYTES,
    )


def _count_token_frequencies(
    tokenized: DataFrame, vocabulary_size: int, dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Collects one row per id to the driver."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Results:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            np.add.at(counts, from_binary(batch["ids"], dtype)[0], 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partition_counts = map_partitions(
        tokenized.select("ids"), count_tokens, "id bigint, uses bigint"
    )
    ids, total_counts = (
        aggregate_by(partition_counts, ["id"], uses="sum(uses)").toArrow().columns
    )
    frequencies = np.zeros(vocabulary_size, np.int64)
    frequencies[ids.to_numpy()] = total_counts.to_numpy()
    return frequencies


def _range_partition(tokenized: DataFrame, num_parts: int) -> DataFrame:
    """Create one sorted partition per `part`. Range sampling rescans the input, so it should be materialized."""
    sort_keys = "doc_id", "tie_breaker"
    partitioned = tokenized.withColumn(
        "tie_breaker", F.xxhash64("ids")
    ).repartitionByRange(num_parts, *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", "ids", F.spark_partition_id().alias("part")
    )


def _encode_parts(
    partitioned: DataFrame, rank_to_id: np.ndarray, dtype: np.dtype
) -> DataFrame:
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Results:
        batch_start = 0
        for batch in iter_row_chunks(batches, "ids"):
            ids, offsets = from_binary(batch["ids"], dtype)
            control, data = stream_vbyte.encode(id_to_rank.take(ids), offsets)
            yield batch["doc_id"], np.diff(offsets), control, data, batch[
                "part"
            ], batch_start + offsets[:-1]
            batch_start += len(ids)

    return map_partitions(partitioned, encode_partition, _PARTS_SCHEMA)


def _read_parts(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{location}/parts")


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_part: int = TOKENS_PER_PART,
) -> None:
    """Tokenize each text once, append `end_id`, and write the token ids to a new location."""
    spark = documents.sparkSession
    vocabulary_size = (
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    dtype = np.min_scalar_type(vocabulary_size)
    with scratch_scope(spark):
        tokenized = materialize(
            _tokenize_documents(documents, tokenizer_path, end_id, dtype),
            compression="zstd",
        )
        frequencies = _count_token_frequencies(tokenized, vocabulary_size, dtype)
        rank_to_id = np.argsort(-frequencies, kind="stable")
        num_parts = max(-(-int(frequencies.sum()) // tokens_per_part), 1)
        _encode_parts(
            _range_partition(tokenized, num_parts), rank_to_id, dtype
        ).write.parquet(f"{location}/parts")
    sizes = dict(
        aggregate_by(
            _read_parts(spark, location), ["part"], tokens="sum(n_tokens)"
        ).collect()
    )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "part_starts": lengths_to_offsets(
            [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
        ).tolist(),
        "id_of_rank": rank_to_id.tolist(),
    }
    files.create_text_file(spark, f"{location}/manifest.json", json.dumps(manifest))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: doc_id, its global token offset (start), n_tokens, and `ids`.

    The ids are little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`. Reading needs no shuffle.
    """
    manifest = json.loads(files.read_text(spark, f"{location}/manifest.json"))
    if manifest["format"] != FORMAT:
        raise ValueError(
            f"{location} has the format {manifest['format']!r}, not {FORMAT!r}"
        )
    rank_to_id = np.array(manifest["id_of_rank"], "<u4")
    part_starts = np.array(manifest["part_starts"])

    def decode(batch: pa.RecordBatch) -> Results:
        counts, parts, offsets = (
            batch[name].to_numpy() for name in ("n_tokens", "part", "offset")
        )
        ids = rank_to_id.take(
            stream_vbyte.decode(batch["control"], batch["data"], counts)
        )
        yield batch["doc_id"], part_starts[parts] + offsets, counts, to_binary(
            ids, lengths_to_offsets(counts)
        )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_chunks(_read_parts(spark, location), decode, schema, by="data")
