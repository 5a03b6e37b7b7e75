"""Queries that run each operator on a full table in a data directory, using the corpus build settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cylmart.llm.corpus import BYTE_TOKENIZER, build_packing_plan, read_table
from cylmart.llm.decontamination import measure_contamination
from cylmart.llm.embedding_duplicates import group_similar_vectors
from cylmart.llm.language import fit_language_model, identify_languages
from cylmart.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from cylmart.llm.quality import fit_quality_model, score_quality
from cylmart.llm.sharding import shard_documents
from cylmart.llm.token_counts import count_section_tokens
from cylmart.llm.token_files import read_token_files, write_token_files
from cylmart.llm.tokenizing import get_tokenizer_path
from cylmart.sources.scratch import new_output_location


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each paragraph of each document. Paragraph counts sum to the document's token count."""
    return count_section_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination_df = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document with a classifier trained only on heuristic labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents))


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group based on five-word shingle overlap."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group embeddings by cosine similarity, returning each vector's group and its degree in the similarity graph."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), threshold)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 16, output: str | None = None
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size. `slot` is the document's position within its shard.

    The virtual-slot-to-shard map is persisted at `output`, where subsequent runs rebalance it.
    """
    checksum = {"text_crc32": F.expr("crc32(coalesce(text, ''))")}
    location = output or new_output_location(spark, "slot-map")
    return shard_documents(
        read_table(spark, data_dir, "documents"), shards, location, carry=checksum
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token IDs to `output`, then read them back and return each document's offset, length and checksum."""
    location = output or new_output_location(spark, "tokens")
    tokenizer = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), location, tokenizer, end_id=0
    )
    return read_token_files(spark, location).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences with little padding and return one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the data and holding out the rest for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
