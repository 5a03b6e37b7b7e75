"""Corpus directory layout and tokenizers shared by the named queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from cylmart.llm.packing import documents_to_examples, split_examples, pack_pieces
from cylmart.llm.tokenizing import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 4096-token sequence, replacing its token IDs with a checksum."""
    pieces = split_examples(
        documents_to_examples(documents),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=2,
    )
    metadata = pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "loss_tokens",
    )
    return pack_pieces(metadata).selectExpr("* EXCEPT (loss_tokens)", "loss_tokens")
