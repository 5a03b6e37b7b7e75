"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve the document schema. Null and empty texts are dropped in the first stage and duplicate rows in the third; see
the `cylmart.llm` modules for how each stage handles such rows. No stage truncates text or depends on the names of
extra columns, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from cylmart.llm.corpus import build_packing_plan, read_table
from cylmart.llm.decontamination import drop_contaminated
from cylmart.llm.language import drop_unidentified, fit_language_model
from cylmart.llm.near_duplicates import drop_near_duplicates
from cylmart.llm.quality import drop_low_quality, fit_quality_model
from cylmart.session import build_session
from cylmart.sources.scratch import new_output_location, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on heuristic weak labels for `docs`."""
    return drop_low_quality(docs, fit_quality_model(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently identified as one of the languages labelled in `docs`."""
    return drop_unidentified(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (similarity threshold 0.8 over five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into 4096-token sequences, returning one row per document chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to `<output>/<stage name>`."""
    output = output or new_output_location(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
