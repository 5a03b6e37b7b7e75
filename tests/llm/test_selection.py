import pytest
from pyspark.sql import functions as F

from cylmart.llm import selection
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_up_to_the_limit(
    spark, configure, monkeypatch, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", limit)
    corpus_df = documents(spark, [(None, ""), (1, ""), (2, ""), (3, "")])
    keys_df = spark.range(1, 3).toDF("doc_id")
    unmatched_df = selection.anti_join_keys(corpus_df, F.col("doc_id"), keys_df)
    assert join in unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert unmatched_df.columns == corpus_df.columns
    assert collect_sorted_rows(unmatched_df, "doc_id") == [(None,), (3,)]
    assert collect_sorted_rows(
        selection.semi_join_keys(corpus_df, F.col("doc_id"), keys_df), "doc_id"
    ) == [(1,), (2,)]


def test_sample_respects_per_stratum_limits_regardless_of_partitioning(spark):
    common_rows = [
        (doc_id, generate_text(doc_id, 4), "common") for doc_id in range(500)
    ]
    long_rows = [(doc_id, generate_text(doc_id, 50), "wordy") for doc_id in range(50)]
    edge_case_rows = [
        (0, "rare", "rare"),
        (1, "rare", "rare"),
        (2, "x" * 2001, "rare"),
        (3, None, "rare"),
        (4, "none", None),
    ]
    corpus_df = documents(spark, common_rows + long_rows + edge_case_rows)
    sample = selection.sample_texts(corpus_df, F.col("lang"), 20, 2000, seed=1)
    texts_by_stratum = sample.to_pandas().groupby("stratum").text.agg(list)
    assert len(texts_by_stratum["common"]) == 20
    assert 1500 < len("".join(texts_by_stratum["wordy"])) <= 2000
    assert texts_by_stratum["rare"] == ["rare"]
    assert selection.sample_texts(
        corpus_df.coalesce(1), F.col("lang"), 20, 2000, seed=1
    ).equals(sample)


def test_duplicate_and_missing_texts_do_not_reduce_sample_size(spark):
    texts = [
        *(generate_text(seed, 4) for seed in range(60)),
        *["copied", None, ""] * 2000,
    ]
    sample = selection.sample_texts(
        documents(spark, enumerate(texts)), F.lit("all"), 20, 2000, seed=1
    )
    assert len(set(sample["text"].to_pylist())) == 20
