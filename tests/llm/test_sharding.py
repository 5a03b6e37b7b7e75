import zlib

import pytest

from cylmart.llm import queries
from cylmart.llm.corpus import read_table
from cylmart.llm.sharding import (
    NUM_SLOTS,
    rebalance_slots,
    load_slot_map,
    shard_documents,
    write_shards,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    build_rows_with_edge_cases,
)


def assert_balanced_and_contiguous(
    sharded_pdf, num_shards: int, position_col: str = "position"
) -> None:
    by_shard = sharded_pdf.groupby("shard")
    assert list(by_shard.groups) == list(range(num_shards))
    assert by_shard["size"].sum().tolist() == pytest.approx(
        [sharded_pdf["size"].sum() / num_shards] * num_shards, rel=0.01
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in by_shard[position_col]
    )


def test_query_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    sharded_pdf = sharded_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id", "full"
    ).toPandas()
    encoded = sharded_pdf.text.str.encode("utf-8")
    assert_balanced_and_contiguous(sharded_pdf, 16, "slot")
    assert sharded_pdf["size"].equals(encoded.map(len) + 1)
    assert sharded_pdf.text_crc32.equals(encoded.map(zlib.crc32))
    assert sharded_pdf.groupby("text").shard.nunique().eq(1).all()


def test_adding_shard_minimizes_data_movement_and_retains_old_map_versions(
    spark, tmp_path
):
    texts = [
        generate_text(0, 30) if seed % 3 == 0 else generate_text(seed, 30)
        for seed in range(3000)
    ]
    corpus_df = documents(spark, enumerate(texts))
    map_path = str(tmp_path / "map")
    runs = [
        shard_documents(corpus_df, num_shards, map_path).toPandas()
        for num_shards in (4, 4, 5)
    ]
    initial_pdf, rerun_pdf, resharded_pdf = (
        run.set_index("doc_id").sort_index() for run in runs
    )
    assert_balanced_and_contiguous(initial_pdf, 4)
    assert_balanced_and_contiguous(resharded_pdf, 5)
    assert rerun_pdf.equals(initial_pdf)
    assert resharded_pdf.virtual_slot.equals(initial_pdf.virtual_slot)
    assert (resharded_pdf.shard != initial_pdf.shard).mean() == pytest.approx(
        1 / 5, abs=0.02
    )
    assert (
        load_slot_map(spark, map_path).version,
        load_slot_map(spark, map_path, 1).shards,
    ) == (2, 4)
    write_shards(corpus_df, load_slot_map(spark, map_path, 1), str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == list(initial_pdf.shard.items())


def test_removing_shard_reassigns_only_its_slots():
    assert rebalance_slots([0, 1, 2, 0, 1, 2], [5] * 6, 2) == [0, 1, 0, 0, 1, 1]


def test_assigns_every_edge_case_row_to_a_shard(spark, tmp_path):
    rows = build_rows_with_edge_cases([])
    sharded_df = shard_documents(documents(spark, rows), 3, str(tmp_path))
    assert collect_sorted_rows(sharded_df, "doc_id", "size") == sort_rows(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert sharded_df.select("shard", "position").distinct().count() == len(rows)


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    assert shard_documents(documents(spark, []), 4, str(tmp_path)).count() == 0
    assert load_slot_map(spark, str(tmp_path)).owners == [0, 1, 2, 3] * (NUM_SLOTS // 4)
    with pytest.raises(ValueError, match="shards"):
        shard_documents(documents(spark, []), NUM_SLOTS + 1, str(tmp_path))
