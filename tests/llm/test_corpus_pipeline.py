import corpus_pipeline
from tests.llm.corpus import documents, replace_random_words, generate_text, table

QUESTION = generate_text(500, 30)


def write_tables(spark, folder, rows) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    table(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_expected_rows_and_clean_documents_are_packed(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 30)
    ]
    clean_rows += [
        (60, generate_text(60, 30_000), None),
        (None, generate_text(61, 50), "north"),
    ]
    # Synthetic bad rows: spam, an unknown language, duplicates and a benchmark leak.
    spam_rows = [(102 + i, f"WIN{i}!!! $$$ " * 40, "north") for i in range(8)]
    bad_rows_by_stage = {
        "quality": [(100, None, None), (101, "", "north"), *spam_rows],
        "language": [(200, "Αυτή η πρόταση γράφτηκε μόνο για τη δοκιμή.", None)],
        "near_duplicates": [
            (300, clean_rows[0][1], "north"),
            (301, replace_random_words(clean_rows[1][1], 1, 2), "south"),
        ],
        "decontamination": [(400, f"{generate_text(400, 80)} {QUESTION}", "north")],
    }
    rows = [
        *clean_rows,
        clean_rows[5],
        *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows), str(tmp_path / "stages")
    )
    remaining_ids = {row[0] for row in rows}
    for stage, bad_rows in bad_rows_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        remaining_ids -= {bad_row[0] for bad_row in bad_rows}
        assert stage_df.dtypes == documents(spark, []).dtypes
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == remaining_ids
    assert {segment.doc_id for segment in packed_df.collect()} == remaining_ids
    assert packed_df.filter("start = 0").count() == len(clean_rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
