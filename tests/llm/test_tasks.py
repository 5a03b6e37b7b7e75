from cylmart.llm.tasks import BATCH_BYTES, map_groups, map_partitions

TEXT_BYTES = 100_000


def test_map_partitions_bounds_batch_size_without_truncating_texts(spark):
    def measure_batches(batches):
        return (
            ([batch.nbytes], [sum(map(len, batch["text"].to_pylist()))])
            for batch in batches
        )

    texts_df = spark.range(0, 200, numPartitions=1).selectExpr(
        f"repeat('a', {TEXT_BYTES}) AS text"
    )
    batch_sizes, char_counts = zip(
        *map_partitions(
            texts_df, measure_batches, "size bigint, characters bigint"
        ).collect()
    )
    assert max(batch_sizes) < BATCH_BYTES + 2 * TEXT_BYTES
    assert sum(char_counts) == 200 * TEXT_BYTES


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark, configure):
    def list_groups(batch, offsets):
        ids = batch["id"].to_pylist()
        yield [[ids[start:stop] for start, stop in zip(offsets, offsets[1:])]]

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(100).selectExpr("id", "floor(sqrt(id)) AS root")
    groups = map_groups(
        df, ["root"], list_groups, "ids array<bigint>", ["id"]
    ).collect()
    assert sorted(group.ids for group in groups) == [
        list(range(root**2, (root + 1) ** 2)) for root in range(10)
    ]
