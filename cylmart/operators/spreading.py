"""Repartitioning sized by row count, so that per-task memory does not grow with the table."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from cylmart.operators.grouping import aggregate_by

# A task can group or sort this many rows in a few hundred megabytes, without spilling.
MAX_TASK_ROWS = 500_000
MIN_ROWS_PER_TASK = 20_000
# The number of buckets per day scales up from this minimum with the row count, so each bucket fits in a task.
MIN_BUCKETS_PER_DAY = 16
DAY_BUCKET_COLUMN = "_daypart"
# Expected number of sampled rows for a key with MAX_TASK_ROWS rows.
_HOT_KEY_SAMPLE_THRESHOLD = 200


def spread(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, choosing the number of partitions from `count`, the approximate row count."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(
            ceil(count / MAX_TASK_ROWS), min(count // MIN_ROWS_PER_TASK, parallelism), 2
        ),
        *keys,
    )


def _has_hot_key(df: DataFrame, count: int, key: str) -> bool:
    if count <= MAX_TASK_ROWS:
        return False
    sample = df.select(key).sample(_HOT_KEY_SAMPLE_THRESHOLD / MAX_TASK_ROWS, seed=0)
    return (
        not aggregate_by(sample, [key], draws="count(*)")
        .filter(f"draws > {_HOT_KEY_SAMPLE_THRESHOLD}")
        .isEmpty()
    )


def aggregate_and_repartition(
    df: DataFrame,
    source: DataFrame,
    count: int,
    keys: Sequence[str],
    **aggregations: str,
) -> DataFrame:
    """Aggregate `df` by `keys` and partition by the first key. `df` derives from `source`, which has `count` rows.

    Both steps share one shuffle, unless that key is so skewed in `source` that one value would overload a
    task. In that case the rows are aggregated before repartitioning. The result is the same either way.
    """
    if _has_hot_key(source, count, keys[0]):
        return spread(aggregate_by(df, keys, **aggregations), count, keys[0])
    return aggregate_by(spread(df, count, keys[0]), keys, **aggregations)


def repartition_by_day(
    df: DataFrame, count: int, day: str, *bucket_by: str
) -> DataFrame:
    """Repartition by `day` and a hash bucket of the `bucket_by` columns, added as DAY_BUCKET_COLUMN.

    Any grouping that includes `day` and DAY_BUCKET_COLUMN then needs no further shuffle.
    """
    num_buckets = max(MIN_BUCKETS_PER_DAY, count // (4 * MAX_TASK_ROWS))
    bucketed = df.selectExpr(
        f"pmod(hash({', '.join(bucket_by)}), {num_buckets}) AS {DAY_BUCKET_COLUMN}", "*"
    )
    return spread(bucketed, count, day, DAY_BUCKET_COLUMN)
