"""A deterministic train/test split that keeps its proportions on tables with many duplicate rows."""

from pyspark.sql import DataFrame

from cylmart.operators.grouping import aggregate_by

_HASH_BUCKETS = 1 << 30
# Maximum number of copies of one row that a single task generates.
COPIES_PER_TASK = 100_000


def train_test_split(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Return the distinct rows with a `split` of 'train' or 'test' and the number of `copies` in that split.

    Assignment uses a hash of the row and the seed, so it is independent of partitioning and task retries.
    A hash alone would put all duplicates of a row in the same split, so they are divided proportionally.
    """
    uniform_hash = f"pmod(xxhash64({seed}, {', '.join(df.columns)}), {_HASH_BUCKETS}) / {_HASH_BUCKETS}"
    counts = aggregate_by(
        df,
        df.columns,
        _all="count(*)",
        _test=f"floor(count(*) * {test_fraction}D + {uniform_hash})",
    )
    splits_expr = "stack(2, 'train', _all - _test, 'test', _test) AS (split, copies)"
    return counts.selectExpr(*df.columns, splits_expr).filter("copies > 0")


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, distributing large counts across multiple tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_TASK}L)) AS _done"
    ).hint("rebalance")
    chunk_size = f"int(least(copies - _done, {COPIES_PER_TASK}))"
    return chunks.selectExpr(
        "*", f"explode(array_repeat(0, {chunk_size})) AS _copy"
    ).drop("copies", "_done", "_copy")
