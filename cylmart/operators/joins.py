"""Null-safe and skew-aware joins, and prefilters that reduce join input."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.operators.grouping import aggregate_by
from cylmart.sources.scratch import materialize

# A known hot key is salted across up to this many tasks.
NUM_SALTS = 1024
# A hash table of this many ids takes less than 100 MB.
MAX_BROADCAST_IDS = 2_000_000
# Maximum number of 64-bit words in a bitmap filter. Prime, so that evenly spaced ids use every word.
SIEVE_WORDS = 1_048_573
# Number of low bits used to index the bitmap. Their range roughly matches the bitmap's size.
_BITMAP_INDEX_BITS = 26


def _null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on a hash of the keys, and compare the keys themselves only where the hashes match.

    Spark would otherwise shuffle and sort by two expressions per key instead of by a single hash. The
    comparisons are wrapped in `least` so that the optimizer does not extract them as join keys.
    """
    dtypes = dict(df.dtypes)
    other = other.selectExpr(
        *(f"CAST({key} AS {dtypes[key]}) AS _other_{key}" for key in keys)
    )
    hashes_match = F.xxhash64(*keys) == F.xxhash64(*other.columns)
    key_comparisons = ", ".join(f"{key} <=> _other_{key}" for key in keys)
    return df.join(other, hashes_match & F.expr(f"least({key_comparisons}, true)"), how)


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in `other` on `keys`, treating nulls as equal."""
    return _null_safe_join(df, other, keys, "left_anti")


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a match in `other` on `keys`, treating nulls as equal."""
    return _null_safe_join(df, other, keys, "left_semi")


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate grouped by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's
    own shuffle, and Spark would reuse the aggregate's partitioning instead of shuffling it. Rebalancing the
    aggregate, which has one row per key, prevents that reuse at the cost of extra shuffling.
    """
    return df.join(aggregated.hint("rebalance"), keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, is_hot_key: str, salt_by: str, how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting rows that match `is_hot_key` with a hash of `salt_by`.

    Lookup rows for hot keys are replicated once per salt. AQE still splits any other hot
    key, but only once its partition has grown large.
    """
    salted = df.selectExpr(
        "*", f"if({is_hot_key}, pmod(hash({salt_by}), {NUM_SALTS}), 0) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*",
        f"explode(if({is_hot_key}, sequence(0, {NUM_SALTS - 1}), array(0))) AS _salt",
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def filter_by_id_range(df: DataFrame, other: DataFrame, id_column: str) -> DataFrame:
    """Filter to the min/max id range of `other`, using a predicate that can be pushed down for file skipping."""
    min_id, max_id = other.selectExpr(f"min({id_column})", f"max({id_column})").first()
    return df.filter(
        "false"
        if min_id is None
        else f"{id_column} >= {min_id} AND {id_column} <= {max_id}"
    )


def _bit_mask_sql(bit_index: str) -> str:
    return f"shiftleft(1L, int({bit_index} & 63))"


def prefilter_by_bitmap(df: DataFrame, other: DataFrame, key_expr: str) -> DataFrame:
    """Keep all rows whose `key_expr` (an id or hash) occurs in `other`, and drop most others without shuffling `df`.

    The keys in `other` are encoded in a bounded-size bitmap, which is broadcast. As with a Bloom filter, collisions
    cause false positives, so this reduces a join's input but does not replace the join. Null keys are dropped.
    The bit index is offset by a hash of the key's high bits, so that id sequences that differ only in those bits,
    such as one sequence per source, do not map to the same positions.
    """
    bit_index = f"((bigint({key_expr}) & {(1 << _BITMAP_INDEX_BITS) - 1}) + hash(shiftright(bigint({key_expr}), {_BITMAP_INDEX_BITS})))"
    word_index = f"pmod(shiftright({bit_index}, 6), {SIEVE_WORDS})"
    mask = _bit_mask_sql(bit_index)
    bitmap = aggregate_by(other, [f"{word_index} AS _word"], _bits=f"bit_or({mask})")
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = _word AND (_bits & {mask}) <> 0"),
        "left_semi",
    )


def semi_join_with_flag(
    df: DataFrame, other: DataFrame, id_column: str, flag: str
) -> DataFrame:
    """Semi join to `other` on `id_column`, adding a `flag` column that is true if it is true for any match.

    Each block of 64 consecutive ids is losslessly encoded as one row with two bitmaps. If there are few enough
    blocks to broadcast and broadcast joins are enabled, `df` is not shuffled.
    """
    block_key = f"{id_column}_block"
    mask = _bit_mask_sql(id_column)
    block_expr = f"shiftright({id_column}, 6) AS {block_key}"
    bitmaps = materialize(
        aggregate_by(
            other,
            [block_expr],
            _known=f"bit_or({mask})",
            _flagged=f"bit_or(if({flag}, {mask}, 0L))",
        )
    )
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and bitmaps.count() <= MAX_BROADCAST_IDS:
        bitmaps = F.broadcast(bitmaps)
    matched = (
        df.selectExpr("*", block_expr)
        .join(bitmaps, block_key)
        .filter(f"(_known & {mask}) <> 0")
    )
    return matched.selectExpr(*df.columns, f"(_flagged & {mask}) <> 0 AS {flag}")


def prefilter_by_stored_ids(
    df: DataFrame, stored: DataFrame, id_column: str
) -> DataFrame:
    """Prefilter to the ids in `stored` without a shuffle: exactly if it can be broadcast, otherwise by id range."""
    if stored.count() > MAX_BROADCAST_IDS:
        return filter_by_id_range(df, stored, id_column)
    return df.join(F.broadcast(stored.select(id_column)), id_column, "left_semi")


def stack(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
