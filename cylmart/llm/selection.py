"""Filter documents by key or sample them at random, without shuffling the text column where possible."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cylmart.operators.grouping import aggregate_by

# Keys are fixed-width, so a broadcast hash table of this many stays under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
MAX_STRATA = 1000


def _join_keys(df: DataFrame, key: Column, keys_df: DataFrame, how: str) -> DataFrame:
    key_alias = "_" + max(df.columns, key=len)
    keys_df = keys_df.toDF(key_alias)
    keys_df = F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
    return df.join(keys_df, key == keys_df[0], how)


def semi_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is in `keys_df`, a materialized single-column table (broadcast if small, else shuffled)."""
    return _join_keys(df, key, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is not in `keys_df`, the complement of `semi_join_keys`."""
    return _join_keys(df, key, keys_df, "left_anti")


def sample_texts(
    df: DataFrame, stratum: Column, max_texts: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect a stratified training sample of distinct texts, capped at `max_texts` and `max_bytes` per stratum.

    Returns the columns stratum and text, ordered by the seeded text hash used for sampling. Hashing makes the sample
    independent of partitioning, and a heavily duplicated text is no more likely to be selected and cannot displace
    other texts. Texts that are empty or larger than `max_bytes` are excluded.
    """
    texts_df = df.select(stratum.alias("stratum"), F.col("text").cast("string")).filter(
        "stratum IS NOT NULL"
    )
    texts_df = texts_df.filter(F.octet_length("text").between(1, max_bytes))
    stratum_sizes = (
        aggregate_by(texts_df, ["stratum"], size="approx_count_distinct(text)")
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(f"There are more than {MAX_STRATA} classes to learn")
    # Oversample by 2x, since both the distinct count and the resulting sample size are approximate.
    sampling_rates = F.map_from_arrays(
        F.lit([name for name, _ in stratum_sizes]).cast("array<string>"),
        F.lit([2 * max_texts / size for _, size in stratum_sizes]).cast(
            "array<double>"
        ),
    )
    candidates_df = texts_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5
    )
    candidates_df = candidates_df.filter(
        F.col("draw") < sampling_rates[F.col("stratum")]
    )
    window = Window.partitionBy("stratum").orderBy("draw")
    within_limits = (F.row_number().over(window) <= max_texts) & (
        F.sum(F.octet_length("text")).over(window) <= max_bytes
    )
    sample_df = (
        candidates_df.distinct().withColumn("fits", within_limits).filter("fits")
    )
    return sample_df.orderBy("draw", "stratum").select("stratum", "text").toArrow()
