"""Row numbers and running totals that avoid sorting a whole table, or all rows of a key, in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from cylmart.operators.grouping import aggregate_by
from cylmart.sources.scratch import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at `first`, ordered by `order_by`, which must be unique per row."""
    return add_row_numbers_and_count(df, order_by, output_column, first)[0]


def add_row_numbers_and_count(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows numbered as in `add_row_numbers`, along with the row count.

    The rows are range partitioned and sorted, and each partition is offset by the row count of those before it.
    Range boundaries come from sampling, so the partitions are materialized before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _slot")
    )
    partition_id = f"int(shiftright(_slot, {ROW_BITS}))"
    # Collects only one row per shuffle partition, regardless of table size.
    row_counts = dict(
        aggregate_by(sorted_df, [partition_id], size="count(*)").collect()
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    numbered = sorted_df.selectExpr(
        "* EXCEPT (_slot)",
        f"{offset_expr} + _slot % {1 << ROW_BITS} AS {output_column}",
    )
    return numbered, sum(row_counts.values())


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running total of each amount per key. Use only for keys with a bounded number of rows."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return df.selectExpr(
        "*",
        *(
            f"sum({amount}) OVER ({window_spec}) AS {name}"
            for name, amount in amounts.items()
        ),
    )


def add_running_totals_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_columns: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Add running totals for keys with any number of rows, ordered by `block_columns`, then `order_by`.

    One window runs within each block, and a second, over one row per block, accumulates totals across
    blocks, so no task needs all rows of a key. Keys, block columns and amounts must not be null.
    """
    block_keys = [*keys, *block_columns]
    block_totals = aggregate_by(
        df,
        block_keys,
        **{f"_own_{name}": f"sum({amount})" for name, amount in amounts.items()},
    )
    cumulative = add_running_totals(
        block_totals,
        keys,
        block_columns,
        {f"_reached_{name}": f"_own_{name}" for name in amounts},
    )
    within_block = add_running_totals(
        df.join(cumulative, block_keys), block_keys, order_by, amounts
    )
    return within_block.selectExpr(
        *df.columns,
        *(f"_reached_{name} - _own_{name} + {name} AS {name}" for name in amounts),
    )
