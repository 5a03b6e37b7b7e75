"""Shard documents using fixed virtual slots and a persisted, versioned slot-to-shard map.

Documents are assigned to slots by content hash, so exact duplicates share a shard and cannot leak across shard-based
dataset splits. The exception is a skewed text whose duplicates would fill more than half a shard: its rows are
distributed by doc_id, and its hash is recorded in the map. Sizes are aggregated per slot and rebalancing only updates
the map, so changing the shard count or growing the corpus moves few slots and requires no rehashing. All row-level
processing uses Spark built-in functions.

A document's size is the UTF-8 byte length of its text plus one for a separator; null text has length 0. Every row is
assigned a shard, including duplicates and rows with a null doc_id. Empty input produces empty output and a map that
assigns slots round-robin.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cylmart.operators.grouping import aggregate_by
from cylmart.operators.ordering import add_row_numbers
from cylmart.sources import files
from cylmart.sources.scratch import materialize

NUM_SLOTS = 4096
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean shard size.
IMBALANCE_TOLERANCE = 0.01
_SIZE_EXPR = "coalesce(octet_length(text), 0) + 1L"
_CONTENT_HASH_EXPR = "xxhash64(CAST(text AS string))"


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from JSON, so the query planner sees one literal instead of thousands."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, plus the hashes of skewed texts that are distributed across all slots."""

    version: int
    shards: int
    owners: Sequence[int]
    spread: Sequence[int]

    def slot(self, content_hash: Column) -> Column:
        id_hash = F.xxhash64(F.col("doc_id").cast("long"))
        key = F.when(
            F.array_contains(_array_literal(self.spread), content_hash), id_hash
        ).otherwise(content_hash)
        return F.pmod(key, F.lit(len(self.owners))).cast("int")

    def shard(self, slot: Column) -> Column:
        return _array_literal(self.owners)[slot].cast("int")


def _slot_map_file_name(version: int) -> str:
    return f"slots-{version:06}.json"


def load_slot_map(
    spark: SparkSession, location: str, version: int | None = None
) -> SlotMap | None:
    """Load the given slot map version (latest by default) from `location`, or return None if it does not exist."""
    prefix = "slots-" if version is None else _slot_map_file_name(version)
    file_names = [
        name for name in files.list_dir(spark, location) if name.startswith(prefix)
    ]
    return (
        SlotMap(**json.loads(files.read_text(spark, f"{location}/{file_names[-1]}")))
        if file_names
        else None
    )


def rebalance_slots(
    assignments: Sequence[int], slot_sizes: Sequence[int], num_shards: int
) -> list[int]:
    """Return slot-to-shard assignments that balance shard sizes while moving few slots.

    Slots without a valid shard are assigned, largest first, to the least loaded shard. Then the slot that best narrows
    the gap is moved from the most loaded shard to the least loaded, until the gap is within tolerance or no move helps.
    """
    assignments, loads = list(assignments), [0] * num_shards
    for slot, shard in enumerate(assignments):
        if 0 <= shard < num_shards:
            loads[shard] += slot_sizes[slot]
    unassigned_slots = [
        slot for slot, shard in enumerate(assignments) if not 0 <= shard < num_shards
    ]
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        assignments[slot] = (
            loads.index(min(loads)) if slot_sizes[slot] else slot % num_shards
        )
        loads[assignments[slot]] += slot_sizes[slot]
    while (gap := max(loads) - min(loads)) > IMBALANCE_TOLERANCE * sum(
        loads
    ) / num_shards:
        source_shard, target_shard = loads.index(max(loads)), loads.index(min(loads))
        candidates = [
            slot
            for slot, shard in enumerate(assignments)
            if shard == source_shard and 0 < slot_sizes[slot] < gap
        ]
        if not candidates:
            break
        slot = min(candidates, key=lambda slot: abs(2 * slot_sizes[slot] - gap))
        assignments[slot] = target_shard
        loads[source_shard] -= slot_sizes[slot]
        loads[target_shard] += slot_sizes[slot]
    return assignments


def _find_skewed_hashes(metadata_df: DataFrame, num_shards: int) -> set[int]:
    """Return the hashes of texts whose duplicates fill over half a shard. There are fewer than 2 * `num_shards`."""
    total_bytes = metadata_df.agg(F.sum("size")).first()[0] or 0
    hash_stats_df = aggregate_by(
        metadata_df, ["content"], size="sum(size)", copies="count(*)"
    )
    return {
        row.content
        for row in hash_stats_df.filter(
            f"copies > 1 AND size > {total_bytes // (2 * num_shards)}"
        ).collect()
    }


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    map_location: str,
    num_slots: int = NUM_SLOTS,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rebalance the slot map at `map_location`, save a new version if it changed, and assign documents to shards.

    Returns one row per document: doc_id, size, virtual_slot, shard, `position` within the shard (consecutive from 0,
    ordered by doc_id), map_version and the columns in `carry`. `num_slots` applies only when creating a new map. Texts
    are read once and never shuffled.
    """
    spark = documents.sparkSession
    previous_map = load_slot_map(spark, map_location) or SlotMap(
        0, 0, [-1] * num_slots, []
    )
    if not 1 <= num_shards <= len(previous_map.owners):
        raise ValueError(f"There must be from 1 to {len(previous_map.owners)} shards")
    columns = {
        "size": F.expr(_SIZE_EXPR),
        "content": F.expr(_CONTENT_HASH_EXPR),
        **(carry or {}),
    }
    metadata_df = materialize(
        documents.select(
            "doc_id", *(column.alias(name) for name, column in columns.items())
        )
    )
    slot_map = replace(
        previous_map,
        shards=num_shards,
        spread=sorted(
            {*previous_map.spread, *_find_skewed_hashes(metadata_df, num_shards)}
        ),
    )
    metadata_df = metadata_df.withColumn(
        "virtual_slot", slot_map.slot(F.col("content"))
    )
    slot_stats = aggregate_by(
        metadata_df, ["virtual_slot"], size="sum(size)", records="count(*)"
    ).collect()
    slot_sizes = [0] * len(previous_map.owners)
    shard_row_counts = [0] * num_shards
    for slot, size, _ in slot_stats:
        slot_sizes[slot] = size
    slot_map = replace(
        slot_map, owners=rebalance_slots(previous_map.owners, slot_sizes, num_shards)
    )
    if slot_map != previous_map:
        slot_map = replace(slot_map, version=previous_map.version + 1)
        files.create_text_file(
            spark,
            f"{map_location}/{_slot_map_file_name(slot_map.version)}",
            json.dumps(asdict(slot_map)),
        )
    for slot, _, row_count in slot_stats:
        shard_row_counts[slot_map.owners[slot]] += row_count
    sharded_df = metadata_df.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    numbered_df = add_row_numbers(
        sharded_df, ["shard", "doc_id", "content"], "position", first=0
    )
    position = (
        F.col("position")
        - _array_literal([0, *accumulate(shard_row_counts)])[F.col("shard")]
    )
    return numbered_df.withColumns(
        {"position": position, "map_version": F.lit(slot_map.version)}
    ).drop("content")


def write_shards(documents: DataFrame, slot_map: SlotMap, location: str) -> None:
    """Write full documents to a new location as Parquet, partitioned by `shard`.

    Multiple tasks may write to the same `shard=N` directory. An existing `shard` column is overwritten.
    """
    sharded_df = documents.withColumn(
        "shard", slot_map.shard(slot_map.slot(F.expr(_CONTENT_HASH_EXPR)))
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
