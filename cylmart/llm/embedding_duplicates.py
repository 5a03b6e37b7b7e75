"""Group vectors whose cosine similarity meets a threshold, using cross-polytope LSH.

Identical vectors are deduplicated into one representative with a copy count. In each hash table, a vector is a *host*
(indexed vector) in its primary bucket, and a *guest* (query vector) in every bucket it probes, including the primary
one. Only keys are shuffled to find buckets with collisions, and vectors are joined to those buckets only. Oversized
buckets are split into cells of bounded size. Each cell verifies its candidates in double precision and emits link
counts and a few connecting edges instead of all pairs.

Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are rows with a
null vec_id. Vectors of different lengths are never linked. Every row counts as a vector, including duplicate rows, and
rows with the same vec_id share a component. Empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.llm import arrays
from cylmart.llm.cross_polytope import (
    CrossPolytopeLSH,
    find_first_collisions,
    normalize_vectors,
)
from cylmart.llm.tasks import Results, map_groups, map_partitions, map_chunks
from cylmart.operators.components import connected_components
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate, stack
from cylmart.sources.scratch import materialize

CELL_SIZE = 1024
_PAIRS_PER_BATCH = 1 << 18
_EARLY_DEDUP_TABLES = 4
# Bucket key layout, from the low bits: hash code (32 bits), table index (8 bits), vector length.
_TABLE_SHIFT, _LENGTH_SHIFT = 32, 40


def _serialize_vectors(embeddings: DataFrame) -> DataFrame:
    """Serialize each vector to bytes and add its SHA-256 digest. Both are null for rows that cannot be linked."""

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Results:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            offsets = arrays.lengths_to_offsets(
                batch["embedding"].value_lengths().fill_null(0).to_numpy()
            )
            is_valid = (arrays.sum_rows(~np.isfinite(values), offsets) == 0) & (
                arrays.sum_rows(values != 0, offsets) > 0
            )
            can_link = pc.and_(is_valid, batch["vec_id"].is_valid())
            yield batch["vec_id"], pc.if_else(
                can_link, arrays.to_binary(values, offsets), None
            )

    serialized = map_partitions(
        embeddings, serialize_batches, "vec_id bigint, vector binary"
    )
    return serialized.withColumn("digest", F.unhex(F.sha2("vector", 256)))


def _with_lsh_buckets(
    distinct_vectors: DataFrame, lsh: CrossPolytopeLSH, dtype: type
) -> DataFrame:
    """Add each vector's LSH buckets and a compact surrogate key."""

    def add_buckets(batch: pa.RecordBatch) -> Results:
        lengths = pc.binary_length(batch["vector"])
        for length in lengths.unique():
            same_length_rows = batch.filter(pc.equal(lengths, length))
            unit_vectors = normalize_vectors(
                arrays.matrix_from_binary(same_length_rows["vector"], dtype)
            )
            yield *same_length_rows.columns, arrays.matrix_to_binary(
                lsh.buckets(unit_vectors)
            )

    schema = (
        "digest binary, vec_id bigint, copies bigint, vector binary, buckets binary"
    )
    hashed = map_chunks(
        distinct_vectors, add_buckets, schema, by="vector", limit=1 << 17
    )
    return materialize(hashed.withColumn("key", F.monotonically_increasing_id()))


def _explode_probes(
    hashed: DataFrame, lsh: CrossPolytopeLSH, num_probes: int
) -> DataFrame:
    """Return (bucket, key, is_own) for the first `num_probes` buckets of each vector in each table."""

    def explode_batch(batch: pa.RecordBatch) -> Results:
        codes = arrays.matrix_from_binary(batch["buckets"], np.int32)
        table, probe = np.divmod(np.arange(lsh.tables * num_probes), num_probes)
        lengths = batch["length"].to_numpy()[:, None]
        buckets = (
            codes[:, table * lsh.probes + probe]
            | table << _TABLE_SHIFT
            | lengths << _LENGTH_SHIFT
        )
        yield buckets.ravel(), np.repeat(batch["key"].to_numpy(), len(probe)), np.tile(
            probe == 0, len(codes)
        )

    with_length = hashed.selectExpr(
        "key", "buckets", "bigint(length(vector)) AS length"
    )
    return map_chunks(
        with_length,
        explode_batch,
        "bucket bigint, key bigint, is_own boolean",
        by="buckets",
    )


def _find_colliding_probes(hashed: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Return the probes of buckets in which a host collides with another vector.

    Most probes hit an empty bucket, so only hosts are counted up front and the probes are shuffled just once. The host
    of a single-host bucket is added back only if another vector probes that bucket.
    """
    host_buckets = aggregate_by(
        _explode_probes(hashed, lsh, 1),
        ["bucket"],
        only_host="if(count(*) = 1, min(key), NULL)",
    )
    probes = _explode_probes(hashed, lsh, lsh.probes).join(
        host_buckets.hint("rebalance").hint("shuffle_hash"), "bucket"
    )
    collisions = materialize(probes.filter("only_host IS NULL OR NOT is_own"))
    single_hosts = (
        collisions.filter("only_host IS NOT NULL")
        .selectExpr("bucket", "only_host AS key", "true AS is_own")
        .distinct()
    )
    return collisions.drop("only_host").unionByName(single_hosts)


def _assign_cells(
    hashed: DataFrame, lsh: CrossPolytopeLSH, cell_size: int
) -> DataFrame:
    """Return (bucket, cell, key, is_host, is_guest). Each cell pairs a host chunk with a guest chunk of one bucket."""
    probes = _find_colliding_probes(hashed, lsh)
    bucket_counts = aggregate_by(
        probes, ["bucket"], hosts="count_if(is_own)", guests="count(*)"
    )
    chunked = join_aggregate(probes, bucket_counts, "bucket").selectExpr(
        "bucket",
        "key",
        f"ceil(hosts / {cell_size}) AS host_chunks",
        f"ceil(guests / {cell_size}) AS guest_chunks",
        "if(is_own, pmod(xxhash64(key), host_chunks), -1) AS host_chunk",
        "pmod(xxhash64(key), guest_chunks) AS guest_chunk",
    )
    guest_cells = "sequence(guest_chunk, host_chunks * guest_chunks - 1, guest_chunks)"
    host_cells = "if(host_chunk < 0, array(), sequence(host_chunk * guest_chunks, (host_chunk + 1) * guest_chunks - 1))"
    return chunked.selectExpr(
        "*", f"explode(array_union({guest_cells}, {host_cells})) AS cell"
    ).selectExpr(
        "bucket",
        "cell",
        "key",
        "cell div guest_chunks = host_chunk AS is_host",
        "cell % guest_chunks = guest_chunk AS is_guest",
    )


def _find_similar_pairs(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    primary_buckets: np.ndarray,
    tables: np.ndarray,
    threshold: float,
    dtype: type,
) -> Iterator[np.ndarray]:
    """Yield row indices of the (host, guest) pairs that meet the threshold within a cell, in batches of cells.

    Pairs that shared a primary bucket in an earlier table were already compared there. In a tight cluster this covers
    nearly all pairs, so the first few tables are checked before the pairs are enumerated.
    """
    values, vector_offsets = arrays.from_binary(batch["vector"], dtype)
    is_host, is_guest = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("is_host", "is_guest")
    )
    pair_buffer, pair_count = [], 0
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        unit_vectors = normalize_vectors(
            values[vector_offsets[start] : vector_offsets[stop]].reshape(
                stop - start, -1
            )
        )
        hosts = start + np.flatnonzero(is_host[start:stop])
        guests = start + np.flatnonzero(is_guest[start:stop])
        is_similar = (
            unit_vectors[hosts - start] @ unit_vectors[guests - start].T >= threshold
        )
        for earlier_table in range(min(tables[start], _EARLY_DEDUP_TABLES)):
            is_similar &= (
                primary_buckets[hosts, earlier_table, None]
                != primary_buckets[guests, earlier_table]
            )
        left, right = np.nonzero(is_similar)
        pair_buffer.append([hosts[left], guests[right]])
        pair_count += len(left)
        if pair_count >= _PAIRS_PER_BATCH or stop == batch.num_rows:
            yield np.hstack(pair_buffer)
            pair_buffer, pair_count = [], 0


def _verify_candidates(
    cells: DataFrame, lsh: CrossPolytopeLSH, threshold: float, dtype: type
) -> DataFrame:
    """Return the key, vec_id, link count and lowest connected ID of each linked vector within each cell."""

    def verify_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Results:
        keys, ids, copies = (
            batch[name].to_numpy() for name in ("key", "vec_id", "copies")
        )
        tables = batch["bucket"].to_numpy() >> _TABLE_SHIFT & 0xFF
        buckets = arrays.matrix_from_binary(batch["buckets"], np.int32).reshape(
            -1, lsh.tables, lsh.probes
        )
        for pairs in _find_similar_pairs(
            batch, offsets, buckets[..., 0], tables, threshold, dtype
        ):
            pairs = pairs[
                :, find_first_collisions(buckets, keys, *pairs, tables[pairs[0]])
            ]
            link_counts = np.bincount(
                pairs.ravel(), copies[pairs[::-1].ravel()], len(keys)
            ).astype(np.int64)
            linked = np.flatnonzero(link_counts)
            yield keys[linked], ids[linked], link_counts[linked], ids[
                arrays.label_connected_components(len(keys), *pairs)[linked]
            ]

    schema = "key bigint, vec_id bigint, links bigint, linked_id bigint"
    return map_groups(cells, ["bucket", "cell"], verify_batch, schema, ["vec_id"])


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group (vec_id, embedding) rows by similarity, returning vec_id, n_links, component_id and `kept` for each.

    n_links is the number of other vectors directly linked to the vector, and component_id is the lowest ID in its
    connected component. `kept` is true if that ID is its own. `cell_size` bounds per-task work without affecting results.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    element_type, dtype = (
        ("float", np.float32) if is_float32 else ("double", np.float64)
    )
    typed = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    serialized = materialize(_serialize_vectors(typed))
    valid_vectors = serialized.filter("digest IS NOT NULL")
    distinct_vectors = aggregate_by(
        valid_vectors,
        ["digest"],
        vec_id="min(vec_id)",
        copies="count(*)",
        vector="first(vector)",
    )
    hashed = _with_lsh_buckets(distinct_vectors, lsh, dtype)
    cells = _assign_cells(hashed, lsh, cell_size).join(hashed.drop("digest"), "key")
    edges = _verify_candidates(cells, lsh, threshold, dtype)
    edges = materialize(
        aggregate_by(edges, ["key", "vec_id", "linked_id"], links="sum(links)")
    )
    components = connected_components(edges.select("vec_id", "linked_id")).toDF(
        "vec_id", "component"
    )
    with_link_counts = hashed.join(
        aggregate_by(edges, ["key"], links="sum(links)"), "key", "left"
    )
    labels = with_link_counts.join(components, "vec_id", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )
    unlinkable = serialized.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    grouped = stack(valid_vectors.join(labels, "digest"), unlinkable)
    return grouped.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )
