"""Group near-duplicate documents using a chosen-path set similarity join.

1. Convert each text to a set of word shingles, keeping only a fingerprint and a MinHash signature (`tokens`).
   Documents with identical sets are deduplicated, with the lowest ID as their representative.
2. Route representatives down independent trees, several levels per shuffle. A node stops branching once it is small.
3. Compare all documents in a small node by signature. A node that is still oversized at maximum depth holds a large
   group of near duplicates. Its members are first compared with its pivot (lowest ID), which connects most of them.
   Only those outside the largest component are then compared with every member, in cells of bounded size.
4. Verify candidates on their full shingle sets. Pairs are never materialized: likely matches are assigned to blocks,
   and a document's set is sent once to each *tile* (a pair of blocks) in which it has a candidate.
5. Emit just enough edges from each tile to connect its matching documents. The connected components are the groups.

Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit hash. A text shorter
than the shingle size forms a single shingle. Texts that are null or have no words are never linked, nor are rows with a
null doc_id. Rows with the same doc_id share their links. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.llm import arrays, chosen_path
from cylmart.llm.selection import semi_join_keys, anti_join_keys
from cylmart.llm.tasks import Results, map_groups, map_chunks, select_texts
from cylmart.llm.words import compute_shingle_sets
from cylmart.operators.components import connected_components
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate, stack
from cylmart.sources.scratch import materialize

# A document takes up one block slot per this many shingles, rounded up.
SHINGLES_PER_BLOCK_SLOT = 1024
# A document's candidates from this many cells of each of its nodes are merged in one aggregation group.
CELLS_PER_BATCH = 16
_TILE_KEY_EXPR = "xxhash64(least(block, other), greatest(block, other)) AS tile"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    `recall` is the probability of finding a pair exactly at the threshold that has to traverse the full tree depth of
    `levels_per_descent * descents`; recall for other pairs is far higher. More descents help when billions of documents
    share half their text. `node_size` and `block_size`, both in documents, bound per-task work without affecting results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    levels_per_descent: int = 6
    descents: int = 2
    node_size: int = 1024
    block_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        return chosen_path.num_trees_for_recall(
            self.recall, self.threshold, self.levels_per_descent * self.descents
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Results:
        shingles, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
        checksums = [
            arrays.sum_rows(values, offsets, np.uint64)
            for values in (shingles, arrays.mix64(shingles))
        ]
        signatures = chosen_path.compute_minhash_signatures(shingles, offsets)
        yield batch["doc_id"], np.diff(offsets), *map(
            arrays.matrix_to_binary, (np.column_stack(checksums), signatures)
        )

    return map_chunks(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, fingerprint binary, tokens binary",
    )


def _expand_nodes(frontier: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Descend from each document's `nodes` and return the members of descendant nodes with at least two documents.

    Each row includes the node's lowest ID as `pivot`, and an `is_crowded` flag for nodes larger than `node_size`.
    """

    def descend(batch: pa.RecordBatch) -> Results:
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        rows = arrays.owners(
            arrays.lengths_to_offsets(batch["nodes"].value_lengths().to_numpy())
        )
        signatures = arrays.matrix_from_binary(batch["tokens"], np.uint16)
        nodes, rows = chosen_path.descend_tree(
            nodes, rows, signatures, config.levels_per_descent, config.threshold
        )
        yield nodes.view(np.int64), batch["doc_id"].take(rows)

    members = map_chunks(
        frontier.select("doc_id", "tokens", "nodes"),
        descend,
        "node bigint, doc_id bigint",
        "tokens",
    )
    shared_nodes = aggregate_by(
        members, ["node"], size="count(*)", pivot="min(doc_id)"
    ).filter("size > 1")
    shared_nodes = shared_nodes.selectExpr(
        "node", "pivot", f"size > {config.node_size} AS is_crowded"
    )
    return materialize(
        members.join(shared_nodes.hint("rebalance").hint("shuffle_hash"), "node")
    )


def _assign_blocks(documents: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition the documents of each `family` (the blocking key) into the minimum number of blocks."""
    num_blocks_expr = (
        f"ceil(sum(ceil(n_shingles / {SHINGLES_PER_BLOCK_SLOT})) / {block_size})"
    )
    with_block_counts = join_aggregate(
        documents, aggregate_by(documents, ["family"], blocks=num_blocks_expr), "family"
    )
    block_expr = "xxhash64(family, pmod(xxhash64(doc_id), blocks)) AS block"
    return materialize(
        with_block_counts.selectExpr(
            "doc_id", "n_shingles", "tokens", "family", "component", block_expr
        )
    )


def _assign_blocks_by_component(
    doc_blocks: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Label documents with their component and reassign blocks, giving each large component its own blocking key.

    The remaining documents then occupy few blocks, so members of large components are sent to few tiles.
    """
    labelled = doc_blocks.drop("component").join(components, "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    with_sizes = join_aggregate(
        labelled,
        aggregate_by(components, ["component"], members="count(*)"),
        "component",
        "left",
    )
    blocking_key = F.expr(f"if(members >= {block_size}, xxhash64(component), family)")
    return _assign_blocks(
        materialize(with_sizes.withColumn("family", blocking_key)), block_size
    )


def _split_oversized_nodes(
    oversized: DataFrame, doc_blocks: DataFrame, node_size: int
) -> DataFrame:
    """Split nodes into cells for comparing members outside the node's largest component with all other members.

    Members are hashed into numbered chunks, with those outside the largest component first. Each cell pairs one of
    those outer chunks with a higher-numbered chunk.
    """
    labelled = oversized.join(doc_blocks, "doc_id").select(
        "node", "doc_id", "component"
    )
    component_sizes = aggregate_by(labelled, ["node", "component"], members="count(*)")
    node_stats = aggregate_by(
        component_sizes,
        ["node"],
        size="sum(members)",
        largest="max(struct(members, component))",
    )
    chunked = join_aggregate(
        labelled, node_stats.filter("size > largest.members"), "node"
    )
    chunked = chunked.selectExpr(
        "*",
        f"ceil((size - largest.members) / {node_size}) AS outer_chunks",
        f"ceil(largest.members / {node_size}) AS inner_chunks",
        "xxhash64(doc_id, node) AS draw",
        "if(component = largest.component, outer_chunks + pmod(draw, inner_chunks), pmod(draw, outer_chunks)) AS chunk",
    )
    partners_expr = "array_remove(sequence(0L, outer_chunks + if(chunk < outer_chunks, inner_chunks, 0) - 1), chunk)"
    return chunked.selectExpr("*", f"explode({partners_expr}) AS partner").selectExpr(
        "xxhash64(node, least(chunk, partner), greatest(chunk, partner)) AS cell",
        "doc_id",
        f"partner DIV {CELLS_PER_BATCH} AS lot",
    )


def _prefilter_candidates(cells: DataFrame, threshold: float) -> DataFrame:
    """Compare signatures within each cell and return (doc_id, tile) for each tile where a document has a candidate.

    Pairs in the same component are skipped because they are already connected.
    """
    cutoff = chosen_path.compute_prefilter_cutoff(threshold)

    def prefilter_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Results:
        sketches = chosen_path.compute_sign_sketches(
            arrays.matrix_from_binary(batch["tokens"], np.uint16)
        )
        components = batch["component"].to_numpy()
        blocks, block_indices = np.unique(
            batch["block"].to_numpy(), return_inverse=True
        )
        candidate_keys = []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            cell_sketches = sketches[start:stop]
            labels = components[start:stop]
            rows, other_rows = np.nonzero(
                (cell_sketches @ cell_sketches.T >= cutoff)
                & (labels[:, None] != labels)
            )
            candidate_keys.append(
                np.unique(
                    (rows + start) * len(blocks) + block_indices[other_rows + start]
                )
            )
        rows, partner_blocks = np.divmod(np.concatenate(candidate_keys), len(blocks))
        rows, counts = np.unique(rows, return_counts=True)
        partner_blocks = arrays.to_list_array(
            blocks[partner_blocks], arrays.lengths_to_offsets(counts)
        )
        yield *batch.select(["doc_id", "block", "lot"]).take(
            rows
        ).columns, partner_blocks

    candidates = map_groups(
        cells,
        ["cell"],
        prefilter_batch,
        "doc_id bigint, block bigint, lot bigint, partners array<bigint>",
    )
    merged = aggregate_by(
        candidates,
        ["doc_id", "block", "lot"],
        partners="array_distinct(flatten(collect_set(partners)))",
    )
    return merged.selectExpr(
        "doc_id", "block", "explode(partners) AS other"
    ).selectExpr("doc_id", _TILE_KEY_EXPR)


def _find_pivot_candidates(oversized: DataFrame, doc_blocks: DataFrame) -> DataFrame:
    """Return (doc_id, tile) like `_prefilter_candidates`, but pair each member only with the pivots of its nodes."""
    blocks = doc_blocks.select("doc_id", "block")
    pairs = oversized.select("doc_id", "pivot").distinct().join(blocks, "doc_id")
    with_pivot_blocks = pairs.join(blocks.toDF("pivot", "other"), "pivot")
    return with_pivot_blocks.selectExpr(
        "explode(array(doc_id, pivot)) AS doc_id", _TILE_KEY_EXPR
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and link each document to its lowest connected ID in that tile."""
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def shingle_batch(batch: pa.RecordBatch) -> Results:
        yield batch["doc_id"], arrays.to_binary(
            *compute_shingle_sets(batch["text"], config.shingle_words)
        )

    def iter_component_labels(
        shingles: np.ndarray, set_offsets: np.ndarray, tile_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start, stop in zip(tile_offsets, tile_offsets[1:]):
            offsets = set_offsets[start : stop + 1]
            intersections = chosen_path.compute_intersection_sizes(
                shingles[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            unions = np.diff(offsets)[:, None] + np.diff(offsets) - intersections
            pairs = np.nonzero(
                np.triu(
                    intersections * threshold.denominator
                    >= unions * threshold.numerator,
                    1,
                )
            )
            yield start + arrays.label_connected_components(stop - start, *pairs)

    def verify_batch(batch: pa.RecordBatch, tile_offsets: np.ndarray) -> Results:
        ids = batch["doc_id"].to_numpy()
        min_ids = ids[
            np.concatenate(
                [
                    *iter_component_labels(
                        *arrays.from_binary(batch["shingles"], np.uint64), tile_offsets
                    )
                ]
            )
        ]
        yield ids[ids != min_ids], min_ids[ids != min_ids]

    tiles = materialize(candidates.distinct())
    candidate_texts = semi_join_keys(
        texts, F.col("doc_id"), materialize(tiles.select("doc_id").distinct())
    )
    shingle_sets = map_chunks(
        candidate_texts, shingle_batch, "doc_id bigint, shingles binary"
    )
    return map_groups(
        tiles.join(shingle_sets, "doc_id"),
        ["tile"],
        verify_batch,
        "doc_id bigint, linked_id bigint",
        ["doc_id"],
    )


def _build_trees(
    representatives: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Return the members of multi-document nodes after each descent. Only oversized nodes are expanded further."""
    roots = F.array(
        *(F.xxhash64(F.lit(config.seed), F.lit(tree)) for tree in range(config.trees))
    )
    members_by_depth = [
        _expand_nodes(representatives.withColumn("nodes", roots), config)
    ]
    while (
        len(members_by_depth) < config.descents
        and not (oversized := members_by_depth[-1].filter("is_crowded")).isEmpty()
    ):
        frontier = aggregate_by(oversized, ["doc_id"], nodes="collect_set(node)").join(
            representatives, "doc_id"
        )
        members_by_depth.append(_expand_nodes(frontier, config))
    return members_by_depth


def _find_components(
    texts: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (doc_id, component) for each representative connected to one with a lower ID."""
    members_by_depth = _build_trees(representatives, config)
    # Documents with the same minimum pivot are likely to be similar, so use it as the blocking key.
    with_blocking_key = representatives.join(
        aggregate_by(members_by_depth[0], ["doc_id"], family="min(pivot)"), "doc_id"
    )
    doc_blocks = _assign_blocks(
        with_blocking_key.withColumn("component", F.col("doc_id")), config.block_size
    )
    cells = (
        stack(*members_by_depth)
        .filter("NOT is_crowded")
        .selectExpr("node AS cell", "doc_id", "0L AS lot")
    )
    oversized = members_by_depth[-1].filter("is_crowded")
    edges = []
    if not oversized.isEmpty():
        edges.append(
            connected_components(
                _verify_candidates(
                    _find_pivot_candidates(oversized, doc_blocks), texts, config
                )
            )
        )
        doc_blocks = _assign_blocks_by_component(
            doc_blocks, edges[0].toDF("doc_id", "component"), config.block_size
        )
        cells = cells.union(
            _split_oversized_nodes(oversized, doc_blocks, config.node_size)
        )
    candidates = _prefilter_candidates(
        cells.join(doc_blocks.drop("n_shingles", "family"), "doc_id"), config.threshold
    )
    edges.append(_verify_candidates(candidates, texts, config))
    return connected_components(reduce(DataFrame.union, edges)).toDF(
        "doc_id", "component"
    )


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's doc_id, n_shingles, component_id (the lowest ID in its connected component) and `kept`.

    `kept` is true if doc_id equals component_id.
    """
    texts = select_texts(documents)
    sketches = materialize(_compute_sketches(texts, config))
    can_link = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    agg_exprs = {
        "doc_id": "min(doc_id)",
        "n_shingles": "first(n_shingles)",
        "tokens": "first(tokens)",
    }
    representatives = materialize(
        aggregate_by(sketches.filter(can_link), ["fingerprint"], **agg_exprs)
    )
    labelled = representatives.join(
        _find_components(texts, representatives, config), "doc_id", "left"
    )
    labels = labelled.selectExpr(
        "fingerprint", "coalesce(component, doc_id) AS component_id"
    )
    unlinkable = sketches.filter(~can_link).withColumn("component_id", F.col("doc_id"))
    grouped = stack(sketches.filter(can_link).join(labels, "fingerprint"), unlinkable)
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, preserving all columns.

    At most one row is kept per doc_id, with ties broken by row values. Rows with a null doc_id are all kept.
    """
    groups = group_near_duplicates(documents, config).filter("doc_id IS NOT NULL")
    id_stats = aggregate_by(groups, ["doc_id"], kept="bool_or(kept)", copies="count(*)")
    duplicates = materialize(id_stats.filter("NOT kept OR copies > 1"))
    unique_rows = anti_join_keys(
        documents, F.col("doc_id"), duplicates.select("doc_id")
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = semi_join_keys(documents, F.col("doc_id"), repeated_ids).select(
        F.struct("*").alias("row")
    )
    return unique_rows.union(
        aggregate_by(
            repeated_rows, ["row.doc_id"], row="min_by(row, to_json(row))"
        ).select("row.*")
    )
