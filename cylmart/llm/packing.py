"""Pack training examples into sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing, solved with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin
Packing" (2011): among the pieces that still fit a sequence, choose the one whose demand best matches the remaining
capacity. Pieces are hash-partitioned into pools of bounded size, and each pool is packed by a single task, at the cost
of one partially filled sequence per pool.

An example consists of a doc_id and `segments`, an array of (text, loss) as produced by `format_conversations`. Null
text is treated as empty and a null loss flag as false. An example with no segments contains only the end token.
Examples that exceed a limit are split, never truncated. Every row is packed, even if its doc_id is null or duplicated.
Empty input produces empty output.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.llm.arrays import lengths_to_offsets, to_binary
from cylmart.llm.tasks import Results, map_groups, map_chunks, select_texts
from cylmart.llm.tokenizing import ENCODING_CHUNK_BYTES, Tokens, shared_encoder
from cylmart.operators.grouping import aggregate_by
from cylmart.sources.scratch import materialize

PACKING_POOL_SIZE = 2048
_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint,
    ids binary, loss_mask binary"""


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. Each piece counts as one segment, and attention does not cross segments."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def documents_to_examples(documents: DataFrame) -> DataFrame:
    """Convert plain documents to training examples in which every token contributes to the loss."""
    return select_texts(documents).selectExpr(
        "doc_id", "array(named_struct('text', text, 'loss', true)) AS segments"
    )


def _compute_split_offsets(
    offsets: np.ndarray, loss_cumsum: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return the offsets that split each example into the longest pieces the limits allow."""
    split_offsets = [offsets]
    positions = offsets[:-1]
    ends = offsets[1:]
    while len(positions):
        loss_limit_ends = (
            np.searchsorted(
                loss_cumsum, loss_cumsum[positions] + limits.loss_tokens, "right"
            )
            - 1
        )
        positions = np.minimum(positions + limits.tokens, loss_limit_ends)
        positions, ends = positions[positions < ends], ends[positions < ends]
        split_offsets.append(positions)
    return np.sort(np.concatenate(split_offsets))


def split_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each segment, append `end_id` to each example, and split it into pieces that fit a sequence.

    Returns one row per piece: doc_id, `start` (token offset within the example), length, loss_tokens, doc_tokens,
    `ids` (little-endian uint32) and `loss_mask` (one byte per token). The end token contributes to the loss if any
    segment does.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Results:
        texts, loss_flags = batch["segments"].flatten().flatten()
        segment_offsets = lengths_to_offsets(
            batch["segments"].value_lengths().fill_null(0).to_numpy()
        )
        loss_flags = loss_flags.fill_null(False).to_numpy(zero_copy_only=False)
        segment_tokens = shared_encoder(tokenizer).encode(texts)
        example_tokens = Tokens(
            segment_tokens.table, segment_tokens.bounds[segment_offsets]
        )
        ids, offsets = example_tokens.ended_with(end_id)
        has_loss = np.diff(lengths_to_offsets(loss_flags)[segment_offsets]) > 0
        loss_mask = np.insert(
            np.repeat(loss_flags, segment_tokens.counts),
            example_tokens.bounds[1:],
            has_loss,
        )
        loss_cumsum = lengths_to_offsets(loss_mask)
        splits = _compute_split_offsets(offsets, loss_cumsum, limits)
        example_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        counts = (
            splits[:-1] - offsets[example_idx],
            np.diff(splits),
            np.diff(loss_cumsum[splits]),
            np.diff(offsets)[example_idx],
        )
        yield batch["doc_id"].take(example_idx), *counts, to_binary(
            ids.astype("<u4"), splits
        ), to_binary(loss_mask, splits)

    segments_df = examples.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "arrays_zip(segments.text, segments.loss) AS segments",
        "aggregate(segments.text, 0L, (size, text) -> size + coalesce(octet_length(text), 0)) AS size",
    )
    return map_chunks(
        segments_df,
        tokenize_and_split,
        _PIECES_SCHEMA,
        by="size",
        limit=ENCODING_CHUNK_BYTES,
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin assigned to each column of `demands` and its offset along that bin's first dimension.

    The dot product weights each dimension by its total demand relative to capacity, so the most constrained dimension
    dominates. Ties go to the first piece.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("A piece exceeds the limits of a sequence")
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    bins = np.full(demands.shape[1], -1)
    offsets = np.zeros(demands.shape[1], np.int64)
    bin_id = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity.copy()
        while len(candidates):
            best = candidates[
                (remaining @ weighted_demands.take(candidates, axis=1)).argmax()
            ]
            bins[best], offsets[best] = bin_id, capacity[0] - remaining[0]
            remaining -= demands[:, best]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        bin_id += 1
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = PACKING_POOL_SIZE,
) -> DataFrame:
    """Assign each piece a sequence_id and an `offset` within that sequence, starting at 0 with no gaps.

    Packing uses only `length` and `loss_tokens`, treating nulls as 0. Other columns pass through a single shuffle,
    except any named pool, serial, sequence_id or offset. Sequence IDs are unique but not consecutive. Pool assignment
    depends on read order, so the same files and split size produce the same sequences.
    """
    pieces = pieces.drop("pool", "serial", "sequence_id", "offset")
    indexed_df = materialize(
        pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    num_pools = max(-(-indexed_df.count() // pool_size), 1)
    num_input_cols = len(pieces.columns)
    capacity = np.array(astuple(limits))

    def pack_pools(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Results:
        for start, stop in zip(group_offsets, group_offsets[1:]):
            pool = batch[start:stop]
            lengths, loss_tokens = (
                pool[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
            )
            bins, offsets = pack_bins(
                np.array([lengths, np.ones_like(lengths), loss_tokens]), capacity
            )
            yield *pool.columns[:num_input_cols], bins * num_pools + pool[
                "pool"
            ].to_numpy(), offsets

    pooled_df = indexed_df.withColumn(
        "pool", F.pmod(F.xxhash64("serial"), F.lit(num_pools))
    )
    return map_groups(
        pooled_df,
        ["pool"],
        pack_pools,
        f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint",
        ["serial"],
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence: sequence_id, its pieces' doc_ids and `lengths`, and padded `ids` and `loss_mask`."""
    pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids, loss_mask)))"
    )

    def build_padded_expr(column: str, pad_bytes: bytes) -> str:
        concat_expr = (
            f"aggregate(pieces.{column}, X'', (so_far, part) -> concat(so_far, part))"
        )
        return f"rpad({concat_expr}, {len(pad_bytes) * limits.tokens}, X'{pad_bytes.hex()}') AS {column}"

    return aggregate_by(packed_df, ["sequence_id"], pieces=pieces_expr).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        build_padded_expr("ids", pad_id.to_bytes(4, "little")),
        build_padded_expr("loss_mask", b"\0"),
    )
