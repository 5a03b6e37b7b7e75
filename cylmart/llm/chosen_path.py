"""NumPy routines for the Chosen Path similarity join, applied to one batch of documents.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is represented by a
fixed-length MinHash signature. Each tree node samples a few signature positions, 1 / threshold on average, and routes
a document to one child per position, keyed by its MinHash value there. Two documents at the threshold therefore share
one node on average at any depth, while the collision probability of less similar pairs decays exponentially.
"""

import math

import numpy as np

from cylmart.llm.arrays import GOLDEN_GAMMA, owners, concat_ranges, mix64

NUM_PERMUTATIONS = 128
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SKETCH_BITS = 4
# The prefilter keeps a pair unless its estimated similarity is this many standard deviations below the threshold.
_PREFILTER_STDDEVS = 5
_MAX_MATRIX_ENTRIES = 1 << 22


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of the minimum hash for each set and permutation. Empty sets get all zeros."""
    is_nonempty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32)
    signatures = np.zeros((len(is_nonempty), NUM_PERMUTATIONS), np.uint16)
    signatures[is_nonempty] = np.column_stack(
        [np.minimum.reduceat(values * factor, starts) for factor in _PERMUTATIONS]
    )
    return signatures


def descend_tree(
    nodes: np.ndarray,
    rows: np.ndarray,
    signatures: np.ndarray,
    levels: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Route rows of `signatures` down `levels` levels from their current nodes, and return the new nodes and rows.

    A node's sampled positions depend only on its key, so each document can be routed independently.
    """
    frac_part, int_part = math.modf(1 / threshold)
    for _ in range(levels):
        child_counts = int(int_part) + (mix64(nodes) < int(frac_part * 2.0**64))
        rows = np.repeat(rows, child_counts)
        seeds = mix64(
            np.repeat(nodes, child_counts)
            + GOLDEN_GAMMA * concat_ranges(1, child_counts).view(np.uint64)
        )
        nodes = mix64(
            seeds
            + signatures.take(
                rows * NUM_PERMUTATIONS + (seeds % NUM_PERMUTATIONS).view(np.int64)
            )
        )
    return nodes, rows


def num_trees_for_recall(recall: float, threshold: float, depth: int) -> int:
    """Return how many independent trees make a pair at the threshold collide at `depth` with probability `recall`."""
    frac_part, int_part = math.modf(1 / threshold)
    match_counts = np.arange(NUM_PERMUTATIONS + 1)
    binomial_coeffs = np.array(
        [math.comb(NUM_PERMUTATIONS, count) for count in match_counts], np.float64
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_PERMUTATIONS - match_counts)
    )
    miss_prob = np.zeros(NUM_PERMUTATIONS + 1)
    for _ in range(depth):
        branch_miss_prob = 1 - match_counts / NUM_PERMUTATIONS * (1 - miss_prob)
        miss_prob = branch_miss_prob**int_part * (
            1 - frac_part + frac_part * branch_miss_prob
        )
    num_trees = 1
    while match_pmf @ miss_prob**num_trees > 1 - recall:
        num_trees += 1
    return num_trees


def compute_sign_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return unit vectors whose dot products estimate Jaccard similarity, so one matrix product prefilters a node."""
    bits = np.hstack([signatures >> bit & 1 for bit in range(_SKETCH_BITS)]).astype(
        np.float32
    )
    return (2 * bits - 1) / math.sqrt(NUM_PERMUTATIONS * _SKETCH_BITS)


def compute_prefilter_cutoff(threshold: float) -> float:
    variance = (1 - threshold) * (threshold + 1 / _SKETCH_BITS) / NUM_PERMUTATIONS
    return threshold - _PREFILTER_STDDEVS * math.sqrt(variance) - 1 / NUM_PERMUTATIONS


def compute_intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise intersection sizes by multiplying incidence matrices of the shared shingles."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = owners(offsets)[order]
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    sizes = np.zeros((num_sets, num_sets), np.int64)
    chunk_width = max(_MAX_MATRIX_ENTRIES // num_sets, 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((num_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(sizes, np.diff(offsets))
    return sizes
