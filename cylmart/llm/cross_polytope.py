"""Multiprobe cross-polytope LSH, following Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

Each hash randomly rotates a unit vector and returns the nearest signed coordinate axis. The rotation is approximated
by three rounds of random sign flips and a fast Hadamard transform.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

# Each hash uses this many rotated coordinates, so collision probability barely depends on the vector dimension.
NUM_AXES = 64
VERTEX_BITS = 7
_NEAREST_VERTICES = 3
_ROTATION_STEPS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(columns)
    current = columns.copy()
    buffer = np.empty(columns.shape, columns.dtype)
    for stage in range(size.bit_length() - 1):
        halves = current.reshape(1 << stage, 2, -1)
        results = buffer.reshape(1 << stage, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        current, buffer = buffer, current
    current *= size**-0.5
    return current


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, first scaling by a power of two to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `tables` independent tables, `hashes` vertices per bucket key, and `probes` probes per table.

    The defaults give over 99.9% recall at cosine similarity 0.95, and near-perfect recall for closer pairs. Each table
    has 2**28 buckets, so unrelated vectors rarely collide even among billions. Lower thresholds need fewer hashes or
    more tables.
    """

    tables: int = 12
    hashes: int = 4
    probes: int = 8
    seed: int = 0

    def __post_init__(self):
        max_probes = _NEAREST_VERTICES**self.hashes
        if not (
            1 <= self.tables <= 256
            and 1 <= self.hashes <= 4
            and 1 <= self.probes <= max_probes
        ):
            raise ValueError(
                f"Use 1 to 256 tables, 1 to 4 hashes, and at most {_NEAREST_VERTICES} ** hashes probes"
            )

    def _nearest_vertices(
        self, padded: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest vertices and their squared gaps to the best score, indexed by (hash, rank, vector)."""
        rng = np.random.default_rng([self.seed, table])
        rotated = padded[:, None, :]
        for signs in rng.choice(
            np.float32([-1, 1]), (_ROTATION_STEPS, len(padded), self.hashes, 1)
        ):
            rotated = hadamard_transform(rotated * signs)
        coordinates = np.ascontiguousarray(rotated[:NUM_AXES].transpose(1, 2, 0))
        magnitudes = np.abs(coordinates)
        vertices = []
        scores = []
        for _ in range(_NEAREST_VERTICES):
            axis = magnitudes.argmax(axis=2, keepdims=True)
            value = np.take_along_axis(coordinates, axis, 2)[..., 0]
            vertices.append(2 * axis[..., 0] + (value < 0))
            scores.append(np.abs(value))
            np.put_along_axis(magnitudes, axis, -1, 2)
        return np.stack(vertices, axis=1), np.stack(
            [(scores[0] - value) ** 2 for value in scores], axis=1
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets most likely to hold neighbors, per vector and table. The first is the primary bucket."""
        padded = np.zeros(
            (
                max(NUM_AXES, 1 << (unit_vectors.shape[1] - 1).bit_length()),
                len(unit_vectors),
            ),
            np.float32,
        )
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        ranks = np.array(list(product(range(_NEAREST_VERTICES), repeat=self.hashes)))
        # Prune rank tuples that cannot be among the top probes: each sorts after all that are elementwise no greater.
        ranks = ranks[(ranks + 1).prod(axis=1) <= self.probes]
        buckets = np.zeros((len(unit_vectors), self.tables, self.probes), np.int32)
        for table in range(self.tables):
            vertices, squared_gaps = self._nearest_vertices(padded, table)
            costs = sum(squared_gaps[i, ranks[:, i]] for i in range(self.hashes))
            codes = sum(
                vertices[i, ranks[:, i]] << (VERTEX_BITS * i)
                for i in range(self.hashes)
            )
            top_probes = np.argsort(costs.T, axis=1, kind="stable")[:, : self.probes]
            buckets[:, table] = np.take_along_axis(codes.T, top_probes, 1)
        return buckets


def find_first_collisions(
    buckets: np.ndarray,
    keys: np.ndarray,
    indexed: np.ndarray,
    queries: np.ndarray,
    tables: np.ndarray,
):
    """Return the indices of collisions that are the first for their pair, to deduplicate pairs without a shuffle.

    Two vectors collide in a table when the query vector probes the indexed vector's primary bucket. If each probes
    the other's, the collision whose indexed vector has the lower key comes first.
    """

    def probes_bucket(
        query_rows: np.ndarray, indexed_rows: np.ndarray, table: int
    ) -> np.ndarray:
        return (buckets[query_rows, table] == buckets[indexed_rows, table, :1]).any(
            axis=1
        )

    pending = np.arange(len(indexed))
    first_collisions = []
    for table in range(buckets.shape[1]):
        in_table = tables[pending] == table
        idx = pending[in_table]
        pending = pending[~in_table]
        first_collisions.append(
            idx[
                (keys[indexed[idx]] < keys[queries[idx]])
                | ~probes_bucket(indexed[idx], queries[idx], table)
            ]
        )
        pending = pending[~probes_bucket(queries[pending], indexed[pending], table)]
        pending = pending[~probes_bucket(indexed[pending], queries[pending], table)]
    return np.concatenate(first_collisions)
