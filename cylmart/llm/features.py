"""Sparse hashed feature vectors for texts."""

from dataclasses import dataclass

import numpy as np

from cylmart.llm.arrays import lengths_to_offsets, owners, concat_ranges


@dataclass(frozen=True)
class Bags:
    """Bags of hashed features in CSR layout: the distinct hash buckets of each text and their weights."""

    buckets: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(
        cls, text_indices: np.ndarray, buckets: np.ndarray, totals: np.ndarray
    ) -> "Bags":
        """Count feature occurrences by (text index, bucket). Each weight is a count divided by the text's total."""
        keys, counts = np.unique(text_indices << 32 | buckets, return_counts=True)
        weights = (counts / totals[keys >> 32]).astype(np.float32)
        return cls(
            keys.astype(np.int32),
            weights,
            lengths_to_offsets(np.bincount(keys >> 32, minlength=len(totals))),
        )

    @classmethod
    def concatenate(cls, parts: list["Bags"]) -> "Bags":
        buckets, weights, sizes = zip(
            *((part.buckets, part.weights, np.diff(part.bounds)) for part in parts)
        )
        return cls(
            np.concatenate(buckets),
            np.concatenate(weights),
            lengths_to_offsets(np.concatenate(sizes)),
        )

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[text], self.bounds[text + 1])
        return self.buckets[row_slice], self.weights[row_slice]

    @property
    def texts(self) -> np.ndarray:
        return owners(self.bounds)

    def take(self, text_indices: np.ndarray) -> "Bags":
        sizes = self.bounds[text_indices + 1] - self.bounds[text_indices]
        positions = concat_ranges(self.bounds[text_indices], sizes)
        return Bags(
            self.buckets[positions], self.weights[positions], lengths_to_offsets(sizes)
        )
