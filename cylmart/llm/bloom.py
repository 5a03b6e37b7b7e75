"""A size-bounded Bloom filter that lets tasks skip most hashes that are absent from a table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cylmart.operators.grouping import aggregate_by

# Filter size ranges from 512 KiB to 32 MiB. Beyond the cap, a larger table only raises the false positive rate.
MIN_WORDS = 1 << 16
MAX_WORDS = 1 << 22
# The low bits of a hash select a 64-bit word; the six-bit fields at these shifts select three bits in that word.
_HASH_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes. Spark sets the bits; at most MAX_WORDS rows are collected."""
        num_words = min(max(1 << (2 * df.count()).bit_length(), MIN_WORDS), MAX_WORDS)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {shift}) & 63))"
            for shift in _HASH_BIT_SHIFTS
        )
        indices, values = (
            aggregate_by(df, [f"{column} & {num_words - 1}"], bits=f"bit_or({mask})")
            .toArrow()
            .columns
        )
        words = np.zeros(num_words, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes present in the table, plus any false positives."""
        words = self.words.take(hashes.view(np.int64) & (len(self.words) - 1))
        indices = np.flatnonzero(words != 0)
        for shift in _HASH_BIT_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
