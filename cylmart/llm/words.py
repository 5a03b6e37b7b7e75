"""Vectorized word splitting and hashing of words and shingles, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cylmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    sum_rows,
    mix64,
    to_list_array,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively. Text `i` spans words `bounds[i]` to `bounds[i + 1]`."""

    content: bytes
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, lower_case: bool = True
    ) -> "Words":
        """Split on the given ASCII separators, which must include the space. Lowercasing applies only to A-Z."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the end so that eight-byte reads of the last word stay in bounds.
        content = b" ".join([b"", *encoded, b" " * 8])
        in_word = np.frombuffer(
            content.translate(bytes(code not in separators for code in range(256))),
            np.bool_,
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        bounds = (
            np.searchsorted(
                edges, lengths_to_offsets([len(text) + 1 for text in encoded]), "right"
            )
            // 2
        )
        return cls(content.lower() if lower_case else content, edges, bounds)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed as the sum of the hashes of its eight-byte blocks."""
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).view(np.uint64)
            return mix64(
                (blocks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                ^ (remaining * GOLDEN_GAMMA)
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        tail_counts = (ends - starts - 1) // 8
        tail_hashes = hash_blocks(
            np.repeat(starts, tail_counts) + 8 * concat_ranges(1, tail_counts),
            np.repeat(ends, tail_counts),
        )
        hashes[long_words] += sum_rows(
            tail_hashes, lengths_to_offsets(tail_counts), np.uint64
        )
        return hashes

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, ignoring text boundaries."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-step] += self.hashes[step:]
        return mix64(ngram_hashes)

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def spelled(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each of the given word ranges as a list of strings."""
        buffers = [
            None,
            pa.py_buffer(np.append(self.edges, len(self.content))),
            pa.py_buffer(self.content),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self.edges), buffers
        )
        return to_list_array(
            words_and_gaps.take(2 * concat_ranges(starts, lengths)).cast(pa.string()),
            lengths_to_offsets(lengths),
        )


def compute_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle (word n-gram) hashes, and the offsets of each text's set.

    A text with fewer than `ngram_size` words yields one shingle of all its words. A text without words yields none.
    """
    words = Words.split(texts, WHITE_SPACE)
    sizes = np.maximum(words.counts - ngram_size + 1, np.minimum(words.counts, 1))
    offsets = lengths_to_offsets(sizes)
    shingles = words.run_hashes(ngram_size)[concat_ranges(words.bounds[:-1], sizes)]
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < ngram_size))
    lengths = words.counts[short_texts]
    positional_hashes = mix64(
        words.hashes[concat_ranges(words.bounds[short_texts], lengths)]
        + concat_ranges(1, lengths).view(np.uint64)
    )
    shingles[offsets[short_texts]] = sum_rows(
        positional_hashes, lengths_to_offsets(lengths), np.uint64
    )
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), np.bool_)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        sum_rows(is_first_occurrence, offsets)
    )
