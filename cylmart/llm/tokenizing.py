"""Text encoding with the tokenizers library, behind a word-level cache.

A tokenizer splits text into words before applying merges, so a word has the same tokens in any context.
About 90% of the words in a corpus are repeats, and a cache lookup is many times faster than encoding. The result
is identical to encoding each text as a whole.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from cylmart.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    slice_by_weight,
    concat_ranges,
    sum_rows,
    mix64,
    to_binary,
)

# Each distinct word is looked up once per chunk, so larger chunks than usual are more efficient.
ENCODING_CHUNK_BYTES = 2 << 20
WORD_CACHE_SIZE = 1 << 20
# In languages written without spaces a "word" is a whole paragraph, which is unlikely to repeat.
MAX_CACHED_WORD_BYTES = 23
MAX_CACHED_WORD_TOKENS = 12
# Without further hits, a cache entry survives up to about this many collisions before it is evicted.
_MAX_USAGE_COUNT = 15
_BYTES_PER_CALL = 1 << 11
# Candidate sets of word delimiters, in order of preference. The empty set disables splitting.
_DELIMITER_SETS = (b" \n.,", b" \n", b" ", b"")
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(128, 0x3001))
    if char.isspace()
]
_PROBE_PARTS = [
    "",
    "it",
    "É",
    "中",
    "'s",
    "12",
    ".",
    ",",
    "?!",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "e\u0301",
]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in `directory` (default: TOKENIZER_DIR). The path must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, one per row of `table`. Text `i` spans rows `bounds[i]` to `bounds[i + 1]`.

    Each row holds the token id and, if spans were requested, its start and end character offsets within its text.
    """

    table: np.ndarray
    bounds: np.ndarray

    @property
    def ids(self) -> np.ndarray:
        return self.table[:, 0]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Tokens":
        starts = self.bounds[indices]
        counts = self.bounds[indices + 1] - starts
        return Tokens(
            self.table.take(concat_ranges(starts, counts), axis=0),
            lengths_to_offsets(counts),
        )

    def ended_with(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids with `end_id` appended to each text, and the updated offsets."""
        return np.insert(self.ids, self.bounds[1:], end_id), self.bounds + np.arange(
            len(self.bounds)
        )


def _concat_tokens(parts: list[Tokens]) -> Tokens:
    counts = np.concatenate([part.counts for part in parts])
    return Tokens(
        np.concatenate([part.table for part in parts]), lengths_to_offsets(counts)
    )


def _split_into_words(
    texts: pa.Array, delimiters: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split before each delimiter that ends a word, keeping all bytes. Return the words and per-text offsets."""
    content, text_offsets = from_binary(texts)
    is_boundary = np.zeros(len(content) + 1, np.bool_)
    after_letter = (content[:-1] | 32) - np.uint8(ord("a")) < 26
    after_visible = content[:-1] > ord(" ")
    for code in delimiters:
        is_boundary[1:-1] |= (content[1:] == code) & (
            after_visible if chr(code).isspace() else after_letter
        )
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (content > 127))
    suffixes = (
        content[non_ascii_ends - 1].astype(np.int32) << 8 | content[non_ascii_ends]
    )
    is_boundary[non_ascii_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary(content, word_offsets), np.searchsorted(word_offsets, text_offsets)


def _build_cache_keys(words: pa.Array) -> np.ndarray:
    """Build one row of uint64 values per word: its zero-padded bytes, then its length capped at the key width."""
    content, offsets = from_binary(words)
    width = MAX_CACHED_WORD_BYTES + 1
    lengths = np.minimum(np.diff(offsets), width)
    keys = sliding_window_view(np.pad(content, (0, width)), width)[offsets[:-1]]
    keys *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


class WordCache:
    """A fixed-size hash table that caches the tokens of frequent short words. Lookups compare the full key.

    Each word has two candidate slots. Hits increase an entry's usage count and collisions on those slots decrease it,
    so the cache adapts when the language or topic changes.
    """

    def __init__(self, capacity: int, num_columns: int, max_value: int):
        num_slots = max(capacity // 2, 1) * 2
        self._keys = np.zeros((num_slots, MAX_CACHED_WORD_BYTES + 1), np.uint8).view(
            np.uint64
        )
        self._table = np.zeros(
            (num_slots * MAX_CACHED_WORD_TOKENS, num_columns),
            np.min_scalar_type(max_value),
        )
        self._counts = np.zeros(num_slots, np.uint8)
        self._credit = np.zeros(num_slots, np.uint8)

    def words(self) -> list[bytes]:
        return sorted(
            key[: key[-1]].tobytes()
            for key in self._keys[self._credit > 0].view(np.uint8)
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache hit mask and each key's slot. On a miss, the slot is the eviction candidate."""
        hashes = reduce(lambda acc, part: mix64(acc + part), keys.T, np.uint64(0))
        first = (hashes % len(self._keys)).view(np.int64)
        in_first, in_second = (
            (self._keys.take(slots, axis=0) == keys).all(axis=1)
            for slots in (first, first ^ 1)
        )
        use_second = in_second | ~in_first & (
            self._credit[first ^ 1] < self._credit[first]
        )
        return in_first | in_second, first ^ use_second

    def _offer(
        self,
        keys: np.ndarray,
        slots: np.ndarray,
        frequencies: np.ndarray,
        tokens: Tokens,
    ) -> None:
        is_cacheable = (keys.view(np.uint8)[:, -1] <= MAX_CACHED_WORD_BYTES) & (
            tokens.counts <= MAX_CACHED_WORD_TOKENS
        )
        slots, candidates = np.unique(slots[is_cacheable], return_index=True)
        candidates = np.flatnonzero(is_cacheable)[candidates]
        self._credit[slots ^ 1] -= self._credit[slots ^ 1] > 1
        net_usage = self._credit[slots] - frequencies[candidates]
        self._credit[slots] = np.where(
            net_usage > 0,
            net_usage,
            np.minimum(frequencies[candidates], _MAX_USAGE_COUNT),
        )
        slots = slots[net_usage <= 0]
        admitted = candidates[net_usage <= 0]
        admitted_tokens = tokens.take(admitted)
        self._keys[slots], self._counts[slots] = keys[admitted], admitted_tokens.counts
        self._table[
            concat_ranges(slots * MAX_CACHED_WORD_TOKENS, admitted_tokens.counts)
        ] = admitted_tokens.table

    def tokens(self, words: pa.Array, encode: Callable[[pa.Array], Tokens]) -> Tokens:
        """Return each word's tokens, passing each distinct cache miss to `encode` once. Words must be non-empty."""
        dict_encoded = words.dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()
        keys = _build_cache_keys(dict_encoded.dictionary)
        frequencies, (is_hit, slots) = np.bincount(word_indices), self._find(keys)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        hit_slots = slots[hits]
        counts = self._counts[slots[hits]]
        self._credit[hit_slots] = np.minimum(
            self._credit[hit_slots] + frequencies[hits], _MAX_USAGE_COUNT
        )
        cached = self._table.take(
            concat_ranges(hit_slots * MAX_CACHED_WORD_TOKENS, counts), axis=0
        ).astype(np.int32)
        token_batches = [Tokens(cached, lengths_to_offsets(counts))]
        if len(misses):
            token_batches.append(encode(dict_encoded.dictionary.take(misses)))
            self._offer(
                keys[misses], slots[misses], frequencies[misses], token_batches[-1]
            )
        positions = np.empty(len(keys), np.int64)
        positions[np.concatenate([hits, misses])] = np.arange(len(keys))
        return _concat_tokens(token_batches).take(positions[word_indices])


class Encoder:
    """A tokenizer that adds no special tokens, and never truncates or pads."""

    def __init__(
        self,
        path: str,
        with_spans: bool = False,
        remembered_words: int = WORD_CACHE_SIZE,
    ):
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.cuts = next(
            chars
            for chars in _DELIMITER_SETS
            if not chars or self._may_cut_before(chars)
        )
        self._with_spans = with_spans
        self.memory = WordCache(
            remembered_words,
            3 if with_spans else 1,
            max(self._tokenizer.get_vocab().values()),
        )

    def _may_cut_before(self, delimiters: bytes) -> bool:
        """Check whether the tokenizer also splits at `delimiters`, probing with letters, digits, marks and spaces."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or set(delimiters) & set(token.content.encode())
            for token in added
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [split for split, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        probe = "".join(
            map("".join, product(_PROBE_PARTS, delimiters.decode(), _PROBE_PARTS))
        )
        words, _ = _split_into_words(pa.array([probe]), delimiters)
        return pre_tokenize(probe) == [
            split for word in words.to_pylist() for split in pre_tokenize(word.decode())
        ]

    def _encode_each(self, words: pa.Array) -> Tokens:
        decoded_words = [word.decode(errors="replace") for word in words.to_pylist()]
        encode = (
            self._tokenizer.encode_batch
            if self._with_spans
            else self._tokenizer.encode_batch_fast
        )
        encodings = encode(decoded_words, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        table = np.fromiter(chain.from_iterable(ids), np.int32)[:, None]
        if self._with_spans:
            spans = chain.from_iterable(
                chain.from_iterable(encoding.offsets for encoding in encodings)
            )
            table = np.hstack([table, np.fromiter(spans, np.int32).reshape(-1, 2)])
        return Tokens(table, lengths_to_offsets(list(map(len, ids))))

    def _encode_new(self, words: pa.Array) -> Tokens:
        batch_slices = slice_by_weight(np.diff(from_binary(words)[1]), _BYTES_PER_CALL)
        return _concat_tokens(
            [self._encode_each(words[batch_slice]) for batch_slice in batch_slices]
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize each text. Null texts produce no tokens."""
        words, text_offsets = _split_into_words(texts, self.cuts)
        tokens = self.memory.tokens(words, self._encode_new)
        if self._with_spans:
            char_offsets = lengths_to_offsets(count_characters(words))
            word_starts = char_offsets[:-1] - np.repeat(
                char_offsets[text_offsets[:-1]], np.diff(text_offsets)
            )
            tokens.table[:, 1:] += np.repeat(
                word_starts.astype(np.int32), tokens.counts
            )[:, None]
        return Tokens(tokens.table, tokens.bounds[text_offsets])


def count_characters(texts: pa.Array) -> np.ndarray:
    content, offsets = from_binary(texts)
    return sum_rows(content & 0xC0 != 0x80, offsets)


@lru_cache(maxsize=1)
def shared_encoder(path: str, with_spans: bool = False) -> Encoder:
    """Return the process-wide encoder. Spark reuses Python workers, so later tasks start with a warm cache."""
    return Encoder(path, with_spans)
