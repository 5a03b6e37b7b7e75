"""Test the operators' shared NumPy helpers against plain Python reference implementations."""

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cylmart.llm import arrays
from cylmart.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from cylmart.llm.tokenizing import Encoder, get_tokenizer_path
from cylmart.llm.words import NOT_ALPHANUMERIC, Words, compute_shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, find_connected_components, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,'-_aZ9ÉΣß中😀\xa0\x85\x1c\x00",
    "\u0301",
    " ",
    "\u3000",
    "'s",
    "  ",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


def split_rows(values, bounds) -> list:
    return [values[start:stop] for start, stop in zip(bounds, bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_word_split_matches_regex_without_hash_collisions(texts):
    words = Words.split(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    lowercased = [(text or "").encode().lower().decode() for text in texts]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]
    assert words.spelled(words.bounds[:-1], words.counts).to_pylist() == expected
    all_words = [word for text in expected for word in text]
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "A", "abcdefghi"]), max_size=8), min_size=1
    )
)
@settings(deadline=None)
def test_hashed_shingle_overlap_matches_exact_overlap(texts):
    hashed = [
        set(row)
        for row in split_rows(
            *compute_shingle_sets(pa.array([" ".join(words) for words in texts]), 3)
        )
    ]
    exact = [
        {
            " ".join(text[i : i + 3]).lower()
            for i in range(max(len(text) - 2, bool(text)))
        }
        for text in texts
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
@settings(deadline=None)
def test_connected_components_are_labeled_by_min_node_id(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(arrays.label_connected_components(20, left, right))
    ) == find_connected_components(range(20), edges)


def test_slice_by_weight_respects_limit_and_isolates_oversized_rows():
    weights = np.array([2, 2, 9, 0, 3, 2])
    assert list(arrays.slice_by_weight(weights, 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@cache
def forgetful_encoder_and_library(
    name: str, with_spans: bool
) -> tuple[Encoder, Tokenizer]:
    return Encoder(
        get_tokenizer_path(name), with_spans, remembered_words=20
    ), Tokenizer.from_file(get_tokenizer_path(name))


@pytest.mark.parametrize("with_spans", [False, True])
@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@given(TEXTS)
@settings(deadline=None, max_examples=200)
def test_cached_word_encoding_matches_full_text_encoding(name, with_spans, texts):
    encoder, reference_tokenizer = forgetful_encoder_and_library(name, with_spans)
    tokens = encoder.encode(pa.array(texts, pa.string()))
    encodings = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        [
            [token_id, *span] if with_spans else [token_id]
            for token_id, span in zip(encoding.ids, encoding.offsets)
        ]
        for encoding in encodings
    ]
    assert encoder.cuts
    assert split_rows(tokens.table.tolist(), tokens.bounds) == expected


def test_long_text_without_spaces_is_not_cached(tokenizer):
    encoder = Encoder(tokenizer)
    encoder.encode(pa.array([f"{'中' * 500}{number} end" for number in range(50)]))
    assert encoder.memory.words() == [b" end"]


def test_cache_distinguishes_words_with_long_common_prefix(tokenizer):
    texts = [
        f"{'a' * length}{suffix}"
        for length in range(19, 27)
        for suffix in ("", "b", "\0", "\0\0")
    ]
    encoder = Encoder(tokenizer)
    encodings = Tokenizer.from_file(tokenizer).encode_batch(
        texts, add_special_tokens=False
    )
    for _ in range(2):
        tokens = encoder.encode(pa.array(texts))
        assert split_rows(tokens.ids.tolist(), tokens.bounds) == [
            encoding.ids for encoding in encodings
        ]


def test_cache_retains_frequent_words_and_evicts_stale_ones(tokenizer):
    encoder = Encoder(tokenizer, remembered_words=2)
    for number in range(20):
        encoder.encode(pa.array([f" gas gas gas rare{number}"]))
    assert b" gas" in encoder.memory.words()
    for text in [" tea tea", " milk milk"] * 20:
        encoder.encode(pa.array([text]))
    assert encoder.memory.words() == [b" milk", b" tea"]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words(
    tokenizer, tmp_path
):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    reference_tokenizer.save(str(tmp_path / "unsplit.json"))
    encoder = Encoder(str(tmp_path / "unsplit.json"))
    texts = [generate_text(1, 50), *EDGE_CASE_TEXTS[1:]]
    tokens = encoder.encode(pa.array(texts))
    assert not encoder.cuts
    assert split_rows(tokens.ids.tolist(), tokens.bounds) == [
        encoding.ids for encoding in reference_tokenizer.encode_batch(texts)
    ]
