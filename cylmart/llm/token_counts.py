"""Count tokens per document section or field, based on the tokenization of the full document.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum to the document
total. Instead, each document is tokenized once and each token's character span is joined to the sections it overlaps.
A token that overlaps multiple sections is attributed to one of them according to `rule`:

    first     the first overlapping section
    last      the last overlapping section
    largest   the section with the largest character overlap; ties go to the first

Each output row contains doc_id, the section's character range (`start`, exclusive `end`), `n_tokens`, `n_crossing`
(overlapping tokens that cross the section's boundaries) and `doc_tokens` (the sum of `n_tokens` for the document).
Null text is treated as empty and produces one empty section with no tokens. Every input row is counted independently,
regardless of length, even if its doc_id is null or duplicated. Empty input produces empty output.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.llm.arrays import lengths_to_offsets, owners, concat_ranges, sum_rows
from cylmart.llm.tasks import Results, map_chunks, select_texts
from cylmart.llm.tokenizing import ENCODING_CHUNK_BYTES, shared_encoder

# Each rule ranks the sections that a token overlaps. The token is attributed to the section with the lowest value.
ATTRIBUTION_RULES = {
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
    "largest": lambda section, overlap: -overlap,
}
_COUNTS_SCHEMA = "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint, doc_tokens bigint"


def attribute(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sorted token spans to sections and return each section's attributed and crossing token counts.

    Tokens fully inside a section form a contiguous range found with two binary searches. Only tokens that cross a
    boundary are expanded into (token, section) pairs.
    """
    section_starts = boundaries[:-1]
    section_ends = boundaries[1:]
    overlap_start = np.searchsorted(ends, section_starts, "right")
    overlap_end = np.searchsorted(starts, section_ends)
    inner_start = np.searchsorted(starts, section_starts)
    inner_end = np.maximum(np.searchsorted(ends, section_ends, "right"), inner_start)
    lengths = np.concatenate(
        [inner_start - overlap_start, overlap_end - inner_end]
    ) * np.tile(section_ends > section_starts, 2)
    token_idx = concat_ranges(np.concatenate([overlap_start, inner_end]), lengths)
    section_idx = np.repeat(np.tile(np.arange(len(section_starts)), 2), lengths)
    overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
        starts[token_idx], section_starts[section_idx]
    )
    sort_order = np.lexsort(
        (section_idx, ATTRIBUTION_RULES[rule](section_idx, overlap), token_idx)
    )
    assigned_sections = section_idx[
        sort_order[np.unique(token_idx[sort_order], return_index=True)[1]]
    ]
    assigned_counts, crossing_counts = (
        np.bincount(sections, minlength=len(section_starts))
        for sections in (assigned_sections, section_idx)
    )
    return inner_end - inner_start + assigned_counts, crossing_counts


def _count_tokens(
    df: DataFrame,
    get_section_lengths: Callable[[pa.RecordBatch], list[Sequence[int]]],
    tokenizer: str,
    rule: str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )

    def count_batch_tokens(batch: pa.RecordBatch) -> Results:
        tokens = shared_encoder(tokenizer, with_spans=True).encode(batch["text"])
        section_lengths = get_section_lengths(batch)
        doc_offsets = lengths_to_offsets(list(map(len, section_lengths)))
        # Treat the texts as concatenated, so a single interval join covers the whole batch.
        boundaries = lengths_to_offsets(np.concatenate(section_lengths)).astype(
            np.int32
        )
        base_offsets = np.repeat(boundaries[doc_offsets[:-1]], tokens.counts)
        last_char_offsets = np.repeat(boundaries[doc_offsets[1:]] - 1, tokens.counts)
        starts = np.maximum.accumulate(
            np.minimum(tokens.table[:, 1] + base_offsets, last_char_offsets)
        )
        ends = np.maximum.accumulate(
            np.maximum(tokens.table[:, 2] + base_offsets, starts + 1)
        )
        counts, crossing_counts = attribute(starts, ends, boundaries, rule)
        doc_idx = owners(doc_offsets)
        doc_starts = boundaries[doc_offsets[doc_idx]]
        position_cols = (
            np.arange(len(doc_idx)) - doc_offsets[doc_idx],
            boundaries[:-1] - doc_starts,
            boundaries[1:] - doc_starts,
        )
        yield batch["doc_id"].take(
            doc_idx
        ), *position_cols, counts, crossing_counts, sum_rows(counts, doc_offsets)[
            doc_idx
        ]

    return map_chunks(
        df, count_batch_tokens, _COUNTS_SCHEMA, limit=ENCODING_CHUNK_BYTES // 2
    )


def count_section_tokens(
    documents: DataFrame, tokenizer: str, separator: str = r"\n+", rule: str = "largest"
) -> DataFrame:
    """Count tokens per `section`, numbered from 0. Sections end after a `separator` match or at the end of the text."""
    pattern = re.compile(separator)

    def get_section_lengths(text: str) -> np.ndarray:
        split_offsets = {match.end() for match in pattern.finditer(text)} - {
            0,
            len(text),
        }
        return np.diff([0, *sorted(split_offsets), len(text)])

    texts_df = select_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    return _count_tokens(
        texts_df,
        lambda batch: [
            get_section_lengths(text or "") for text in batch["text"].to_pylist()
        ],
        tokenizer,
        rule,
    )


def count_field_tokens(
    documents: DataFrame,
    fields: Sequence[str],
    tokenizer: str,
    joiner: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate `fields` with `joiner` and count tokens per `field`. Each joiner is part of the preceding field."""
    suffixes = [joiner] * (len(fields) - 1) + [""]
    field_cols = [
        F.make_valid_utf8(F.concat_ws("", field, F.lit(suffix)))
        for field, suffix in zip(fields, suffixes)
    ]
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.concat(*field_cols).alias("text"),
        F.array(*map(F.length, field_cols)).alias("lengths"),
    )
    counts_df = _count_tokens(
        texts_df, lambda batch: batch["lengths"].to_pylist(), tokenizer, rule
    )
    return counts_df.withColumn(
        "section", F.lit(list(fields))[F.col("section")]
    ).withColumnRenamed("section", "field")
