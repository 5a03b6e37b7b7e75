"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each sliding window of `window` words in a benchmark item is a *passage*; a shorter item is a single passage. A passage
is a set of shingles with their offsets, and a document span of the same length *contains* it if enough of them match.
If up to `slack` shingles may be missing, any `slack + 1` must include a match. Shingles are therefore ordered by corpus
frequency, and only the prefix of the `slack + 1` rarest is joined with the documents. Candidate spans that pass the
length and position filters are verified against the actual words, so hash collisions cannot cause false positives.

The corpus is scanned twice, and neither its texts nor its shingles are shuffled: only the few context words around
each prefix shingle hit are. The benchmark may be of any size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null text has no words.
Each document row is evaluated on its own full text, even if its doc_id is null or duplicated. Items that share an
item_id count as one item; an item with a null ID still flags words, but is not listed. An empty benchmark produces no
matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cylmart.llm.arrays import lengths_to_offsets, owners, concat_ranges, to_list_array
from cylmart.llm.bloom import BloomFilter
from cylmart.llm.selection import anti_join_keys
from cylmart.llm.tasks import (
    Results,
    map_partitions,
    map_chunks,
    iter_text_chunks,
    select_texts,
)
from cylmart.llm.words import NOT_ALPHANUMERIC, Words
from cylmart.operators.grouping import aggregate_by
from cylmart.sources.scratch import materialize

# Include a text hash to distinguish rows whose doc_id is null or duplicated.
_ROW_KEY = "named_struct('doc_id', CAST(doc_id AS bigint), 'text_hash', xxhash64(CAST(text AS string)))"
_CONTAINED_SHINGLES = """size(filter(sequence(0, n_shingles - 1), own -> exists(
    sequence(greatest(own - slack, 0), least(own + slack, n_shingles - 1)),
    other -> slice(words, own + 1, width) = slice(stretch, other + 1, width))))"""
_COVERED_WORDS = """aggregate(
    sort_array(collect_set(struct(start, end))),
    named_struct('total', 0L, 'reach', 0L),
    (so_far, span) -> named_struct(
        'total', so_far.total + greatest(span.end - greatest(span.start, so_far.reach), 0L),
        'reach', greatest(so_far.reach, span.end))).total"""


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark passage to a document span.

    `containment` is the fraction of a passage's shingles that a span must contain, each shifted from its original
    offset by at most the number allowed to be missing. A value of 1 requires an exact match; lower values allow edits.
    """

    window: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (1 <= self.shingle_words <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "Shingles must fit the window, and containment must be above 0 and at most 1"
            )

    def slack(self, num_shingles: int) -> int:
        return num_shingles - math.ceil(round(self.containment * num_shingles, 9))


def _extract_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def split_items(batch: pa.RecordBatch) -> Results:
        words = Words.split(batch["text"], NOT_ALPHANUMERIC)
        passage_counts = np.maximum(
            words.counts - config.window + 1, np.minimum(words.counts, 1)
        )
        item_rows = owners(lengths_to_offsets(passage_counts))
        starts = concat_ranges(words.bounds[:-1], passage_counts)
        lengths = np.minimum(words.counts[item_rows], config.window)
        for width in range(1, config.shingle_words + 1):
            mask = np.minimum(lengths, config.shingle_words) == width
            sizes = lengths[mask] - width + 1
            shingles = to_list_array(
                words.run_hashes(width)[concat_ranges(starts[mask], sizes)].view(
                    np.int64
                ),
                lengths_to_offsets(sizes),
            )
            yield batch["item_id"].take(item_rows[mask]), words.spelled(
                starts[mask], lengths[mask]
            ), shingles

    items = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", "CAST(text AS string) AS text"
    )
    passages = map_chunks(
        items,
        split_items,
        "item_id string, words array<string>, shingles array<bigint>",
    )
    return passages.selectExpr(
        "*",
        "array_join(words, ' ') AS passage",
        "size(words) - size(shingles) + 1 AS width",
    )


def _find_shingle_hits(
    words: Words, bloom: BloomFilter, widths: list[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each width, yield the row indices, start word indices and hashes of shingles that pass the Bloom filter."""
    for width in widths:
        hashes = words.run_hashes(width)
        starts = bloom.passing(hashes)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + width <= words.bounds[rows + 1]
        yield rows[in_bounds], starts[in_bounds], hashes[starts[in_bounds]].view(
            np.int64
        )


def _select_prefix_shingles(
    texts: DataFrame, passages: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Select the `slack + 1` rarest shingles of each distinct passage. Any match must contain at least one."""
    shingles = passages.dropDuplicates(["passage"]).select(
        "passage",
        "words",
        "width",
        F.size("shingles").alias("n_shingles"),
        F.posexplode("shingles"),
    )
    shingles = shingles.withColumnsRenamed({"pos": "offset", "col": "shingle"})
    all_shingles = passages.select(F.explode("shingles").alias("shingle"))
    bloom = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(all_shingles, "shingle")
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Results:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                for _, _, hashes in _find_shingle_hits(
                    Words.split(chunk, NOT_ALPHANUMERIC), bloom.value, widths
                ):
                    yield np.unique(hashes, return_counts=True)

    counts = map_partitions(
        texts.select("text"), count_shingles, "shingle bigint, frequency bigint"
    )
    with_freq = shingles.join(
        aggregate_by(counts, ["shingle"], frequency="sum(frequency)"), "shingle", "left"
    )
    rank = F.row_number().over(
        Window.partitionBy("passage").orderBy(F.asc_nulls_first("frequency"), "offset")
    )
    slack = F.lit([config.slack(size) for size in range(config.window + 1)])[
        F.col("n_shingles")
    ]
    return (
        with_freq.withColumns({"rank": rank, "slack": slack})
        .filter("rank <= slack + 1")
        .drop("rank", "frequency")
    )


def _scan(
    texts: DataFrame, prefixes: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Return one row per text with its word count, plus one row per shingle hit with its context words."""
    bloom = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(prefixes, "shingle")
    )

    def scan_batch(batch: pa.RecordBatch) -> Results:
        words = Words.split(batch["text"], NOT_ALPHANUMERIC)
        yield batch["key"], words.counts, *[pa.nulls(batch.num_rows)] * 4
        for rows, hit_starts, hashes in _find_shingle_hits(words, bloom.value, widths):
            offsets = words.bounds[rows]
            starts = np.maximum(hit_starts - config.window + 1, offsets)
            context = words.spelled(
                starts,
                np.minimum(hit_starts + config.window, words.bounds[rows + 1]) - starts,
            )
            yield batch["key"].take(rows), words.counts[
                rows
            ], hashes, hit_starts - offsets, starts - offsets, context

    schema = """key struct<doc_id: bigint, text_hash: bigint>, n_words bigint, shingle bigint, position bigint,
        context_start bigint, context array<string>"""
    return map_chunks(
        texts.selectExpr(f"{_ROW_KEY} AS key", "text"), scan_batch, schema
    )


def _verify_matches(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    candidates = scanned.join(prefixes, "shingle").filter("n_words >= size(words)")
    start_ranges = candidates.selectExpr(
        "*",
        "greatest(position - least(offset + slack, n_shingles - 1), 0) AS earliest",
        "least(position - greatest(offset - slack, 0), n_words - size(words)) AS latest",
    ).filter("earliest <= latest")
    span_starts = start_ranges.selectExpr(
        "*", "explode(sequence(earliest, latest)) AS start"
    )
    spans = span_starts.selectExpr(
        "*", "slice(context, int(start - context_start) + 1, size(words)) AS stretch"
    )
    matches = spans.filter(
        f"stretch = words OR slack > 0 AND {_CONTAINED_SHINGLES} >= n_shingles - slack"
    )
    return matches.selectExpr("key", "passage", "start", "start + size(words) AS end")


def _search_passages(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row word counts, passage occurrences, and the passage-to-item mapping."""
    texts = select_texts(documents)
    passages = materialize(_extract_passages(benchmark, config))
    widths = sorted(passages.agg(F.collect_set("width")).first()[0])
    prefixes = materialize(_select_prefix_shingles(texts, passages, widths, config))
    scanned = materialize(_scan(texts, prefixes, widths, config))
    word_counts = scanned.filter("shingle IS NULL").select("key", "n_words")
    return (
        word_counts,
        _verify_matches(scanned, prefixes),
        passages.select("passage", "item_id").distinct(),
    )


def find_occurrences(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each distinct occurrence: doc_id, item_id, and its word range [`start`, `end`) in the document."""
    _, occurrences, passage_items = _search_passages(documents, benchmark, config)
    return (
        occurrences.join(passage_items, "passage")
        .select("key.doc_id", "item_id", "start", "end")
        .distinct()
    )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document: doc_id, n_words, n_hit (words in any occurrence), and `items` sorted as strings."""
    word_counts, occurrences, passage_items = _search_passages(
        documents, benchmark, config
    )
    item_occurrences = occurrences.join(passage_items, "passage")
    hits = aggregate_by(
        item_occurrences,
        ["key"],
        n_hit=_COVERED_WORDS,
        items="sort_array(collect_set(item_id))",
    )
    return word_counts.join(hits, "key", "left").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that contain no benchmark passage, preserving all columns."""
    _, occurrences, _ = _search_passages(documents, benchmark, config)
    return anti_join_keys(
        documents, F.expr(_ROW_KEY), materialize(occurrences.select("key").distinct())
    )
