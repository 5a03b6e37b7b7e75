import re
from bisect import bisect_left, bisect_right

import pytest
from tokenizers import Tokenizer

from cylmart.llm import queries
from cylmart.llm.corpus import read_table
from cylmart.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    table,
    build_rows_with_edge_cases,
)

# Also split sections mid-word, to cover every way a token can cross a section boundary.
SEPARATOR = r"[.\n] ?|[ao]"


def compute_expected_token_counts(
    text: str, spans: list[tuple[int, int]], rule: str
) -> list[tuple]:
    boundaries = (
        sorted({0, len(text), *(match.end() for match in re.finditer(SEPARATOR, text))})
        if text
        else [0, 0]
    )
    counts = [[0, 0] for _ in boundaries[1:]]
    for start, end in spans:
        overlapping = range(
            bisect_right(boundaries, start) - 1, bisect_left(boundaries, end)
        )
        largest = max(
            overlapping,
            key=lambda section: min(end, boundaries[section + 1])
            - max(start, boundaries[section]),
        )
        counts[
            {"first": overlapping[0], "last": overlapping[-1], "largest": largest}[rule]
        ][0] += 1
        for section in overlapping:
            counts[section][1] += len(overlapping) > 1
    return [
        (section, boundaries[section], boundaries[section + 1], *count, len(spans))
        for section, count in enumerate(counts)
    ]


def test_attribution_rules_match_per_token_reference(spark, any_tokenizer):
    rows = build_rows_with_edge_cases(
        generate_text(seed, 60, "south") for seed in range(10)
    )
    hf_tokenizer = Tokenizer.from_file(any_tokenizer)
    spans = [
        hf_tokenizer.encode(text or "", add_special_tokens=False).offsets
        for _, text in rows
    ]
    for rule in ATTRIBUTION_RULES:
        section_counts = (
            compute_expected_token_counts(text or "", doc_spans, rule)
            for (_, text), doc_spans in zip(rows, spans)
        )
        expected = [
            (doc_id, *section)
            for (doc_id, _), sections in zip(rows, section_counts)
            for section in sections
        ]
        actual = count_section_tokens(
            documents(spark, rows), any_tokenizer, SEPARATOR, rule
        ).toArrow()
        assert sorted(zip(*actual.to_pydict().values()), key=repr) == sorted(
            expected, key=repr
        )


@pytest.mark.parametrize(
    ("rule", "title", "body"), [("first", 2, 1), ("last", 1, 2), ("largest", 1, 2)]
)
def test_token_spanning_two_fields_follows_attribution_rule(
    spark, tokenizer, rule, title, body
):
    df = table(
        spark,
        "doc_id int, title string, body string, note string",
        [(1, "Hello", "world", None)],
    )
    counts_df = count_field_tokens(
        df, ["title", "body", "note"], tokenizer, joiner=" ", rule=rule
    )
    expected = [
        ("title", 0, 6, title, 1),
        ("body", 6, 12, body, 1),
        ("note", 12, 12, 0, 0),
    ]
    assert collect_sorted_rows(
        counts_df, "field", "start", "end", "n_tokens", "n_crossing"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark, tokenizer):
    assert count_section_tokens(documents(spark, []), tokenizer).count() == 0
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(documents(spark, []), tokenizer, rule="middle")


def test_paragraph_token_counts_sum_to_document_totals(spark, sample_dir, tokenizer):
    hf_tokenizer = Tokenizer.from_file(tokenizer)
    rows = read_table(spark, sample_dir, "documents").collect()
    expected = [
        (row.doc_id, len(hf_tokenizer.encode(row.text, add_special_tokens=False)))
        for row in rows
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    ) == sorted(expected)
