"""Tests for parsing user-entered dates, numbers, tags and JSON. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from cylmart.functions.dates import (
    Month,
    to_business_date,
    to_date_id,
    parse_date_from_datetime,
    truncate_to_hour,
    parse_strict_date,
)
from cylmart.functions.json_text import parse_object_entries, parse_text_fields
from cylmart.functions.numbers import parse_strict_integer, parse_strict_price
from cylmart.functions.tags import filter_fault_tags, split_tags
from tests.builders import create_df


def evaluate_sql(spark, sql: str, values, data_type: str = "string") -> list:
    """Evaluate a SQL expression on each value, exposed as column x, and return the results in input order."""
    rows = (
        create_df(spark, f"place int, x {data_type}", enumerate(values))
        .selectExpr("place", sql)
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row.place)]


def assert_sql_results(spark, sql: str, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate_sql(spark, sql, cases, data_type))) == cases


@pytest.mark.parametrize(
    ("run_date", "period", "last_day"),
    [
        (date(2024, 1, 1), "December_2023", date(2023, 12, 31)),
        (date(2024, 3, 31), "February_2024", date(2024, 2, 29)),
        (date(2024, 9, 19), "August_2024", date(2024, 8, 31)),
    ],
)
def test_previous_month_has_correct_period_and_date_range(run_date, period, last_day):
    month = Month.before(run_date)
    assert (month.period, month.first_day, month.last_day) == (
        period,
        last_day.replace(day=1),
        last_day,
    )


def test_month_names_are_case_insensitive_and_ranges_cross_year_boundaries():
    assert Month.named("dECEMBER", 2023).through(Month.parse("2024-01")) == [
        Month(2023, 12),
        Month(2024, 1),
    ]
    assert Month(2024, 2).through(Month(2024, 1)) == []
    with pytest.raises(ValueError, match="Unknown month 'Aug'"):
        Month.named("Aug", 2024)


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_business_date_and_hour_truncation_ignore_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    before_midnight = datetime(2024, 8, 31, 15, 59, 59, tzinfo=UTC)
    midnight = datetime(2024, 8, 31, 16, tzinfo=UTC)
    assert_sql_results(
        spark,
        to_date_id(to_business_date("x")),
        {before_midnight: "20240831", midnight: "20240901"},
        "timestamp",
    )
    hour_cases = {
        before_midnight: midnight.timestamp() - 3600,
        midnight: midnight.timestamp(),
    }
    assert_sql_results(
        spark, f"unix_seconds({truncate_to_hour('x')})", hour_cases, "timestamp"
    )


def test_date_parsing_requires_valid_date_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "0000-01-01",
        "",
        None,
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "0024-09-01": date(24, 9, 1),
        **dict.fromkeys(invalid),
    }
    assert_sql_results(spark, parse_strict_date("x"), cases)


def test_datetime_parsing_requires_valid_datetime_in_exact_format(spark):
    invalid = [
        "2024-02-29T24:00",
        "2024-02-29T08:60",
        "2024-02-29 08:30",
        "2024-02-29T08:30:00",
        "2024-02-30T08:30",
    ]
    assert_sql_results(
        spark,
        parse_date_from_datetime("x"),
        {"2024-02-29T23:59": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_integers_may_be_signed_and_padded_with_spaces(spark):
    invalid = ["7.0", "1e3", "\t7", "7 7", "٧", "9" * 19, "+", ""]
    cases = {
        " 007 ": 7,
        "+7": 7,
        "-7": -7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(invalid),
    }
    assert_sql_results(spark, parse_strict_integer("x"), cases)


def test_prices_are_rounded_to_cents_with_halves_away_from_zero(spark):
    valid = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        " +5 ": "5.00",
        "0.004" + "9" * 60: "0.00",
    }
    upper_bound = {"9" * 15 + ".995": "1" + "0" * 15 + ".00"}
    invalid = ["1,000", ".5", "5.", "1e3", "₱900", "1" * 16, "NaN", ""]
    assert_sql_results(
        spark,
        f"string({parse_strict_price('x')})",
        {**valid, **upper_bound, **dict.fromkeys(invalid)},
    )


def test_tags_are_deduplicated_and_sorted_by_code_point_without_trimming(spark):
    cases = {
        "": [""],
        "b, a, b": ["a", "b"],
        "a,b,  c, ": ["", " c", "a,b"],
        "😀, ￮": ["￮", "😀"],
    }
    assert_sql_results(spark, split_tags("x"), cases)
    assert evaluate_sql(
        spark,
        filter_fault_tags("x"),
        [["b", None, "", "a", "b"], None],
        "array<string>",
    ) == [["a", "b"], None]


def test_body_must_be_single_valid_json_object(spark):
    valid = ["{}", ' {"a": "1"}\r\n', '{"a": "}]"}', '{"_end": "0"}']
    invalid = [
        "",
        "[]",
        "null",
        '"a"',
        "{",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += [
        '{"a":01}',
        '{"a":"\n"}',
        '{"a":1}//',
        '[{"a":1}]',
        '{},{"_end":"0"}]',
        None,
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_sql_results(spark, f"{parse_text_fields('x', ['a'])} IS NOT NULL", cases)


def test_field_parsing_returns_last_value_as_text(spark):
    cases = {
        r'{"a": "ñ\n"}': "ñ\n",
        '{"a": "first", "a": "last"}': "last",
        '{"a": "first", "a": null}': None,
        '{"A": "other case"}': None,
        '{"b": {"a": "nested"}}': None,
        '{"a": true}': "true",
        '{"a": 12345678.50}': "12345678.50",
        '{"a": 1e3}': "1e3",
        '{"a": {"lat": 14.50, "s": "1.5", "in": [{"x": -1e3}]}}': '{"lat":14.50,"s":"1.5","in":[{"x":-1e3}]}',
        '{"b": 0.5, "a": "ratio: 1.50"}': "ratio: 1.50",
    }
    assert_sql_results(spark, f"{parse_text_fields('x', ['a'])}.a", cases)


def test_object_entries_keep_last_value_for_duplicate_keys(spark):
    cases = {
        '{"p": {"b": "1", "a": 2.50, "B": null, "b": "3"}}': [
            ("B", None),
            ("a", "2.50"),
            ("b", "3"),
        ],
        '{"p": {}}': [],
        '{"p": "{}"}': None,
        '{"p": []}': None,
    }
    assert_sql_results(
        spark,
        f"transform({parse_object_entries('x', 'p')}, e -> struct(e.key, e.value))",
        cases,
    )


@st.composite
def damaged_documents(draw) -> str:
    """Generate a serialized JSON object with a short substring replaced by random JSON characters."""
    values = st.text('a"\\:,{} 1.', max_size=5) | st.sampled_from(
        [None, True, 10, -1.5, [], {"a": 0.25}]
    )
    text = json.dumps(draw(st.dictionaries(st.sampled_from("abc"), values)))
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text('{}[]",:\\ 01.e-', max_size=2))
        + text[start + draw(st.integers(0, 2)) :]
    )


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(damaged_documents(), min_size=60, max_size=60))
def test_fuzzed_json_parsing_matches_python_parser(spark, bodies):
    for body, fields in zip(
        bodies, evaluate_sql(spark, parse_text_fields("x", ["a"]), bodies)
    ):
        try:
            document = json.loads(body, parse_float=str)
        except ValueError:
            document = None
        assert (fields is not None) == isinstance(document, dict), body
        if fields is not None and isinstance(document.get("a"), str | None):
            assert fields.a == document.get("a"), body
