"""Tests for loading and querying the complaint store."""

import pytest

from cylmart.commands import complaint_as_json, complaint_attribute_as_json
from cylmart.complaints import duckdb_sql, queries
from cylmart.complaints.job import load_complaint_store
from cylmart.schemas import COMPLAINTS, PROCESSED_FILES, QUARANTINE
from cylmart.sources.store import Store
from tests.builders import (
    complaint,
    complaint_file,
    create_landing_df,
    resolution_file,
    write_tables,
)
from tests.comparison import (
    assert_matches_sql,
    collect_tables,
    parametrize_queries,
    collect_sorted_rows,
)
from tests.failures import dies_at

CHECKED_COLUMNS = ("serialno", "complaintid", "customerreviews", "isreplaced")


@parametrize_queries(
    {
        queries.complaints_daily_load: duckdb_sql.LOADED_STORE,
        queries.complaints_load: duckdb_sql.NUMBERED_COMPLAINTS,
        queries.resolutions_merge: duckdb_sql.MERGED_RESOLUTIONS,
        queries.complaints_scan: duckdb_sql.STORED_COMPLAINTS,
        queries.complaint_find: duckdb_sql.FIRST_CATCH_ALL_COMPLAINT,
        queries.complaint_query_item: duckdb_sql.CATCH_ALL_COMMENTS,
        queries.complaints_json: duckdb_sql.COMPLAINTS_AS_JSON,
        queries.complaint_tags_by_month: duckdb_sql.TAGS_BY_MONTH,
        queries.complaint_rate_by_product: duckdb_sql.RATE_BY_PRODUCT,
        queries.complaint_last_delivery: duckdb_sql.LAST_DELIVERIES,
        queries.cylinders_with_open_complaints: duckdb_sql.OPEN_COMPLAINTS,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_complaint_ids_continue_across_runs_and_stay_unique_after_failure(
    spark, database
):
    first_day_files = [
        complaint_file("b", ComplaintDetails="second"),
        complaint_file("a", ComplaintDetails="first"),
    ]
    load_complaint_store(create_landing_df(spark, *first_day_files), database)
    landing_df = create_landing_df(
        spark,
        *first_day_files,
        resolution_file("before its complaint", 24, ComplaintID=" 03"),
        complaint_file("c", 25, ComplaintDetails="third"),
        resolution_file("bad", 26, ComplaintID="one"),
    )
    with dies_at("append", PROCESSED_FILES):
        load_complaint_store(landing_df, database)
    load_complaint_store(landing_df, database)
    loaded_tables = database.read()
    expected = [
        ("A1", 1, "first", None),
        ("A1", 2, "second", None),
        ("A1", 3, "third", True),
    ]
    assert collect_sorted_rows(loaded_tables[COMPLAINTS], *CHECKED_COLUMNS) == expected
    assert collect_sorted_rows(loaded_tables[QUARANTINE], "filepath", "reason") == [
        ("bad", "bad_id")
    ]

    load_complaint_store(landing_df, database)
    output_tables = (COMPLAINTS, PROCESSED_FILES, QUARANTINE)
    assert collect_tables(database.read(), *output_tables) == collect_tables(
        loaded_tables, *output_tables
    )


def test_complaint_overwrites_row_with_same_key_and_unmatched_resolution_inserts_row(
    spark, tmp_path
):
    existing_rows = [
        complaint("A1", 2, isreplaced=True),
        complaint("B2", 1, isreplaced=True),
    ]
    store = Store(spark, seed=write_tables(tmp_path, {COMPLAINTS: existing_rows}))
    files = [
        complaint_file("takes number 2"),
        resolution_file("stray", SerialNo="a1"),
        resolution_file("second opinion", SerialNo="B2", ForReplacement="yes"),
    ]
    load_complaint_store(create_landing_df(spark, *files), store)
    expected = [
        ("A1", 2, "It hisses.", None),
        ("B2", 1, "Stored.", False),
        ("a1", 1, None, True),
    ]
    assert collect_sorted_rows(store.read()[COMPLAINTS], *CHECKED_COLUMNS) == expected


def test_corrected_file_at_same_path_is_loaded_and_removed_from_quarantine(
    spark, database
):
    def load_and_get_quarantine(hour: int, raw_datetime: str) -> list[tuple]:
        load_complaint_store(
            create_landing_df(
                spark, complaint_file("form", hour, ComplaintDateTime=raw_datetime)
            ),
            database,
        )
        return collect_sorted_rows(
            database.read()[QUARANTINE], "reason", f"contains(body, '{raw_datetime}')"
        )

    assert load_and_get_quarantine(0, "Monday") == [("bad_date", True)]
    assert load_and_get_quarantine(1, "2 September") == [("bad_date", True)]
    assert load_and_get_quarantine(2, "2024-09-02T08:30") == []
    assert collect_sorted_rows(database.read()[COMPLAINTS], *CHECKED_COLUMNS) == [
        ("A1", 1, "It hisses.", None)
    ]


def test_lookups_match_serial_numbers_exactly(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        {
            COMPLAINTS: [
                complaint("B'2", 1),
                complaint("B'2", 2, None),
                complaint("b'2", 1),
            ]
        },
    )
    assert collect_sorted_rows(
        queries.complaint_find(spark, folder, "B'2", 1), "serialno", "complaintid"
    ) == [("B'2", 1)]
    assert queries.complaint_find(spark, folder, "B'2 ", 1).isEmpty()
    dates_df = queries.complaint_query_item(spark, folder, "B'2", "complaintdate")
    assert collect_sorted_rows(dates_df) == [(1, "2024-08-10"), (2, None)]
    with pytest.raises(ValueError, match="Unknown attribute 'colour'"):
        queries.complaint_query_item(spark, folder, "B'2", "colour")


def test_json_items_omit_nulls_preserve_empty_values_and_use_minimal_escaping(
    spark, tmp_path
):
    # The maintenance comment consists of edge-case characters for JSON escaping.
    sparse_row = ("A1", 3, *[None] * 4, [None], None, "", False, '"\\/\x1f\n\x7fñ😀')
    folder = write_tables(
        tmp_path, {COMPLAINTS: [sparse_row, complaint("A1", 4, tags=["b", "B", "b"])]}
    )
    json_fields = (
        '"ComplaintID":3,"ChiefComplaints":[],"CustomerReviews":"","IsReplaced":false'
    )
    expected_json = (
        '{"SerialNo":"A1",'
        + json_fields
        + r',"MaintenanceComments":"\"\\/\u001F\n'
        + '\x7fñ😀"}'
    )
    assert collect_sorted_rows(queries.complaints_json(spark, folder))[0] == (
        "A1",
        3,
        expected_json,
    )
    assert collect_sorted_rows(complaint_as_json(spark, folder, "A1", 3)) == [
        (expected_json,)
    ]
    tags = collect_sorted_rows(
        complaint_attribute_as_json(spark, folder, "A1", "chiefcomplaints")
    )
    assert tags == [
        ('{"ComplaintID":3,"ChiefComplaints":[]}',),
        ('{"ComplaintID":4,"ChiefComplaints":["B","b"]}',),
    ]
