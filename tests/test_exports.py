"""Tests for publishing and reading monthly exports."""

from datetime import date

import pytest
from cylmart.exports.old_layout import read_legacy_export
from cylmart.functions.dates import Month
from cylmart.schemas import INVENTORY_FACT, LOGISTICS_FACT
from tests.builders import create_df
from tests.comparison import collect_sorted_rows
from tests.odd_business import HUGE_ID

JULY, AUGUST = Month(2024, 7), Month(2024, 8)
OLD_HEADER = f",{','.join(LOGISTICS_FACT.columns)}\n"


def inventory(spark, *date_ids: str, available: int = 1):
    return create_df(
        spark,
        INVENTORY_FACT,
        [(date_id, 1, None, available, 0) for date_id in date_ids],
    )


def test_legacy_reader_drops_index_column_and_parses_decimal_ids_as_integers(
    spark, tmp_path
):
    csv_rows = f"0,20240815,7,1,2,,{HUGE_ID}.0,0,1\n1,20240816,7,,2,1,,3,0\n"
    (tmp_path / "full.csv").write_text(OLD_HEADER + csv_rows)
    (tmp_path / "empty.csv").write_text(OLD_HEADER)
    assert collect_sorted_rows(
        read_legacy_export(spark, str(tmp_path), LOGISTICS_FACT)
    ) == [
        ("20240815", 7, 1, 2, None, HUGE_ID, 0, 1),
        ("20240816", 7, None, 2, 1, None, 3, 0),
    ]


def test_legacy_reader_raises_on_non_integer_id(spark, tmp_path):
    # The ID 3.5 is intentionally invalid.
    (tmp_path / "broken.csv").write_text(OLD_HEADER + "0,20240815,7,1,2,1,3.5,0,1\n")
    with pytest.raises(Exception, match="driverid is not a whole number: 3.5"):
        read_legacy_export(spark, str(tmp_path), LOGISTICS_FACT).collect()
