"""Tests for the table comparison helper that most other tests rely on."""

import pytest

from cylmart.sources.tables import Table
from tests.builders import build_arrow_table
from tests.comparison import assert_same_table

TABLE = Table("rows", "name string, price decimal(18,2), share double")
ROWS = [("a", "1.00", 0.3), ("a", "1.00", 0.3), (None, None, None)]


def test_ignores_row_order_and_floating_point_error():
    assert_same_table(
        build_arrow_table(TABLE, [ROWS[2], ROWS[0], ("a", "1.00", 0.1 + 0.2)]),
        build_arrow_table(TABLE, ROWS),
    )


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (TABLE.schema, ROWS[1:]),
        (TABLE.schema, ROWS[:2]),
        (TABLE.schema, [("a", "1.01", 0.3), *ROWS[1:]]),
        (TABLE.schema, [("a", "1.00", 0.300001), *ROWS[1:]]),
        (TABLE.schema, [*ROWS[:2], ("", None, None)]),
        (TABLE.schema.replace("18", "28"), ROWS),
        (TABLE.schema.replace("name", "title"), ROWS),
    ],
    ids=["lost repeat", "lost row", "cent", "double", "empty for null", "type", "name"],
)
def test_detects_data_and_schema_mismatches(schema, rows):
    with pytest.raises(AssertionError):
        assert_same_table(
            build_arrow_table(Table("rows", schema), rows),
            build_arrow_table(TABLE, ROWS),
        )
