"""Transformations from complaint and resolution documents to complaints table rows."""

from pyspark.sql import DataFrame

from cylmart.landing.forms import ARRIVAL_COLUMNS
from cylmart.operators.grouping import last_per_key, aggregate_by
from cylmart.operators.joins import join_aggregate, stack
from cylmart.operators.ordering import add_row_numbers
from cylmart.schemas import COMPLAINTS

KEY_COLUMNS = list(COMPLAINTS.key)
RESOLUTION_COLUMNS = ["isreplaced", "maintenancecomments"]
DETAIL_COLUMNS = [name for name in COMPLAINTS.values if name not in RESOLUTION_COLUMNS]


def count_rows_per_serial(complaints: DataFrame) -> DataFrame:
    """Return (serialno, taken), where `taken` is the row count used to offset new IDs. ID gaps are not counted."""
    return aggregate_by(complaints, ["serialno"], taken="count(*)")


def assign_complaint_ids(
    complaints: DataFrame, existing_counts: DataFrame
) -> DataFrame:
    """Assign complaintid per serial number as the sum of `taken` plus the complaint's position in arrival order.

    Rows are numbered globally by serial number and arrival, then offset per serial number. Unlike a window
    partitioned by serial number, this handles skewed keys such as the serial number of unlabelled tanks.
    """
    numbered = add_row_numbers(complaints, ["serialno", *ARRIVAL_COLUMNS], "position")
    combined = stack(numbered.select("serialno", "position"), existing_counts)
    offsets = aggregate_by(
        combined, ["serialno"], shift="coalesce(sum(taken), 0) + 1 - min(position)"
    )
    with_offsets = join_aggregate(
        numbered, offsets.filter("shift IS NOT NULL"), "serialno"
    )
    return with_offsets.selectExpr(
        "* EXCEPT (position, shift)", "position + shift AS complaintid"
    )


def get_latest_resolutions(resolutions: DataFrame) -> DataFrame:
    """Return the latest resolution for each complaint, by arrival order."""
    return last_per_key(resolutions, KEY_COLUMNS, ARRIVAL_COLUMNS)


def build_upsert_rows(
    existing: DataFrame, complaints: DataFrame, resolutions: DataFrame
) -> DataFrame:
    """Build the rows to upsert for every key in `complaints` or `resolutions`.

    Complaints must already have IDs, and resolutions must be unique per key. A complaint overwrites the
    entire existing row, including its resolution. Resolutions are applied after complaints, and an
    unmatched resolution inserts a new row.
    """
    details = f"struct({', '.join(DETAIL_COLUMNS)})"
    combined = stack(
        existing.join(resolutions, KEY_COLUMNS, "left_semi").selectExpr(
            *KEY_COLUMNS, f"{details} AS stored"
        ),
        complaints.selectExpr(*KEY_COLUMNS, f"{details} AS filed"),
        resolutions.selectExpr(*KEY_COLUMNS, *RESOLUTION_COLUMNS),
    )
    return aggregate_by(
        combined,
        KEY_COLUMNS,
        details="coalesce(any_value(filed, true), any_value(stored, true))",
        **{name: f"any_value({name}, true)" for name in RESOLUTION_COLUMNS},
    ).selectExpr(*KEY_COLUMNS, "details.*", *RESOLUTION_COLUMNS)
