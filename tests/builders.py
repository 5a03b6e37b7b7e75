"""Builders for small test tables and form files. All names, addresses and numbers are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cylmart.schemas import (
    AREAS,
    BRANCHES,
    CODES,
    COMPLAINTS,
    CUSTOMERS,
    CYLINDERS,
    DRIVERS,
    LANDING_FILES,
    LOGISTICS,
    ORDER_DATABASE,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
)
from cylmart.sources.tables import Table

INPUT_TABLES = (*ORDER_DATABASE, COMPLAINTS, LANDING_FILES)
# Midnight in Manila at the start of 2 September 2024.
START = datetime(2024, 9, 1, 16, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
# Values of these types are passed as strings and then cast.
_WRITTEN_TYPES = {
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(28,2)": pa.decimal128(28, 2),
}

# One branch, one customer, and one order whose cylinder was delivered and picked up again.
SAMPLE_TABLES = {
    AREAS: [(1, "North", "Upland", "Hilltown", "Centre")],
    BRANCHES: [(1, "Main Depot", "Manager One", 1)],
    PRODUCTS: [(1, "Oxygen", "Medical"), (2, "Argon", "Industrial")],
    DRIVERS: [
        (1, "Courier One", "2020-01-01", "L-1", 2),
        (2, "Courier Two", None, None, None),
    ],
    CODES: [
        (1, "salesperson", "Seller One", None, None),
        (1, "payment", "Cash", "On delivery", None),
        (1, "cylindertype", "Tall", None, 50.0),
    ],
    CUSTOMERS: [
        (7, "Old Clinic", "Dealer", "1 First Street", 1, "0000-111-2222", "Active", 1)
    ],
    CYLINDERS: [
        ("A1", 1, 1, "Available"),
        ("B2", 2, 1, "Available"),
        ("C3", 2, 1, "Retired"),
    ],
    ORDERS: [(10, 1, 7, "DR-1", "2024-08-05", 20, 1, "2024-08-05")],
    ORDER_LINES: [(10, "A1", "100.00")],
    LOGISTICS: [(20, 1, "2024-08-05", "2024-08-09")],
}


def _build_arrow_array(values: Sequence, data_type: str) -> pa.Array:
    if data_type in _WRITTEN_TYPES:
        return pa.array(values, pa.string()).cast(_WRITTEN_TYPES[data_type])
    return pa.array(values, _ARROW_TYPES[data_type])


def build_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    indexed_fields = enumerate(table.types.items())
    return pa.table(
        {
            name: _build_arrow_array([row[index] for row in rows], data_type)
            for index, (name, data_type) in indexed_fields
        }
    )


def create_df(
    spark: SparkSession, table: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using a table definition or a DDL schema string."""
    return spark.createDataFrame(
        build_arrow_table(
            Table("rows", table) if isinstance(table, str) else table, list(rows)
        )
    )


def create_landing_df(spark: SparkSession, *files: tuple) -> DataFrame:
    return create_df(spark, LANDING_FILES, files)


def append_rows(folder: Path | str, table: Table, rows: Sequence[tuple]) -> None:
    """Append the rows as a new file in <folder>/<table>.parquet."""
    table_dir = Path(folder, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet")


def write_tables(folder: Path, rows_by_table: Mapping[Table, Sequence[tuple]]) -> str:
    """Write all input tables and return their directory. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        append_rows(folder, table, rows_by_table.get(table, []))
    return str(folder)


class LandingFile(NamedTuple):
    filepath: str
    folder: str
    landedat: datetime
    body: str | None


def _make_file_factory(folder: str, **defaults):
    def make_file(name: str, hour: float = 0, **fields) -> LandingFile:
        return LandingFile(
            name,
            folder,
            START + timedelta(hours=hour),
            json.dumps({**defaults, **fields}),
        )

    return make_file


customer_file = _make_file_factory(
    "sensitive/Customer",
    CustomerName="New Foundry",
    CustomerType="Direct Customer",
    CustomerAddress="2 Second Street",
    AreaRegion="North",
    AreaProvince="Upland",
    AreaCity="Hilltown",
    AreaBarangay="Centre",
    ContactNumber="0000-333-4444",
    SalesPersonName="Seller One",
)
order_file = _make_file_factory(
    "landing/Orders",
    BranchName="Main Depot",
    OrderName="Old Clinic",
    OrderDate="2024-09-02",
    PaymentType="Cash",
    DocumentReferenceType="DeliveryReceipt",
    DocumentReferenceNumber="DR-2",
    Prices={"B2": "250"},
)
delivery_file = _make_file_factory(
    "landing/Logistics",
    LogisticsID="20",
    DriverName="Courier Two",
    DeliveryDate="2024-09-02",
    PickUpDate="",
)
complaint_file = _make_file_factory(
    "landing/CustomerComplaint",
    ComplaintSerialNo="A1",
    CustomerComplaintName="Old Clinic",
    CustomerComplaintContactNumber="0000-111-2222",
    ComplaintDateTime="2024-09-02T08:30",
    ChiefComplaint="Leak, Gauge",
    ComplaintDetails="It hisses.",
    picture="https://pictures.example/1.png",
)
resolution_file = _make_file_factory(
    "landing/CustomerResolution",
    ComplaintID="1",
    SerialNo="A1",
    ForReplacement="Yes",
    ResComment="New valve.",
)


def complaint(
    serialno: str,
    complaintid: int,
    day: str | None = "2024-08-10",
    tags: Sequence[str | None] | None = ("Leak",),
    isreplaced: bool | None = None,
) -> tuple:
    """Build a row for the complaints table."""
    comment = None if isreplaced is None else "Checked."
    return (
        serialno,
        complaintid,
        "Old Clinic",
        day,
        "09:00:00",
        None,
        tags,
        None,
        "Stored.",
        isreplaced,
        comment,
    )
