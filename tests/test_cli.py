"""End-to-end CLI tests, from JSON landing files to published exports."""

from datetime import date
from pathlib import Path

import pytest

from cylmart.cli import get_available_commands, build_parser, main
from cylmart.functions.dates import business_today
from cylmart.schemas import COMPLAINTS, INVENTORY_FACT, QUARANTINE, SALES_FACT
from cylmart.sources.store import open_tables
from cylmart.streaming.figures import COMPLAINT_TRENDS
from cylmart.warehouse.json_rows import read_json_rows
from tests.builders import (
    LandingFile,
    complaint_file,
    customer_file,
    delivery_file,
    order_file,
    resolution_file,
)
from tests.comparison import collect_sorted_rows


def run(command: str, **options) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def upload(root: Path, *files: LandingFile) -> Path:
    for file in files:
        (root / file.folder).mkdir(parents=True, exist_ok=True)
        (root / file.folder / f"{file.filepath}.json").write_text(file.body)
    return root


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a CLI command and collects its sorted output rows."""

    def run_and_collect(command: str, **options) -> list[tuple]:
        output_path = tmp_path_factory.mktemp("saved") / "rows"
        run(command, **options, save=output_path)
        return collect_sorted_rows(spark.read.parquet(str(output_path)))

    return run_and_collect


def test_every_command_has_help_text(capsys):
    parser = build_parser()
    for name, command in get_available_commands().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_named_query_parses_typed_options_and_prints_rows(spark, small_dir, capsys):
    run("fact-inventory", data_dir=small_dir, run_date="2025-01-31")
    assert capsys.readouterr().out.count("|20250131|") == 2


def test_run_date_defaults_to_today_and_live_snapshot_requires_as_of(
    ask, small_dir, capsys
):
    start_date = business_today()
    assert (
        start_date
        <= date.fromisoformat(ask("fact-inventory", data_dir=small_dir)[0][0])
        <= business_today()
    )
    with pytest.raises(SystemExit):
        run(
            "snapshot-database",
            url="jdbc:postgresql://orders.example/orders",
            user="reader",
            snapshot="unused",
        )
    assert "required: --as-of" in capsys.readouterr().err


def test_list_tables_returns_warehouse_tables_and_columns(ask):
    assert (
        dict(ask("list-tables"))["branchdimension"]
        == "branchid, branchname, branchmanager"
    )


def test_month_close_from_landing_files_reports_late_order_as_overstated(
    spark, ask, small_dir, tmp_path
):
    landing = upload(tmp_path / "forms", customer_file("customer"))
    root = tmp_path / "platform"
    first_day_rows = ask(
        "close-day", landing=landing, root=root, seed=small_dir, run_date="2024-08-31"
    )
    assert [row[0] for row in first_day_rows] == [
        "inventory",
        "inventory",
        "logistics",
        "sales",
    ]

    upload(landing, order_file("late", OrderDate="2024-08-05", Prices={"A1": "40"}))
    reconciled = ask("close-month", landing=landing, root=root, run_date="2024-09-01")
    assert reconciled == [("20240805", 2, 3, "240.00", 2, "140.00", "100.00")]
    assert ask("close-day", landing=landing, root=root, run_date="2024-09-01") == []

    upload(
        landing,
        delivery_file("correction", DeliveryDate="2024-07-31", PickUpDate="2024-08-09"),
    )
    ask("close-day", landing=landing, root=root, run_date="2024-09-02")
    locations = {name: root / name for name in ("warehouse", "gold", "work")}
    restated = ask(
        "restate", database=root / "orders", **locations, run_date="2024-09-02"
    )
    assert [row[:3] for row in restated if row[-2]] == [
        ("gold", "logistics", "August_2024"),
        ("work", "logistics", "August_2024"),
        ("work", "logistics", "July_2024"),
    ]

    names_sql = "SELECT customername FROM customerdimension"
    assert ask("select", warehouse=root / "warehouse", text=names_sql) == [
        ("New Foundry",),
        ("Old Clinic",),
    ]
    published = ask("list-exports", zone="work", location=root / "work")
    assert [row[:2] for row in published] == [
        ("customer_order", "2024-08"),
        ("logistics", "2024-07"),
        ("logistics", "2024-08"),
    ]
    inventory = ask(
        "read-export",
        zone="gold",
        location=root / "gold",
        table="inventory",
        month="august",
        year=2024,
    )
    assert inventory == [("20240831", 1, 1, 1, 0), ("20240831", 2, 1, 1, 0)]


def test_jobs_can_run_individually(spark, ask, small_dir, tmp_path):
    landing = upload(
        tmp_path / "forms",
        order_file("order"),
        delivery_file("report", LogisticsID="21"),
    )
    database, warehouse, gold, work = (
        tmp_path / name for name in ("database", "warehouse", "gold", "work")
    )
    run("load-orders", landing=landing, database=database, seed=small_dir)
    run("load-warehouse", database=database, warehouse=warehouse, run_date="2024-10-01")
    run("publish-gold", warehouse=warehouse, gold=gold, run_date="2024-10-01")
    run(
        "republish-gold",
        warehouse=warehouse,
        gold=gold,
        first="2024-07",
        last="2024-08",
    )
    run("publish-work", database=database, work=work, run_date="2024-10-01")
    assert len(ask("list-exports", zone="gold", location=gold)) == 9
    deliveries = ask(
        "read-export",
        zone="work",
        location=work,
        table="logistics",
        month="September",
        year=2024,
    )
    assert deliveries == [(21, 2, "2024-09-02", None, None)]

    run(
        "select-as-json",
        warehouse=warehouse,
        text="SELECT dateid, revenue FROM salesfacttable",
        output=tmp_path / "a",
    )
    assert collect_sorted_rows(read_json_rows(spark, str(tmp_path / "a"))[1]) == [
        ('["20240805",100]',),
        ('["20240902",250]',),
    ]


def test_load_complaints_ignores_subfolders(spark, small_dir, tmp_path):
    archived = complaint_file("old")._replace(
        folder="landing/CustomerComplaint/Processed"
    )
    landing = upload(
        tmp_path / "forms", complaint_file("new"), resolution_file("answer"), archived
    )
    run("load-complaints", landing=landing, store=tmp_path / "store", seed=small_dir)
    run("compact", store=tmp_path / "store", table=COMPLAINTS.name)
    complaints_df = open_tables(spark, str(tmp_path / "store"))[COMPLAINTS]
    assert collect_sorted_rows(
        complaints_df, "serialno", "complaintid", "isreplaced"
    ) == [("A1", 1, True)]
    assert len(complaints_df.inputFiles()) == 1


@pytest.mark.parametrize(
    "command",
    [
        {"command": "load-complaints"},
        {"command": "follow-landing", "stream": "complaints"},
    ],
)
def test_hidden_files_load_once_and_empty_file_is_quarantined(
    spark, small_dir, tmp_path, command
):
    files = [
        complaint_file("_x"),
        complaint_file(".x"),
        complaint_file("x"),
        complaint_file("y")._replace(body=""),
    ]
    landing = upload(tmp_path / "forms", *files)
    for _ in range(2):
        run(**command, landing=landing, store=tmp_path / "store", seed=small_dir)
    tables = open_tables(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(tables[COMPLAINTS], "complaintid") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(tables[QUARANTINE], "filepath", "reason") == [
        ("landing/CustomerComplaint/y.json", "malformed")
    ]


def test_streaming_commands_ingest_from_directories(spark, small_dir, tmp_path):
    landing = upload(
        tmp_path / "forms",
        complaint_file("one"),
        complaint_file("two", ChiefComplaint="Leak"),
    )
    run(
        "follow-landing",
        stream="trends",
        landing=landing,
        store=tmp_path / "trends",
        files_per_batch=1,
    )
    trends_df = open_tables(spark, str(tmp_path / "trends"))[COMPLAINT_TRENDS].filter(
        "lastday = '2024-09-08'"
    )
    assert collect_sorted_rows(trends_df, "tag", "complaints", "cylinders") == [
        ("Gauge", 1, 1),
        ("Leak", 2, 1),
    ]

    run("follow-order-lines", data_dir=small_dir, store=tmp_path / "sales")
    assert collect_sorted_rows(
        open_tables(spark, str(tmp_path / "sales"))[SALES_FACT], "revenue"
    ) == [("100.00",)]


def test_legacy_exports_are_partitioned_by_row_month_not_file_name(
    spark, ask, tmp_path
):
    misnamed_csv = tmp_path / "December_2025.csv"
    misnamed_csv.write_text(
        f",{','.join(INVENTORY_FACT.columns)}\n0,20241231,1.0,,4,2\n"
    )
    run(
        "import-old-export",
        path=misnamed_csv,
        table="inventory",
        gold=tmp_path / "gold",
    )
    options = {
        "zone": "gold",
        "location": tmp_path / "gold",
        "table": "inventory",
        "month": "december",
        "year": 2024,
    }
    assert ask("read-export", **options) == [("20241231", 1, None, 4, 2)]
