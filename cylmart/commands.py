"""Entry points for scheduled jobs and ad hoc commands, taking only plain arguments such as paths and dates.

The run date defaults to today in the business time zone. A store that does not exist yet is initialized
from the tables at `seed`.
"""

import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cylmart.choices import resolve_choice
from cylmart.complaints.job import COMPLAINT_STORE_FORMS, load_complaint_store
from cylmart.complaints.lookup import (
    get_complaint_attribute,
    encode_json_items,
    find_complaint,
)
from cylmart.exports.gold import GoldZone, export_facts, export_gold
from cylmart.exports.old_layout import read_legacy_export
from cylmart.exports.restatement import restate_exports
from cylmart.exports.work import WorkZone, export_work
from cylmart.functions.dates import Month
from cylmart.landing.forms import Form
from cylmart.operators.literals import create_literal_df
from cylmart.orders.job import ORDER_DATABASE_FORMS, load_order_database
from cylmart.orders.snapshot import restore_snapshot, take_snapshot
from cylmart.plans import closing
from cylmart.schemas import ORDER_LINES, STORED_TABLES
from cylmart.sources.jdbc import SqlDatabase
from cylmart.sources.landing import (
    LandingFolders,
    LandingTable,
    open_landing,
    stream_table,
)
from cylmart.sources.store import Store, open_tables
from cylmart.streaming.catalog import LANDING_STREAMS, STREAM_TABLES
from cylmart.streaming.figures import SALES_STREAM
from cylmart.warehouse.job import LOADS
from cylmart.warehouse.json_rows import write_json_rows
from cylmart.warehouse.sql_access import (
    describe_table,
    list_dimensions,
    list_facts,
    register_views,
    run_select,
)

log = logging.getLogger(__name__)

# The environment variable that holds the password for the live order database.
PASSWORD_VARIABLE = "CYLMART_DATABASE_PASSWORD"

_ZONES = {"gold": GoldZone, "work": WorkZone}


def _open_form_landing(
    spark: SparkSession, location: str, forms: Sequence[Form]
) -> LandingTable | LandingFolders:
    return open_landing(spark, location, [form.folder for form in forms])


def load_orders(
    spark: SparkSession,
    landing: str,
    database: str,
    seed: str | None = None,
    run_date: date | None = None,
) -> None:
    """Daily: merge customer, order and delivery files into the order database."""
    load_order_database(
        _open_form_landing(spark, landing, ORDER_DATABASE_FORMS).read(),
        Store(spark, database, seed),
        run_date,
    )


def load_complaints(
    spark: SparkSession, landing: str, store: str, seed: str | None = None
) -> None:
    """Daily: assign ids to new complaints, store them and apply resolutions."""
    load_complaint_store(
        _open_form_landing(spark, landing, COMPLAINT_STORE_FORMS).read(),
        Store(spark, store, seed),
    )


def load_warehouse(
    spark: SparkSession,
    database: str,
    warehouse: str,
    run_date: date | None = None,
    months: str = "all",
) -> None:
    """Daily: overwrite the dimensions and append new fact rows, for 'all' months or only the 'changed' ones."""
    resolve_choice("months", LOADS, months)(
        open_tables(spark, database), Store(spark, warehouse), run_date
    )


def close_day(
    spark: SparkSession,
    landing: str,
    root: str,
    seed: str | None = None,
    run_date: date | None = None,
    months: str = "changed",
) -> DataFrame:
    """Daily: load the order database, then the warehouse, both under `root`, and report the new fact rows."""
    files = _open_form_landing(spark, landing, ORDER_DATABASE_FORMS).read()
    return closing.close_day(
        files, closing.Platform.at(spark, root, seed), run_date, months
    )


def close_month(
    spark: SparkSession,
    landing: str,
    root: str,
    seed: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Monthly: run the daily close, publish last month under `root` and return the sales export reconciliation."""
    files = _open_form_landing(spark, landing, ORDER_DATABASE_FORMS).read()
    return closing.close_month(files, closing.Platform.at(spark, root, seed), run_date)


def restate(
    spark: SparkSession,
    database: str,
    warehouse: str,
    gold: str,
    work: str,
    run_date: date | None = None,
) -> DataFrame:
    """Republish stale exports for closed months and report the differences for each export."""
    sources = open_tables(spark, database), open_tables(spark, warehouse)
    return restate_exports(
        *sources, GoldZone(spark, gold), WorkZone(spark, work), run_date
    )


def publish_gold(
    spark: SparkSession, warehouse: str, gold: str, run_date: date | None = None
) -> None:
    """Monthly: publish last month's facts as CSV."""
    export_gold(open_tables(spark, warehouse), GoldZone(spark, gold), run_date)


def publish_work(
    spark: SparkSession, database: str, work: str, run_date: date | None = None
) -> None:
    """Monthly: publish last month's order lines and deliveries as Parquet."""
    export_work(open_tables(spark, database), WorkZone(spark, work), run_date)


def republish_gold(
    spark: SparkSession, warehouse: str, gold: str, first: Month, last: Month
) -> None:
    """Publish the facts for a range of months as CSV in a single pass."""
    export_facts(
        open_tables(spark, warehouse), GoldZone(spark, gold), first.through(last)
    )


def list_exports(spark: SparkSession, zone: str, location: str) -> DataFrame:
    """List the exports in a 'gold' or 'work' zone with their directories."""
    return resolve_choice("zone", _ZONES, zone)(spark, location).listing()


def read_export(
    spark: SparkSession, zone: str, location: str, table: str, month: str, year: int
) -> DataFrame:
    """Read an export from a 'gold' or 'work' zone by table, month name and year."""
    return resolve_choice("zone", _ZONES, zone)(spark, location).serve(
        table, month, year
    )


def import_old_export(spark: SparkSession, path: str, table: str, gold: str) -> None:
    """Import fact files in the legacy CSV layout into a gold zone, partitioned by each row's month."""
    zone = GoldZone(spark, gold)
    legacy_rows = read_legacy_export(spark, path, zone.table(table))
    zone.publish({table: legacy_rows}, zone.table(table).months_in(legacy_rows))


def list_tables(spark: SparkSession) -> DataFrame:
    """List the dimension and fact tables available to SQL queries, with their columns."""
    table_names = list_dimensions() + list_facts()
    return create_literal_df(
        spark,
        tablename=table_names,
        columnnames=[", ".join(describe_table(name)) for name in table_names],
    )


def select(spark: SparkSession, warehouse: str, text: str) -> DataFrame:
    """Run a read-only SQL query against the stored warehouse."""
    register_views(open_tables(spark, warehouse))
    return run_select(spark, text)


def select_as_json(spark: SparkSession, warehouse: str, text: str, output: str) -> None:
    """Run a read-only SQL query and write the result for API clients: column names and one JSON array per row."""
    write_json_rows(select(spark, warehouse, text), output)


def complaint_as_json(
    spark: SparkSession, store: str, serialno: str, complaintid: int
) -> DataFrame:
    """Return a single complaint as a JSON object for API clients."""
    return encode_json_items(
        find_complaint(open_tables(spark, store), serialno, complaintid)
    )


def complaint_attribute_as_json(
    spark: SparkSession, store: str, serialno: str, attribute: str
) -> DataFrame:
    """Return one attribute of every complaint for a cylinder, as JSON objects for API clients."""
    return encode_json_items(
        get_complaint_attribute(open_tables(spark, store), serialno, attribute)
    )


def snapshot_database(
    spark: SparkSession,
    url: str,
    user: str,
    as_of: str,
    snapshot: str,
    connections: int = 8,
) -> DataFrame:
    """Copy the live order database over JDBC, `as_of` an exported snapshot's id or from a 'paused-replica'."""
    source_db = SqlDatabase(
        spark,
        url,
        {"user": user, "password": os.environ[PASSWORD_VARIABLE]},
        connections,
    )
    return take_snapshot(source_db.as_of(as_of), Store(spark, snapshot))


def snapshot_store(spark: SparkSession, database: str, snapshot: str) -> DataFrame:
    """Snapshot a file-based order database and return each table's row count and checksum."""
    return take_snapshot(open_tables(spark, database), Store(spark, snapshot))


def restore_database(spark: SparkSession, snapshot: str, database: str) -> None:
    """Restore a complete snapshot into a new order database, ready for daily loads to resume."""
    restore_snapshot(Store(spark, snapshot), Store(spark, database))


def follow_landing(
    spark: SparkSession,
    stream: str,
    landing: str,
    store: str,
    seed: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a named stream over landing files until caught up, or indefinitely at interval `every` (e.g. '5 minutes')."""
    job = resolve_choice("stream", LANDING_STREAMS, stream)
    source = _open_form_landing(spark, landing, job.forms)
    job.start(
        source.stream(files_per_batch),
        Store(spark, store, seed),
        every,
        source.overlooked(),
    ).awaitTermination()


def follow_order_lines(
    spark: SparkSession,
    data_dir: str,
    store: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update a sales fact table as new order line files arrive in `data_dir`."""
    lines = stream_table(spark, data_dir, ORDER_LINES, files_per_batch)
    SALES_STREAM.start(lines, Store(spark, store, data_dir), every).awaitTermination()


def compact(spark: SparkSession, store: str, table: str) -> None:
    """Compact a table fragmented by incremental loads, and log the directories that are no longer used."""
    table_store = Store(spark, store)
    with table_store.transaction() as transaction:
        table_defs = (*STORED_TABLES, *STREAM_TABLES)
        transaction.compact(
            resolve_choice(
                "table",
                {
                    table_def.name: table_def
                    for table_def in table_defs
                    if table_def in transaction
                },
                table,
            )
        )
    for folder in table_store.unused_folders():
        log.info("No longer used: %s", folder)
