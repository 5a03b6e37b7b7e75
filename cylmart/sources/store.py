"""Atomic transactions across multiple Parquet or CSV tables.

Plain files cannot be updated in place, and overwriting a folder leaves it temporarily empty, or permanently
if the job fails. Every write therefore goes to a new folder, and a run ends by creating a small versioned
commit file that lists each table's folders. Readers use the latest commit, so they see all of a run or none
of it, and an interrupted run can simply be retried. Existing data files are never overwritten or deleted.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cylmart.functions.dates import Month
from cylmart.operators.joins import stack
from cylmart.session import run_in_parallel
from cylmart.sources import files
from cylmart.sources.scratch import new_output_location
from cylmart.sources.tables import (
    FORMAT_OPTIONS,
    DEFAULT_PARTITION,
    TableLayout,
    Table,
    Tables,
)

log = logging.getLogger(__name__)

_COMMITS = "_commits"
_PLAIN_SUFFIX = ".parquet"
# Upserts and appends go to separate folders, which are compacted into the table once this many of either accumulate.
MAX_CHANGE_FOLDERS = 32


class ConcurrentRunError(RuntimeError):
    """Raised when another run commits to the same store first. This run committed nothing and is safe to retry."""


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a store at its latest commit, or a plain folder of <table>.parquet entries."""
    location = files.qualify_path(spark, location)
    names = files.list_dir(spark, location)
    if _COMMITS in names:
        return Store(spark, location).read()
    parquet_names = [name for name in names if name.endswith(_PLAIN_SUFFIX)]
    if not parquet_names:
        raise FileNotFoundError(f"No tables at {location}")
    layouts = {
        name.removesuffix(_PLAIN_SUFFIX): TableLayout(
            {DEFAULT_PARTITION: [f"{location}/{name}"]}
        )
        for name in parquet_names
    }
    return Tables(spark, layouts)


class StoredTables(Tables):
    """A snapshot of a store's tables at one commit version. Version 0 is the seed."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        version: int,
        layouts: dict[str, TableLayout],
        progress: dict[str, dict],
    ):
        super().__init__(spark, layouts)
        self.location = location
        self.version = version
        # Each job's progress, committed atomically with its writes.
        self.progress = dict(progress)


class Store:
    """A single-writer table store. If no location is given, a new folder on shared storage is used.

    A new store is initialized from the tables at `seed`, if given. Seed files are referenced in place and
    never copied or modified, so they must not be moved or deleted.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, seed: str | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or new_output_location(spark, "tables")
        )
        self.seed = seed

    def read(self) -> StoredTables:
        """Return a snapshot of the tables at the latest commit. Later commits do not affect it."""
        return StoredTables(self.spark, self.location, *self._latest())

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically if the context exits without an exception."""
        version, layouts, progress = self._latest()
        transaction = Transaction(self.spark, self.location, version, layouts, progress)
        yield transaction
        if (transaction.layouts, transaction.progress) != (layouts, progress):
            self._commit(version + 1, transaction)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by earlier versions and failed runs. Delete them only while no run is active."""
        active_paths = [
            path
            for layout in self.read().layouts.values()
            for path in [*layout.paths(), *layout.changes]
        ]
        tables = [
            name
            for name in files.list_dir(self.spark, self.location)
            if not name.startswith("_")
        ]
        all_folders = [
            f"{self.location}/{table}/{write_id}"
            for table in tables
            for write_id in files.list_dir(self.spark, f"{self.location}/{table}")
        ]
        return [
            folder
            for folder in all_folders
            if not any(path.startswith(folder) for path in active_paths)
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/{_COMMITS}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing the whole commit log."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _latest(self) -> tuple[int, dict[str, TableLayout], dict[str, dict]]:
        version = self._latest_version()
        if not version:
            return (
                0,
                open_tables(self.spark, self.seed).layouts if self.seed else {},
                {},
            )
        commit = json.loads(files.read_text(self.spark, self._commit_file(version)))
        layouts = {
            name: TableLayout(**layout) for name, layout in commit["tables"].items()
        }
        return commit["version"], layouts, commit["progress"]

    def _commit(self, version: int, transaction: "Transaction") -> None:
        tables = {
            name: vars(layout) for name, layout in sorted(transaction.layouts.items())
        }
        commit_json = json.dumps(
            {"version": version, "tables": tables, "progress": transaction.progress},
            indent=1,
        )
        try:
            files.create_text_file(self.spark, self._commit_file(version), commit_json)
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"Version {version} of {self.location} was committed by another run"
            ) from error
        log.info("Committed version %d of %s", version, self.location)


class Transaction(StoredTables):
    """A writable snapshot. Its writes are visible to its own reads, but not to other readers until commit.

    Different tables may be written from different threads. Appending or upserting an empty DataFrame is a no-op.
    Month-partitioned data is first shuffled by day, unless `gathered` indicates it is already clustered that way.
    """

    def replace(self, table: Table, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table with `df`."""
        self.layouts[table.name] = TableLayout(self._write(table, df, gathered))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as written. Their keys must never have been upserted."""
        new_folders = self._write(table, df)
        layout = self.layout(table)
        if new_folders:
            merged_folders = {
                label: layout.folders.get(label, []) + paths
                for label, paths in new_folders.items()
            }
            self.layouts[table.name] = TableLayout(
                {**layout.folders, **merged_folders}, layout.changes
            )
            if (
                table.label
                and max(map(len, merged_folders.values())) > MAX_CHANGE_FOLDERS
            ):
                self._tidy(table)
        return self._scan(table, TableLayout(new_folders).paths())

    def replace_months(
        self,
        table: Table,
        df: DataFrame,
        months: Sequence[Month],
        gathered: bool = False,
    ) -> None:
        """Overwrite only the given month partitions with their rows in `df`. A month without rows gets an empty file."""
        if (
            self.layout(table).changes
            or DEFAULT_PARTITION in self.layout(table).folders
        ):
            self._tidy(table)
        df = df.filter(table.within(months))
        if len(months) == 1:
            new_folders = {
                str(months[0]): [
                    self._save(
                        table, table.conform(df), self._month_folder(table, months[0])
                    )
                ]
            }
        else:
            new_folders = self._write(table, df, gathered)
            new_folders |= self._write_empty(
                table, [month for month in months if str(month) not in new_folders]
            )
        self.layouts[table.name] = TableLayout(
            {**self.layout(table).folders, **new_folders}
        )

    def upsert(
        self, table: Table, df: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, and delete the keys in `remove` that are not in `df`.

        Only the changes are written, so the cost scales with their number rather than the table size.
        """
        layout = self.layout(table)
        if table not in self:
            self.append(table, df)
            return
        changes_df = table.conform(df).selectExpr("*", "false AS _removed")
        if remove is not None:
            changes_df = stack(
                changes_df, remove.selectExpr(*table.key, "true AS _removed")
            )
        sequenced_df = changes_df.selectExpr("*", f"{len(layout.changes)} AS _change")
        if folder := files.write_unless_empty(
            self.spark, f"{self.location}/{table.name}", sequenced_df.write.parquet
        ):
            self.layouts[table.name] = TableLayout(
                layout.folders, [*layout.changes, folder]
            )
            if len(layout.changes) + 1 >= MAX_CHANGE_FOLDERS:
                self._tidy(table)

    def compact(self, table: Table) -> None:
        """Compact a table's appends and changes into a few well-sized files, with every row in its partition."""
        self.layouts[table.name] = TableLayout(self._rewrite(table, self[table]))

    def _tidy(self, table: Table) -> None:
        """Compact changes, unpartitioned rows and accumulated appends, rewriting only the affected partitions."""
        if not table.label:
            self.compact(table)
            return
        partitions = dict(self.layout(table).folders)
        pending_df = stack(
            self._scan(table, partitions.pop(DEFAULT_PARTITION, [])),
            self._changes(table),
        )
        labels = table.labels_in(pending_df) | {
            label
            for label, paths in partitions.items()
            if len(paths) > MAX_CHANGE_FOLDERS
        }
        unchanged_partitions = {
            label: paths for label, paths in partitions.items() if label not in labels
        }
        self.layouts[table.name] = TableLayout(
            unchanged_partitions | self._rewrite(table, self._read(table, labels))
        )

    def _write(
        self, table: Table, df: DataFrame, gathered: bool = False
    ) -> dict[str, list[str]]:
        """Write rows, partitioned by month if configured. Sharding is deferred to avoid a tiny file per shard."""
        if table.filed_by:
            return self._rewrite(table, df, gathered)
        return self._write_folder(table, table.conform(df))

    def _rewrite(
        self, table: Table, df: DataFrame, gathered: bool = False
    ) -> dict[str, list[str]]:
        df = table.conform(df)
        if table.filed_by:
            # Rebalancing coalesces small days and splits skewed ones, producing few files that each span few days.
            by_day_df = df if gathered else df.hint("rebalance", table.filed_by)
            return self._write_folder(
                table, by_day_df.selectExpr("*", f"{table.label} AS month"), "month"
            )
        if table.sharded_by:
            by_shard_df = df.selectExpr("*", f"{table.label} AS shard").hint(
                "rebalance", "shard"
            )
            return self._write_folder(table, by_shard_df, "shard")
        return self._write_folder(table, df.hint("rebalance"))

    def _write_folder(
        self, table: Table, df: DataFrame, split_by: str | None = None
    ) -> dict[str, list[str]]:
        write_fn = partial(self._save, table, df, split_by=split_by)
        folder = files.write_unless_empty(
            self.spark, f"{self.location}/{table.name}", write_fn
        )
        if folder is None:
            return {}
        if split_by is None:
            return {DEFAULT_PARTITION: [folder]}
        partition_names = [
            name
            for name in files.list_dir(self.spark, folder)
            if name.startswith(f"{split_by}=")
        ]
        return {
            name.removeprefix(f"{split_by}="): [f"{folder}/{name}"]
            for name in partition_names
        }

    def _write_empty(
        self, table: Table, months: Sequence[Month]
    ) -> dict[str, list[str]]:
        folders = [self._month_folder(table, month) for month in months]
        if folders:
            self._save(table, table.empty(self.spark), folders[0])
        run_in_parallel(
            self.spark,
            *(
                partial(files.copy_folder, self.spark, folders[0], target)
                for target in folders[1:]
            ),
        )
        return {str(month): [folder] for month, folder in zip(months, folders)}

    @staticmethod
    def _save(
        table: Table, df: DataFrame, folder: str, split_by: str | None = None
    ) -> str:
        df.write.options(**FORMAT_OPTIONS[table.format]).save(
            folder, table.format, partitionBy=split_by
        )
        return folder

    def _month_folder(self, table: Table, month: Month) -> str:
        return f"{self.location}/{table.name}/{uuid4().hex}/month={month}"
