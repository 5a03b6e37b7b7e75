"""Table metadata and consistent snapshot reads across tables."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cylmart.functions.dates import (
    Month,
    to_date_id,
    date_literal,
    format_month,
    date_id_to_month,
)
from cylmart.operators.joins import null_safe_anti_join

# Supported file formats, with the options used for both reading and writing.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
}
# Partition label for unpartitioned data, whose rows may belong to any month or shard.
DEFAULT_PARTITION = "all"
# The on-disk layout depends on these three constants. After changing one, compact the tables that use it.
HASH_SHARDS = 256
IDS_PER_SHARD = 1 << 24
SECONDS_PER_SHARD = 7 * 86400


def shard_by_hash(column: str) -> str:
    return f"pmod(xxhash64({column}), {HASH_SHARDS})"


def shard_by_range(id_column: str) -> str:
    return f"{id_column} DIV {IDS_PER_SHARD}"


def shard_by_week(timestamp_column: str) -> str:
    return f"unix_seconds({timestamp_column}) DIV {SECONDS_PER_SHARD}"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage settings."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    # The non-null date or dateid column used to partition the table by month.
    filed_by: str | None = None
    # Alternatively, a SQL expression for a row's shard number, applied at compaction. A key never changes shards.
    sharded_by: str | None = None
    format: str = "parquet"
    # Whether a missing table is an error. Tables created by the jobs start out empty.
    must_exist: bool = False

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]

    @property
    def month(self) -> str:
        """The SQL expression for a row's month partition, formatted as yyyy-MM."""
        return (
            format_month(self.filed_by)
            if self.types[self.filed_by] == "date"
            else date_id_to_month(self.filed_by)
        )

    @property
    def label(self) -> str | None:
        """The SQL expression for a row's partition label (month or shard), or None if the table is unpartitioned."""
        return (
            self.month
            if self.filed_by
            else self.sharded_by and f"string({self.sharded_by})"
        )

    def labels_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition labels of the rows in `df`."""
        return {
            label
            for (label,) in df.selectExpr(self.label).distinct().collect()
            if label
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")

    def months_in(self, df: DataFrame) -> list[Month]:
        """Return the sorted month partitions of `df`. Months have low cardinality, so collecting them is safe."""
        return sorted(map(Month.parse, self.labels_in(df)))

    def within(self, months: Collection[Month]) -> str:
        """Build a SQL predicate for the given months, using a range filter to allow Parquet predicate pushdown."""
        if not months:
            return "false"
        first, last = min(months), max(months)
        bounds = [date_literal(first.first_day), date_literal(last.last_day)]
        if self.types[self.filed_by] != "date":
            bounds = [to_date_id(day) for day in bounds]
        range_predicate = (
            f"{self.filed_by} >= {bounds[0]} AND {self.filed_by} <= {bounds[1]}"
        )
        if set(months) == set(first.through(last)):
            return range_predicate
        month_literals = ", ".join(f"'{month}'" for month in months)
        return f"{range_predicate} AND {self.month} IN ({month_literals})"


@dataclass(frozen=True)
class TableLayout:
    """A table's base folders by partition label, plus the change folders that override their rows by key."""

    folders: Mapping[str, list[str]] = field(default_factory=dict)
    changes: Sequence[str] = field(default_factory=list)

    def paths(self, labels: Collection[Month | str] | None = None) -> list[str]:
        selected_labels = (
            self.folders
            if labels is None
            else [DEFAULT_PARTITION, *sorted(set(map(str, labels)))]
        )
        return [
            path for label in selected_labels for path in self.folders.get(label, [])
        ]


class Tables:
    """A point-in-time snapshot of a set of tables, where `tables[ORDERS]` returns a DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        layouts: Mapping[str, TableLayout] | None = None,
        overrides: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.layouts = dict(layouts or {})
        self._given = dict(overrides or {})
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __contains__(self, table: Table) -> bool:
        return table.name in self.layouts or table in self._given

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def months(self, table: Table, months: Collection[Month]) -> DataFrame:
        """Read the rows for the given months, pruning all other month partitions."""
        return self._read(table, months).filter(table.within(months))

    def around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows with the given keys, pruning partitions that cannot contain them."""
        if self.layout(table).folders.keys() <= {DEFAULT_PARTITION}:
            return self[table]
        return self._read(table, table.labels_in(keys_df))

    def with_rows(self, overrides: Mapping[Table, DataFrame]) -> "Tables":
        """Return a copy of this snapshot with some tables overridden by the given DataFrames."""
        return Tables(self.spark, self.layouts, {**self._given, **overrides})

    def layout(self, table: Table) -> TableLayout:
        if table.must_exist and table not in self:
            raise LookupError(f"Table {table.name} was not found")
        return self.layouts.get(table.name, TableLayout())

    def _read(
        self, table: Table, labels: Collection[Month | str] | None = None
    ) -> DataFrame:
        if table in self._given:
            return self._given[table]
        layout = self.layout(table)
        base_df = self._scan(table, layout.paths(labels))
        if not layout.changes:
            return base_df
        latest_df = changes_df = self._changes(table)
        if len(layout.changes) > 1:
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _change DESC)"
            latest_df = changes_df.selectExpr("*", f"{rank_expr} AS _age").filter(
                "_age = 1"
            )
        return null_safe_anti_join(base_df, changes_df, table.key).union(
            latest_df.filter("NOT _removed").selectExpr(*table.columns)
        )

    def _changes(self, table: Table) -> DataFrame:
        change_table = Table(
            table.name, f"{table.schema}, _removed boolean, _change int"
        )
        return self._scan(change_table, self.layout(table).changes)

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given paths, memoizing the DataFrame so their files are listed only once."""
        if not paths:
            return table.empty(self.spark)
        cache_key = (table.schema, *paths)
        if cache_key not in self._scans:
            options = FORMAT_OPTIONS[table.format]
            self._scans[cache_key] = self.spark.read.load(
                list(paths), table.format, table.schema, **options
            )
        return self._scans[cache_key]
