"""Read the live order database over JDBC."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cylmart.schemas import CODES, DOCUMENT_REFERENCES, ORDER_DATABASE, ORDERS
from cylmart.sources.tables import Table

# Sentinel snapshot ID for a database that receives no writes while it is being read.
PAUSED_REPLICA = "paused-replica"
_SNAPSHOT_ID = re.compile(r"[0-9A-Fa-f-]+")

# The source database has one table per code list and does not record a row's load time or source file.
_COMPOSED_TABLES = {
    CODES: """
        SELECT cylindertypeid AS codeid, 'cylindertype' AS listname, cylindertype AS codename,
               NULL AS codedescription, cylindervolume FROM cylindertype
        UNION ALL SELECT paymentid, 'payment', paymenttype, paymentdescription, NULL FROM payment
        UNION ALL SELECT salespersonid, 'salesperson', salespersonname, NULL, NULL FROM salesperson
    """,
    ORDERS: "SELECT customerorder.*, orderdate AS loaddate FROM customerorder",
    DOCUMENT_REFERENCES: """
        SELECT documentreferencenumber, documentreferencetype, CAST(NULL AS varchar) AS filepath,
               CAST(NULL AS timestamp) AS landedat FROM documentreference
    """,
}


def source_table_sql(table: Table) -> str:
    """Return the source table name or aliased subquery to use in a FROM clause."""
    if table in _COMPOSED_TABLES:
        return f"({_COMPOSED_TABLES[table]}) {table.name}"
    return table.name.removeprefix("oltp_")


def partition_bounds_query(table: Table, num_partitions: int) -> str:
    """Build a query for (part, lowest): the lower bounds of equal-sized partitions on the table's first column."""
    column = table.columns[0]
    ntile_sql = f"SELECT {column}, NTILE({num_partitions}) OVER (ORDER BY {column}) AS part FROM {source_table_sql(table)}"
    return f"SELECT part, MIN({column}) AS lowest FROM ({ntile_sql} WHERE {column} IS NOT NULL) dealt GROUP BY part"


def build_range_predicates(column: str, lower_bounds: Sequence[str]) -> list[str]:
    """Build non-overlapping predicates that cover every row. `lower_bounds` must be in the database's sort order."""
    boundaries = ["'" + bound.replace("'", "''") + "'" for bound in lower_bounds[1:]]
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


@dataclass(frozen=True)
class SqlDatabase:
    """A JDBC source, where `database[ORDERS]` returns a DataFrame. The JDBC driver must be on Spark's classpath.

    Reads are range-partitioned on a table's first column and use multiple connections. Use `as_of` to get
    a consistent snapshot across connections and tables.
    """

    spark: SparkSession
    url: str
    # Spark's JDBC options, such as user and password.
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_size: int = 10_000

    def __contains__(self, table: Table) -> bool:
        return table in (*ORDER_DATABASE, DOCUMENT_REFERENCES)

    def __getitem__(self, table: Table) -> DataFrame:
        column = table.columns[0]
        if table.types[column] == "bigint":
            query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {source_table_sql(table)}"
            (bounds,) = self._ask(query)
            return table.conform(
                self.spark.read.load(format="jdbc", **self.read_options(table, *bounds))
            )
        lower_bounds = [
            bound
            for _, bound in sorted(
                self._ask(partition_bounds_query(table, self.connections))
            )
        ]
        predicates = build_range_predicates(column, lower_bounds)
        options = {"fetchsize": str(self.fetch_size), **self.options}
        return table.conform(
            self.spark.read.jdbc(
                self.url,
                source_table_sql(table),
                predicates=predicates,
                properties=options,
            )
        )

    def _ask(self, query: str) -> list[tuple]:
        """Run a query and collect its result, which should have at most one row per connection."""
        return self.spark.read.load(
            format="jdbc", url=self.url, query=query, **self.options
        ).collect()

    def as_of(self, snapshot_id: str) -> "SqlDatabase":
        """Return a source pinned to a snapshot from PostgreSQL's pg_export_snapshot().

        The exporting session must stay open. Every connection imports the snapshot, including those of retried
        tasks. Pass 'paused-replica' for a database that receives no writes and so needs no snapshot.
        """
        if snapshot_id == PAUSED_REPLICA:
            return self
        if not _SNAPSHOT_ID.fullmatch(snapshot_id):
            raise ValueError(f"{snapshot_id!r} is not the id of an exported snapshot")
        init_statement = f"BEGIN ISOLATION LEVEL REPEATABLE READ READ ONLY; SET TRANSACTION SNAPSHOT '{snapshot_id}'"
        return replace(
            self, options={**self.options, "sessionInitStatement": init_statement}
        )

    def read_options(
        self, table: Table, min_value: int | None, max_value: int | None
    ) -> dict[str, str]:
        """Return JDBC read options, partitioning on the table's first column when its bounds are given."""
        options = {
            "url": self.url,
            "dbtable": source_table_sql(table),
            "fetchsize": str(self.fetch_size),
            **self.options,
        }
        if min_value is None:
            return options
        return {
            **options,
            "partitionColumn": table.columns[0],
            "lowerBound": str(min_value),
            "upperBound": str(max_value + 1),
            "numPartitions": str(self.connections),
        }
