"""Storage zone for publishing tables as monthly partitions."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cylmart.choices import resolve_choice
from cylmart.functions.dates import Month
from cylmart.operators.literals import create_literal_df
from cylmart.session import run_in_parallel
from cylmart.sources.store import Store
from cylmart.sources.tables import Table


class Export(NamedTuple):
    """One monthly partition of a table, in a self-contained folder that external tools can read."""

    name: str
    month: Month
    folder: str


class Zone:
    """Base class for exports keyed by table name, month and year. Subclasses define `tables`."""

    tables: ClassVar[Mapping[str, Table]]

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.store = Store(spark, location)

    def table(self, name: str) -> Table:
        return resolve_choice("table", self.tables, name)

    def publish(
        self,
        dfs: Mapping[str, DataFrame],
        months: Sequence[Month],
        gathered: bool = False,
    ) -> None:
        """Overwrite only the given monthly partitions of the named tables, in a single pass per table.

        An empty month is still written with its header or schema. Publishing is atomic: if any table fails,
        the job fails and nothing is published. Set `gathered` to skip the shuffle when the input is already
        partitioned by day or month.
        """
        self.publish_each({name: (dfs[name], months) for name in dfs}, gathered)

    def publish_each(
        self,
        exports: Mapping[str, tuple[DataFrame, Sequence[Month]]],
        gathered: bool = False,
    ) -> None:
        """Like `publish`, but with a separate list of months for each table."""
        with self.store.transaction() as transaction:
            replace_months = partial(transaction.replace_months, gathered=gathered)
            tasks = (
                partial(replace_months, self.table(name), *exports[name])
                for name in exports
            )
            run_in_parallel(self.store.spark, *tasks)

    def published(self) -> list[Export]:
        """List all published exports by table and month."""
        snapshot = self.store.read()
        return [
            Export(name, Month.parse(month), folder)
            for name, table in self.tables.items()
            for month, (folder,) in sorted(snapshot.layout(table).folders.items())
        ]

    def listing(self) -> DataFrame:
        """Return one row per export, with tablename, month (yyyy-MM), period and folder."""
        exports = self.published()
        return create_literal_df(
            self.store.spark,
            tablename=[export.name for export in exports],
            month=[str(export.month) for export in exports],
            period=[export.month.period for export in exports],
            folder=[export.folder for export in exports],
        )

    def months(self, name: str) -> list[Month]:
        """List the published months of a table."""
        table = self.table(name)
        return [
            export.month for export in self.published() if export.name == table.name
        ]

    def read(self, name: str, *months: Month) -> DataFrame:
        """Read the given months with the table's declared schema, scanning only those partitions."""
        published = self.months(name)
        if missing := set(months) - set(published):
            available = ", ".join(month.period for month in published) or "none"
            raise LookupError(
                f"No {name} export has been published for {min(missing).period}; there are: {available}"
            )
        return self.store.read().months(self.table(name), months)

    def serve(self, name: str, month_name: str, year: int) -> DataFrame:
        """Read an export by table name, month name and year, such as ('sales', 'august', 2024)."""
        return self.read(name, Month.named(month_name, year))
