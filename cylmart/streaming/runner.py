"""Exactly-once writes of streaming micro-batches to a store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cylmart.landing.forms import ARRIVAL_COLUMNS, Form
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import null_safe_semi_join
from cylmart.sources.scratch import materialize, scratch_scope
from cylmart.sources.store import Store, Transaction
from cylmart.sources.tables import DEFAULT_PARTITION, Table

_QUERY_ID = "sql.streaming.queryId"
# A stream that reaches this batch ID is considered long-running, so compacting its seed tables into shards pays off.
SHARDING_BATCH = 8


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that updates a store's tables. No other job may write to them while it runs."""

    name: str
    apply: Callable[[Transaction, DataFrame], None]
    # Forms whose files the job consumes. Empty means all files.
    forms: Sequence[Form] = ()
    # Initializes the stream's state from the stored tables. Runs only once, before the first batch.
    prepare: Callable[[Transaction], None] | None = None
    # Tables that are already large at startup and that each batch queries by key.
    looks_up: Sequence[Table] = ()

    def run(self, stream_df: DataFrame, store: Store) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, store).awaitTermination()

    def start(
        self,
        stream_df: DataFrame,
        store: Store,
        trigger_interval: str | None = None,
        overlooked_files: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start the query. Run indefinitely given a `trigger_interval` (e.g. '5 minutes'), otherwise use `availableNow`.

        `overlooked_files` lists files the streaming source never emits. Each is applied once, at startup or with a batch.
        """
        with scratch_scope(store.spark), store.transaction() as transaction:
            if self.prepare and self.name not in transaction.progress:
                self.prepare(transaction)
                transaction.progress[self.name] = {}
            self._apply_overlooked(transaction, overlooked_files)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda batch, batch_id: self._commit(
                store, batch, batch_id, overlooked_files
            )
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{store.location}/_streams/{self.name}"
        )

    def _apply_overlooked(
        self, transaction: Transaction, overlooked_files: DataFrame | None
    ) -> None:
        if overlooked_files is None:
            return
        processed_table = Table(
            f"overlooked_by_{self.name}", "landedat timestamp, filepath string"
        )
        new_files = materialize(
            overlooked_files.join(
                transaction[processed_table], list(ARRIVAL_COLUMNS), "left_anti"
            )
        )
        if not transaction.append(processed_table, new_files).isEmpty():
            self.apply(transaction, new_files)

    def _commit(
        self,
        store: Store,
        batch: DataFrame,
        batch_id: int,
        overlooked_files: DataFrame | None,
    ) -> None:
        """Commit a batch atomically with its ID for idempotency, as Spark replays the last batch after a failure."""
        progress = {
            "query": store.spark.sparkContext.getLocalProperty(_QUERY_ID),
            "batch": batch_id,
        }
        with scratch_scope(store.spark), store.transaction() as transaction:
            last_progress = transaction.progress.get(self.name)
            if last_progress and last_progress["query"] != progress["query"]:
                raise RuntimeError(
                    f"The checkpoint of stream {self.name} is not the one that fed {store.location}"
                )
            if last_progress and last_progress["batch"] >= batch_id:
                return
            for table in self.looks_up:
                if (
                    batch_id == SHARDING_BATCH
                    and DEFAULT_PARTITION in transaction.layout(table).folders
                ):
                    transaction.compact(table)
            self.apply(transaction, batch)
            self._apply_overlooked(transaction, overlooked_files)
            transaction.progress[self.name] = progress


def upsert_totals(
    transaction: Transaction, table: Table, deltas: DataFrame, **agg_overrides: str
) -> None:
    """Merge deltas into an aggregate table with one row per key. Columns not in `agg_overrides` are summed.

    Only the keys present in `deltas` are written, and only their partitions are read.
    """
    agg_exprs = {name: agg_overrides.get(name, f"sum({name})") for name in table.values}
    totals = aggregate_by(deltas, table.key, **agg_exprs)
    if table in transaction:
        batch_totals = materialize(table.conform(totals))
        existing_totals = transaction.around(table, batch_totals)
        totals = aggregate_by(
            null_safe_semi_join(existing_totals, batch_totals, table.key).union(
                batch_totals
            ),
            table.key,
            **agg_exprs,
        )
    transaction.upsert(table, totals)
