"""Fault injection for failing a job at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cylmart.sources.store import Transaction
from cylmart.sources.tables import Table

_MESSAGE = "stopped on purpose"


@contextmanager
def dies_at(write: str, table: Table) -> Iterator[None]:
    """Inject an error into `write` ('append', 'upsert' or 'replace') on `table` and assert that the block raises it."""
    original_write = getattr(Transaction, write)

    def write_or_fail(transaction: Transaction, target: Table, *args, **kwargs):
        if target == table:
            raise OSError(_MESSAGE)
        return original_write(transaction, target, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(Transaction, write, write_or_fail)
        yield
