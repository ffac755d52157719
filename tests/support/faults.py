"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from runrate.sources.warehouse import Snapshot, Table


@contextmanager
def failing_publish(
    table_name: str, times: int = 1000, *, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure once a table's new files are written: just before publishing, or just after if ``afterwards`` is set."""
    original_publish = Table.publish
    remaining_failures = iter(range(times))

    def flaky_publish(table: Table, snapshot: Snapshot, *release: str) -> Snapshot:
        if (
            table.name != table_name
            or not snapshot.folders
            or next(remaining_failures, None) is None
        ):
            return original_publish(table, snapshot, *release)
        if afterwards:
            original_publish(table, snapshot, *release)
        raise OSError(f"made-up failure at {table_name}")

    with patch.object(Table, "publish", flaky_publish):
        yield
