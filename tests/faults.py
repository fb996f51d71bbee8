"""Fault injection that simulates a job crashing at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from lapworks.sources.tables import Table


class InjectedFailure(Exception):
    """Raised by a test to simulate a job crash."""


@contextmanager
def stop_before_writing(table: Table, after: int = 0) -> Iterator[None]:
    """Allow the first `after` writes to the table and fail every later one."""
    original_write = Table._write
    write_counter = count()

    def failing_write(self: Table, *args: object, **kwargs: object) -> object:
        if self.path == table.path and next(write_counter) >= after:
            raise InjectedFailure(f"stopped before writing {table.path}")
        return original_write(self, *args, **kwargs)

    with patch.object(Table, "_write", failing_write):
        yield
