"""Helpers for counting the rows a job reads."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.sources.tables import Table


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator each time a row is read."""

    def count_row(_: object) -> bool:
        accumulator.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()(df.columns[0]))


@contextmanager
def rows_read_from(table: Table) -> Iterator[Accumulator]:
    """Yield an accumulator counting reads of the table's current rows, including repeated scans."""
    original_current = Table._current
    accumulator = table.spark.sparkContext.accumulator(0)

    def current_with_counter(self: Table, *args: object) -> DataFrame:
        df = original_current(self, *args)
        return with_read_counter(df, accumulator) if self.path == table.path else df

    with patch.object(Table, "_current", current_with_counter):
        yield accumulator
