"""Fault injection helpers that fail a chosen table write to simulate node loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrame

from coinstrata.sources.table import Table


class Stopped(Exception):
    """A failure injected by a test."""


@contextmanager
def stopped_at_write(
    number: int, ending: str = "", done: bool = False
) -> Iterator[None]:
    """Fail write ``number`` (1-based) among the writes to paths with the suffix ``ending``.

    If ``done`` is true, the write completes before the failure is raised.
    """
    original_save = Table.save
    write_counter = count(1)

    def failing_save(table: Table, df: DataFrame, mode: str) -> None:
        should_fail = table.path.endswith(ending) and next(write_counter) == number
        if done or not should_fail:
            original_save(table, df, mode)
        if should_fail:
            raise Stopped(table.path)

    with patch.object(Table, "save", failing_save):
        yield


@contextmanager
def stopped_amid_commit(ending: str, stored: str) -> Iterator[None]:
    """Fail writes to paths with the suffix ``ending`` after saving the rows matching ``stored``."""
    original_save = Table.save

    def failing_save(table: Table, df: DataFrame, mode: str) -> None:
        if not table.path.endswith(ending):
            return original_save(table, df, mode)
        original_save(table, df.filter(stored), mode)
        raise Stopped(table.path)

    with patch.object(Table, "save", failing_save):
        yield
