"""Fault injection for interrupting a job between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrameWriter

from shipshelf.sources.folders import Folder

_real_write = DataFrameWriter.parquet
# Countdown of writes remaining before the injected failure, keyed by folder path.
_countdowns: dict[str, Iterator[int]] = {}


class Stopped(Exception):
    """A job failure deliberately triggered by a test."""


def stoppable_write(writer: DataFrameWriter, path: str, *arguments, **options) -> None:
    """Test replacement for ``DataFrameWriter.parquet`` that supports fault injection."""
    remaining_writes = [
        next(countdown)
        for folder, countdown in _countdowns.copy().items()
        if path.startswith(folder)
    ]
    if all(remaining >= 1 for remaining in remaining_writes):
        _real_write(writer, path, *arguments, **options)
    if any(remaining <= 1 for remaining in remaining_writes):
        raise Stopped(f"stopped after write to {path}")


@contextmanager
def stop_after_write(number: int, folder: Folder) -> Iterator[None]:
    """Allow ``number`` Parquet writes to ``folder``, raising right after the last one and on any later attempt."""
    _countdowns[folder.path] = count(number, -1)
    try:
        yield
    finally:
        del _countdowns[folder.path]
