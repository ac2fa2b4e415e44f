"""Base class and helpers for maintaining materialized views from streams."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from shipshelf.functions.times import DAY
from shipshelf.operators.joins import lookup_join
from shipshelf.sources.folders import Folder, materialize
from shipshelf.sources.stored import StoredTable


class LiveView(ABC):
    """A materialized view updated on each micro-batch. Its data and checkpoint are stored in ``folder``."""

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent, as an interrupted batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last micro-batch."""

    def follow(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Process available data and return the view. With a trigger interval such as '1 minute', run until stopped."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer.trigger(**trigger).start(
            checkpointLocation=(self.folder / "progress").path
        ).awaitTermination()
        return self.read()


def store_batch(table: StoredTable, batch: DataFrame) -> tuple[DataFrame, set[date]]:
    """Append the batch's new rows to ``table``. Return the deduplicated batch and its day partitions."""
    deduplicated = materialize(batch.distinct())
    table.append_new(deduplicated)
    return deduplicated, table.partitions_of(deduplicated)


def store_batch_and_read_slots(
    table: StoredTable, batch: DataFrame, *slot_columns: str
) -> DataFrame:
    """Append the batch's new rows to ``table`` and return all stored rows that match the batch on ``slot_columns``.

    The first slot column must be a timestamp, and a slot must not cross a day boundary.
    """
    deduplicated = materialize(batch.distinct())
    if not table.exists():
        table.append_new(deduplicated)
        return deduplicated
    table.append_new(deduplicated)
    min_time, max_time = (
        timestamp_micros(lit(bound))
        for bound in _time_range(deduplicated, slot_columns[0])
    )
    candidates = table.read(table.partitions_of(deduplicated)).filter(
        col(slot_columns[0]).between(min_time, max_time)
    )
    return lookup_join(
        candidates,
        deduplicated.select(*slot_columns).distinct(),
        slot_columns,
        "left_semi",
    )


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return ``days``, each extended by ``before`` preceding and ``after`` following days."""
    return {day + offset * DAY for day in days for offset in range(-before, after + 1)}


def _time_range(df: DataFrame, time_column: str) -> tuple[int | None, int | None]:
    return tuple(
        df.agg(unix_micros(F.min(time_column)), unix_micros(F.max(time_column))).first()
    )
