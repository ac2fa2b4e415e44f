"""Streaming views of the audit log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    max_by,
    struct,
    unix_micros,
)

from shipshelf.audit.archive import EVENT_RETENTION_DAYS, has_expired
from shipshelf.audit.events import ERROR, EVENT_ORDER, FINISHED, STARTED
from shipshelf.functions.times import (
    DAY,
    to_micros,
    micros_between,
    seconds_between,
    add_duration,
    window_start,
    utc_day,
)
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.sources.folders import Folder, materialize
from shipshelf.sources.stored import StoredTable
from shipshelf.streaming.runner import (
    LiveView,
    store_batch,
    store_batch_and_read_slots,
    expand_days,
)

SESSION_GAP = timedelta(minutes=30)
SUITE_DEADLINE = timedelta(seconds=300)

_ACTIVITY_SCHEMA = """
    preview string, started_at timestamp, ended_at timestamp, events bigint, errors bigint, suites_finished bigint,
    day date"""
_EXECUTION_KEY = ["preview", "correlation_id", "test_suite"]


class SessionView(LiveView):
    """Activity sessions per preview, split on gaps of more than 30 minutes between events.

    Spark's session windows would shuffle all of a preview's events to one task and emit a session only after it
    closes. Instead, events are pre-aggregated into 30-minute slots, which are too short to contain a session gap.
    The slots (at most 48 per preview per day) are then merged into sessions, which are partitioned by end date.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._events = StoredTable(
            folder / "seen_events",
            "event_id bigint, preview string, type string, occurred_at timestamp, slot timestamp, day date",
            ["event_id"],
            ["day"],
        )
        self._slots = StoredTable(
            folder / "slots",
            f"slot timestamp, {_ACTIVITY_SCHEMA}",
            ["preview", "slot"],
            ["day"],
        )
        self._sessions = StoredTable(
            folder / "sessions", _ACTIVITY_SCHEMA, ["preview", "ended_at"], ["day"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = col("occurred_at")
        events = stream.withColumns(
            {"slot": window_start(event_time, SESSION_GAP), "day": utc_day(event_time)}
        )
        return events.select(self._events.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updated_slots = materialize(
            _aggregate_slots(
                store_batch_and_read_slots(self._events, batch, "slot", "preview")
            )
        )
        if days := self._slots.partitions_of(updated_slots):
            self._slots.upsert(updated_slots)
            stale_sessions = self._sessions_near(updated_slots, min(days))
            slots = self._slots_from(
                materialize(
                    _get_earliest_starts(union_by_name([updated_slots, stale_sessions]))
                )
            )
            self._sessions.replace_keys(
                _sessionize_slots(slots), outdated=stale_sessions
            )

    def read(self) -> DataFrame:
        return self._sessions.read().drop("day")

    def _sessions_near(self, updated_slots: DataFrame, first_day: date) -> DataFrame:
        """Return the stored sessions that had not closed before their preview's earliest updated slot."""
        recent = self._sessions.read().filter(col("day") >= first_day - DAY)
        closes_at = add_duration(col("ended_at"), SESSION_GAP)
        return (
            recent.join(_get_earliest_starts(updated_slots), "preview")
            .filter(closes_at >= col("since"))
            .drop("since")
        )

    def _slots_from(self, starts: DataFrame) -> DataFrame:
        """Return the stored slots of each preview in ``starts`` that end at or after its ``since`` timestamp."""
        first_day = starts.agg(utc_day(F.min("since"))).first()[0]
        recent = self._slots.read().filter(col("day") >= first_day)
        return recent.join(starts, "preview").filter(col("ended_at") >= col("since"))


def _aggregate_slots(events: DataFrame) -> DataFrame:
    return events.groupBy("slot", "preview", "day").agg(
        F.min("occurred_at").alias("started_at"),
        F.max("occurred_at").alias("ended_at"),
        count("*").alias("events"),
        count_if(col("type") == ERROR).alias("errors"),
        count_if(col("type") == FINISHED).alias("suites_finished"),
    )


def _get_earliest_starts(activity: DataFrame) -> DataFrame:
    return activity.groupBy("preview").agg(F.min("started_at").alias("since"))


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    preview_window = Window.partitionBy("preview").orderBy("slot")
    gap_us = micros_between(lag("ended_at").over(preview_window), col("started_at"))
    return (
        slots.withColumn("after_gap", gap_us > to_micros(SESSION_GAP))
        .withColumn("session", count_if("after_gap").over(preview_window))
        .groupBy("preview", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[
                F.sum(column).alias(column)
                for column in ("events", "errors", "suites_finished")
            ],
            F.max("day").alias("day"),
        )
    )


class SuitePairView(LiveView):
    """Suite starts joined to every matching finish within the deadline. Unmatched starts are flagged as overdue."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._events = StoredTable(
            folder / "seen_events",
            """event_id bigint, preview string, correlation_id string, test_suite string, type string,
            outcome string, occurred_at timestamp, day date""",
            ["event_id"],
            ["day"],
        )
        self._pairs = StoredTable(
            folder / "pairs",
            """start_event_id bigint, finish_event_id bigint, preview string, suite string, outcome string,
            duration_seconds bigint, overdue boolean, day date""",
            ["start_event_id"],
            ["day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        suite_events = stream.filter(col("type").isin(STARTED, FINISHED))
        return suite_events.withColumn("day", utc_day(col("occurred_at"))).select(
            self._events.schema.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events, days = store_batch(self._events, batch)
        # Struct fields are compared null-safely, so starts with null keys (which never match) are refreshed too.
        execution_key = struct(*_EXECUTION_KEY).alias("execution")
        candidates = self._events.read(expand_days(days, before=1, after=1)).select(
            "*", execution_key
        )
        affected = lookup_join(
            candidates,
            events.select(execution_key).distinct(),
            ["execution"],
            "left_semi",
        )
        starts = affected.filter(
            (col("type") == STARTED)
            & col("day").isin(list(expand_days(days, before=1)))
        )
        self._pairs.upsert(
            _join_starts_to_finishes(starts, affected.filter(col("type") == FINISHED))
        )

    def read(self) -> DataFrame:
        return self._pairs.read().drop("day")


def _join_starts_to_finishes(starts: DataFrame, finishes: DataFrame) -> DataFrame:
    """Range join starts to finishes, binned into deadline-sized slots so only events close in time are compared."""
    slot = window_start(col("occurred_at"), SUITE_DEADLINE)
    binned_finishes = finishes.select(
        struct(*_EXECUTION_KEY, *EVENT_ORDER, "outcome").alias("finish"),
        explode(array(slot, add_duration(slot, -SUITE_DEADLINE))).alias("start_slot"),
    )
    start_time = col("occurred_at")
    finish_time = col("finish.occurred_at")
    join_conditions = [
        *[col(column) == col(f"finish.{column}") for column in _EXECUTION_KEY],
        slot == col("start_slot"),
        finish_time.between(start_time, add_duration(start_time, SUITE_DEADLINE)),
    ]
    return starts.join(binned_finishes, join_conditions, "left").select(
        col("event_id").alias("start_event_id"),
        col("finish.event_id").alias("finish_event_id"),
        "preview",
        col("test_suite").alias("suite"),
        "finish.outcome",
        seconds_between(start_time, finish_time).alias("duration_seconds"),
        col("finish").isNull().alias("overdue"),
        "day",
    )


class RecentEventsView(LiveView):
    """A summary of each preview's events within the retention period, measured back from the latest event time."""

    def __init__(
        self, folder: Folder, retention: timedelta = EVENT_RETENTION_DAYS * DAY
    ):
        super().__init__(folder)
        self._retention = retention
        self._events = StoredTable(
            folder / "live_events",
            "event_id bigint, preview string, type string, outcome string, occurred_at timestamp, day date",
            ["event_id"],
            ["day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("day", utc_day(col("occurred_at"))).select(
            self._events.schema.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if days := self._events.partitions_of(batch):
            latest_events = union_by_name([batch, self._events.read()]).filter(
                col("day") >= max(days)
            )
            max_event_time_us = latest_events.agg(
                unix_micros(F.max("occurred_at"))
            ).first()[0]
            is_expired = has_expired("occurred_at", max_event_time_us, self._retention)
            self._events.delete(is_expired)
            self._events.append_new(batch.filter(~is_expired).distinct())

    def read(self) -> DataFrame:
        return (
            self._events.read()
            .groupBy("preview", "type")
            .agg(
                count("*").alias("live_events"),
                F.min("occurred_at").alias("oldest_at"),
                F.max("occurred_at").alias("newest_at"),
                max_by("outcome", struct(*EVENT_ORDER)).alias("last_outcome"),
            )
        )
