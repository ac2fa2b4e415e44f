"""Alerts on environments that exceed the provisioning timeout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shipshelf.functions.times import utc_day
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.previews.lifecycle import get_projected_timeouts
from shipshelf.previews.updates import is_deletion, is_provisioning
from shipshelf.sources.folders import Folder, materialize
from shipshelf.sources.stored import StoredTable
from shipshelf.streaming.runner import LiveView, store_batch

_ALERT_SCHEMA = (
    "deployment_id bigint, preview string, deadline timestamp, timed_out_at timestamp"
)


class ProvisioningTimeoutView(LiveView):
    """One alert for each deployment that was provisioning at some time after its deadline.

    ``watched`` holds the few deployments that will time out unless another update arrives. Such a deployment moves
    to ``alerts`` as soon as the stream's latest event time passes its deadline. A later recovery does not retract an
    alert, but a late-arriving update does if it shows that the deployment was ready in time.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._updates = StoredTable(
            folder / "seen_updates",
            """resource_version bigint, deployment_id bigint, preview string, observed_at timestamp,
            created_at timestamp, provisioning boolean, deleted boolean, day date""",
            ["resource_version"],
            ["day"],
        )
        self._watched = StoredTable(
            folder / "watched", _ALERT_SCHEMA, ["deployment_id"]
        )
        self._alerts = StoredTable(folder / "alerts", _ALERT_SCHEMA, ["deployment_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = {
            "provisioning": is_provisioning(),
            "deleted": is_deletion(),
            "day": utc_day(col("observed_at")),
        }
        return stream.withColumns(columns).select(self._updates.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates, days = store_batch(self._updates, batch)
        if not days:
            return
        updated_ids = updates.select("deployment_id").distinct()
        all_updates = self._updates.read()
        # IDs increase over time, so a range filter lets the scan skip the files of older deployments.
        id_range = col("deployment_id").between(
            *updated_ids.agg(F.min("deployment_id"), F.max("deployment_id")).first()
        )
        histories = lookup_join(
            all_updates.filter(id_range), updated_ids, ["deployment_id"], "left_semi"
        )
        unchanged_timeouts = self._watched.read().join(
            updated_ids, "deployment_id", "left_anti"
        )
        max_event_time = (
            all_updates.filter(col("day") >= max(days))
            .agg(F.max("observed_at"))
            .scalar()
        )
        timeouts = union_by_name(
            [get_projected_timeouts(histories), unchanged_timeouts]
        )
        timeouts = materialize(
            timeouts.withColumn("due", col("deadline") < max_event_time)
        )
        self._alerts.replace_keys(timeouts.filter("due"), outdated=updated_ids)
        self._watched.replace_keys(
            timeouts.filter(~col("due")),
            outdated=union_by_name([updated_ids, timeouts]),
        )

    def read(self) -> DataFrame:
        return self._alerts.read()
