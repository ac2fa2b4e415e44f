"""Current-state table for preview environments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shipshelf.previews.updates import UPDATE_ORDER, is_deletion, get_latest_updates
from shipshelf.sources.folders import Folder
from shipshelf.sources.stored import StoredTable

_SCHEMA = """
    deployment_id bigint, preview string, resource_version bigint, observed_at timestamp, phase string, url string,
    ttl string, resource_tier string, deleted boolean"""


class EnvironmentStateView:
    """Materialized view of each deployment's latest update, independent of arrival order and batching.

    Deleted deployments are kept as tombstones so that an older, late-arriving update can't recreate them.
    """

    def __init__(self, folder: Folder):
        self._table = StoredTable(folder, _SCHEMA, ["deployment_id"])

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. This operation is idempotent."""
        state_cols = [
            "preview",
            "phase",
            "url",
            "spec.ttl",
            "spec.resource_tier",
            is_deletion().alias("deleted"),
        ]
        self._table.upsert(
            get_latest_updates(updates, *state_cols), version=UPDATE_ORDER
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(~col("deleted")).drop("deleted")
