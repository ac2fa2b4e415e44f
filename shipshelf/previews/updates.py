"""Helpers for the environment change feed, which may contain late-arriving and duplicate updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from shipshelf.operators.ranking import first_per_group, last_per_group

UPDATE_ORDER = ("observed_at", "resource_version")
PROVISIONING = "Provisioning"


def preview_namespace(preview: Column) -> Column:
    """Return the cluster namespace in which a preview runs."""
    return concat(lit("preview-"), preview)


def is_deletion() -> Column:
    """Return whether an update is a delete event."""
    return col("change_type") == "DELETED"


def is_provisioning() -> Column:
    """Return whether an update is in the provisioning phase; never null."""
    return col("phase").eqNullSafe(PROVISIONING)


def latest_update_time(updates: DataFrame) -> Column:
    """Return the latest update timestamp, used as the current time so that results don't depend on when a job runs."""
    return updates.agg(F.max("observed_at")).scalar()


def get_first_updates(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the timestamp, version and ``columns`` of each deployment's first update."""
    return first_per_group(
        updates.select("deployment_id", *UPDATE_ORDER, *columns),
        ["deployment_id"],
        UPDATE_ORDER,
    )


def get_latest_updates(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the timestamp, version and ``columns`` of each deployment's latest update."""
    return last_per_group(
        updates.select("deployment_id", *UPDATE_ORDER, *columns),
        ["deployment_id"],
        UPDATE_ORDER,
    )
