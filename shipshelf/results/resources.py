"""Upsert exported test plans and runs, keeping the latest version of each across all exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shipshelf.functions.arrays import count_where
from shipshelf.operators.ranking import last_per_group
from shipshelf.results.runs import explode_results, was_executed
from shipshelf.sources.folders import Folder
from shipshelf.sources.stored import StoredTable, upsert

# Ordering columns that determine which export of a resource is the latest version.
_PLAN_VERSION_ORDER = ("created_at", "produced_at")
_RUN_VERSION_ORDER = ("created_at", "finished_at", "executed")


def store_plans(plans: DataFrame, folder: Folder) -> DataFrame:
    """Upsert ``plans`` into ``test_plans`` and return the full table."""
    latest_plans = last_per_group(plans, ["plan_name"], _PLAN_VERSION_ORDER)
    return upsert(
        latest_plans, folder / "test_plans", ["plan_name"], version=_PLAN_VERSION_ORDER
    )


def store_runs(runs: DataFrame, folder: Folder) -> DataFrame:
    """Upsert ``runs`` into ``test_runs``, refresh their flattened results, and return all of ``test_results``."""
    runs_with_counts = runs.withColumn(
        "executed", count_where(col("results.status"), was_executed)
    )
    latest_runs = last_per_group(runs_with_counts, ["run_name"], _RUN_VERSION_ORDER)
    stored_runs = upsert(
        latest_runs, folder / "test_runs", ["run_name"], version=_RUN_VERSION_ORDER
    )

    run_names = runs.select("run_name").distinct()
    flattened_results = explode_results(
        stored_runs.join(run_names, "run_name", "left_semi")
    ).drop("commit_sha")
    results_table = StoredTable(
        folder / "test_results", flattened_results.schema, ["run_name"]
    )
    results_table.replace_keys(flattened_results, outdated=run_names)
    return results_table.read()
