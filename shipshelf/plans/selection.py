"""Test suite selection based on the types of the changed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    arrays_overlap,
    col,
    concat,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shipshelf.changes.diffs import path_types
from shipshelf.changes.file_types import (
    API_CONTRACT,
    BACKEND,
    DOCS,
    FRONTEND,
    MIGRATION,
    OTHER,
)
from shipshelf.changes.pull_requests import get_first_push_per_commit
from shipshelf.functions.arrays import sorted_set
from shipshelf.functions.conditions import all_matches
from shipshelf.operators.joins import lookup_join
from shipshelf.results.runs import get_suite_executions

# The file types that trigger each suite. Documentation changes trigger none.
SUITE_TRIGGERS = {
    "contract": (API_CONTRACT,),
    "e2e": (FRONTEND,),
    "migration": (MIGRATION,),
    "regression": (MIGRATION, API_CONTRACT, FRONTEND, BACKEND),
    "smoke": (MIGRATION, API_CONTRACT, FRONTEND, BACKEND, OTHER),
}
# The fallback suite that runs when the changed files are unknown.
SAFETY_SUITE = "smoke"


def required_suites(file_types: Column) -> Column:
    """Return the sorted suites that must run for a change with the given ``file_types``."""
    conditions = {
        suite: arrays_overlap(file_types, lit(list(triggers)))
        for suite, triggers in SUITE_TRIGGERS.items()
    }
    conditions[SAFETY_SUITE] |= size(file_types) == 0
    return sort_array(all_matches(conditions))


def _with_required_suites(pushes: DataFrame) -> DataFrame:
    with_types = pushes.withColumn("types", sorted_set(path_types(col("numstat"))))
    return with_types.withColumn("required", required_suites(col("types")))


def derive_plans_from_pushes(pushes: DataFrame) -> DataFrame:
    """Derive one plan per push, assigning each suite to either ``must_run`` or ``can_skip`` with a reason."""
    file_types = col("types")

    def build_entry(suite: str) -> Column:
        triggers = SUITE_TRIGGERS[suite]
        matched_types = array_intersect(file_types, lit(list(triggers)))
        reason = (
            when(
                size(matched_types) > 0,
                concat(array_join(matched_types, ", "), lit(" files changed")),
            )
            .when(size(file_types) == 0, "no changed file is known")
            .when(file_types == lit([DOCS]), "only documentation changed")
            .otherwise(f"no {' or '.join(triggers)} file changed")
        )
        return struct(lit(suite).alias("suite"), reason.alias("reason"))

    with_entries = _with_required_suites(pushes).withColumn(
        "entries", array(*map(build_entry, sorted(SUITE_TRIGGERS)))
    )
    return with_entries.select(
        "deployment_id",
        "preview",
        "head_sha",
        F.filter(
            "entries", lambda entry: array_contains("required", entry.suite)
        ).alias("must_run"),
        F.filter(
            "entries", lambda entry: ~array_contains("required", entry.suite)
        ).alias("can_skip"),
    )


def backtest(runs: DataFrame, pushes: DataFrame) -> DataFrame:
    """Aggregate each suite's past executions by whether the rules would have ``selected`` them.

    For unselected executions, ``seconds`` is the time saved and ``failed_runs`` is the number of failures missed.
    """
    commits = get_first_push_per_commit(_with_required_suites(pushes), "required")
    return (
        lookup_join(
            get_suite_executions(runs, "commit_sha"), commits, ["commit_sha"], "inner"
        )
        .groupBy("suite", array_contains("required", col("suite")).alias("selected"))
        .agg(
            count("*").alias("runs"),
            count_if("failed").alias("failed_runs"),
            F.sum("seconds").alias("seconds"),
        )
    )
