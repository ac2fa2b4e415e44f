"""Cluster resource usage of preview environments."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from shipshelf.functions.conditions import translate
from shipshelf.functions.times import DAY, window_start, utc_day
from shipshelf.operators.ordered import scan_in_slices, sum_before
from shipshelf.previews.admission import SPEC_DEFAULTS, get_setting
from shipshelf.previews.updates import (
    UPDATE_ORDER,
    is_deletion,
    is_provisioning,
    get_latest_updates,
)


class Tier(NamedTuple):
    """CPU and memory requests and limits for one replica."""

    request_millicores: int
    limit_millicores: int
    request_mib: int
    limit_mib: int


# The resource tiers that a spec can choose from.
TIERS = {
    "small": Tier(100, 250, 128, 256),
    "medium": Tier(200, 500, 256, 512),
    "large": Tier(500, 2000, 512, 2048),
}


def effective_tier(spec: Column) -> Column:
    """Return the spec's resource tier, falling back to the default if it is unknown or missing."""
    return when(spec.resource_tier.isin(*TIERS), spec.resource_tier).otherwise(
        SPEC_DEFAULTS["resource_tier"]
    )


def total_resource(spec: Column, metric: str) -> Column:
    """Return the total of the ``Tier`` field ``metric`` across all replicas of an environment."""
    per_replica = translate(
        effective_tier(spec),
        {name: getattr(tier, metric) for name, tier in TIERS.items()},
    )
    return get_setting(spec, "replicas").cast("bigint") * per_replica


def compute_current_usage(updates: DataFrame) -> DataFrame:
    """Count live environments and sum their resource requests and limits by tier."""
    spec = col("spec")
    resource_cols = [
        total_resource(spec, metric).alias(metric) for metric in Tier._fields
    ]
    return (
        get_latest_updates(
            updates,
            "change_type",
            effective_tier(spec).alias("resource_tier"),
            *resource_cols,
        )
        .filter(~is_deletion())
        .groupBy("resource_tier")
        .agg(
            count("*").alias("deployments"),
            *[F.sum(metric).alias(metric) for metric in Tier._fields],
        )
    )


def compute_daily_peaks(updates: DataFrame) -> DataFrame:
    """Compute peak concurrent environments and CPU and memory limits for each day on which an environment starts.

    An environment's limits are allocated from its first provisioning until its deletion. Each allocation becomes a
    positive and a negative delta, whose running sum is the total allocated. A zero delta at midnight ensures that
    allocations carried over from earlier days are included.
    """
    spec = col("spec")
    start = col("hold.observed_at")
    end = col("deleted_at")
    metrics = {
        "deployments": lit(1),
        "millicores": total_resource(spec, "limit_millicores"),
        "mib": total_resource(spec, "limit_mib"),
    }
    allocation = struct(
        *UPDATE_ORDER, *[value.alias(name) for name, value in metrics.items()]
    )
    allocations = (
        updates.groupBy("deployment_id")
        .agg(
            F.min(when(is_provisioning(), allocation)).alias("hold"),
            F.min(when(is_deletion(), col("observed_at"))).alias("deleted_at"),
        )
        .filter(start.isNotNull() & (end.isNull() | (end > start)))
    )
    timestamps_by_sign = create_map(
        lit(1), start, lit(-1), end, lit(0), window_start(start, DAY)
    )
    deltas = (
        allocations.select("hold", explode(timestamps_by_sign).alias("sign", "at"))
        .dropna(subset=["at"])
        .groupBy("at")
        .agg(
            count_if(col("sign") == 1).alias("started"),
            *[F.sum(col("sign") * col("hold")[name]).alias(name) for name in metrics],
        )
    )
    running_totals = scan_in_slices(
        deltas,
        [],
        ["at"],
        **{f"{name}_before": sum_before(col(name)) for name in metrics},
    )
    peak_aggs = [
        F.max(col(f"{name}_before") + col(name)).alias(f"peak_{name}")
        for name in metrics
    ]
    daily_peaks = running_totals.groupBy(utc_day(col("at")).alias("day")).agg(
        F.sum("started").alias("started"), *peak_aggs
    )
    return daily_peaks.filter(col("started") > 0)
