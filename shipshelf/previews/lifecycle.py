"""Environment lifecycle: phases, status notifications and expiry."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shipshelf.functions.conditions import all_matches, is_true, translate
from shipshelf.functions.times import (
    to_micros,
    micros_between,
    seconds_between,
    add_duration,
    floor_to_units,
)
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.operators.ordered import detect_changes, last_before, scan
from shipshelf.operators.ranking import last_per_group
from shipshelf.previews.admission import get_setting
from shipshelf.previews.updates import (
    UPDATE_ORDER,
    latest_update_time,
    get_first_updates,
    is_deletion,
    is_provisioning,
)

# Maximum time allowed for provisioning, measured from the environment's creation.
PROVISIONING_TIMEOUT = timedelta(minutes=15)

# Maps each phase to the deployment state shown on the code host. Other phases don't trigger notifications.
DEPLOYMENT_STATES = {
    "Pending": "queued",
    "Provisioning": "in_progress",
    "Running": "success",
    "Failed": "failure",
    "Terminating": "inactive",
}

_TTL_PATTERN = r"\A([0-9]{1,6})([hm])\z"
_TTL_UNITS = {"h": to_micros(timedelta(hours=1)), "m": to_micros(timedelta(minutes=1))}


def ttl_micros(ttl: Column) -> Column:
    """Parse a TTL such as '48h' or '30m' into microseconds; return null for any other format."""
    return regexp_extract(ttl, _TTL_PATTERN, 1).try_cast("bigint") * translate(
        regexp_extract(ttl, _TTL_PATTERN, 2), _TTL_UNITS
    )


def compute_phase_durations(updates: DataFrame) -> DataFrame:
    """Compute duration and entry count per deployment and phase. A live deployment's last phase counts as ongoing."""
    phase = coalesce("phase", lit("Pending")).alias("phase")
    with_next_update = scan(
        updates.select(
            "deployment_id", *UPDATE_ORDER, phase, is_deletion().alias("deleted")
        ),
        ["deployment_id"],
        [desc(column) for column in UPDATE_ORDER],
        distinct=True,
        following=last_before(struct("observed_at", "phase")),
    )
    last_phase_end = when(col("deleted"), col("observed_at")).otherwise(
        latest_update_time(updates)
    )
    return (
        with_next_update.withColumn(
            "until", coalesce("following.observed_at", last_phase_end)
        )
        .groupBy("deployment_id", "phase")
        .agg(
            floor_to_units(
                F.sum(micros_between(col("observed_at"), col("until")))
            ).alias("seconds"),
            # Each contiguous interval in a phase has exactly one final update, so count those.
            count_if(~col("following.phase").eqNullSafe(col("phase"))).alias("entries"),
            F.min("observed_at").alias("first_entered_at"),
        )
    )


def build_notifications(updates: DataFrame) -> DataFrame:
    """Build a notification for each update that changes the deployment phase or URL shown on the code host."""
    notifiable = updates.filter(col("phase").isin(*DEPLOYMENT_STATES))
    notifiable = notifiable.select(
        "deployment_id", *UPDATE_ORDER, "preview", "phase", "url"
    )
    return detect_changes(
        struct("phase", "url"), notifiable, ["deployment_id"], UPDATE_ORDER
    ).select(
        "resource_version",
        "deployment_id",
        "preview",
        col("position").cast("int"),
        "observed_at",
        "phase",
        translate(col("phase"), DEPLOYMENT_STATES).alias("state"),
        "url",
    )


def get_unsent_notifications(candidates: DataFrame, sent: DataFrame) -> DataFrame:
    """Return the changes in ``candidates`` after each deployment's last ``sent`` notification, continuing its numbering.

    Sent notifications can't be retracted. Late-arriving updates older than this high-water mark are skipped because
    they would report a stale state.
    """
    last_sent = last_per_group(
        sent.join(candidates, "deployment_id", "left_semi"),
        ["deployment_id"],
        UPDATE_ORDER,
    )
    high_water_marks = last_sent.select(
        "deployment_id",
        struct(*UPDATE_ORDER).alias("mark"),
        col("position").alias("reached"),
    )

    def filter_after_high_water_mark(df: DataFrame) -> DataFrame:
        return lookup_join(df, high_water_marks, ["deployment_id"]).filter(
            ~is_true(struct(*UPDATE_ORDER) <= col("mark"))
        )

    unsent = filter_after_high_water_mark(
        build_notifications(
            union_by_name([last_sent, filter_after_high_water_mark(candidates)])
        )
    )
    return unsent.withColumn(
        "position", col("position") + coalesce(col("reached") - 1, lit(0))
    )


def get_spec_changes(updates: DataFrame) -> DataFrame:
    """Return each deployment's spec versions and their ``changed`` settings. A new spec invalidates test results."""
    spec = col("spec")
    previous_spec = col("before")
    change_conditions = {
        name: previous_spec.isNotNull() & ~spec[name].eqNullSafe(previous_spec[name])
        for name in updates.select("spec.*").columns
    }
    specs = updates.select("deployment_id", *UPDATE_ORDER, "preview", "spec")
    return detect_changes(spec, specs, ["deployment_id"], UPDATE_ORDER).select(
        "deployment_id",
        col("position").alias("generation"),
        "preview",
        "resource_version",
        "observed_at",
        get_setting(spec, "ttl").alias("ttl"),
        all_matches(change_conditions).alias("changed"),
    )


def get_live_environments(updates: DataFrame) -> DataFrame:
    """Return the latest state of each non-deleted environment. ``expires_at`` is its first provisioning plus its TTL."""
    settings = [
        get_setting(col("spec"), name).alias(name) for name in ("ttl", "resource_tier")
    ]
    state = struct(
        *UPDATE_ORDER,
        "change_type",
        "preview",
        "correlation_id",
        "phase",
        "url",
        "created_at",
        *settings
    )
    provisioned_at = F.min(when(is_provisioning(), col("observed_at")))
    return (
        updates.groupBy("deployment_id")
        .agg(F.max(state).alias("last"), provisioned_at.alias("provisioned_at"))
        .select("deployment_id", "last.*", "provisioned_at")
        .filter(~is_deletion())
        .withColumn(
            "expires_at",
            timestamp_micros(unix_micros("provisioned_at") + ttl_micros(col("ttl"))),
        )
    )


def get_expiry_status(
    updates: DataFrame, provisioning_timeout: timedelta = PROVISIONING_TIMEOUT
) -> DataFrame:
    """Return each live environment's remaining TTL and whether it has expired or is stuck in provisioning."""
    now = col("now")
    expires_at = col("expires_at")
    environments = get_live_environments(updates).withColumn(
        "now", latest_update_time(updates)
    )
    return environments.select(
        "deployment_id",
        "preview",
        "phase",
        "ttl",
        ttl_micros(col("ttl")).isNotNull().alias("ttl_valid"),
        "expires_at",
        is_true(expires_at < now).alias("expired"),
        when(expires_at < now, 0)
        .otherwise(seconds_between(now, expires_at))
        .alias("remaining_seconds"),
        (
            is_provisioning()
            & (now > add_duration(col("created_at"), provisioning_timeout))
        ).alias("stuck"),
    )


def get_projected_timeouts(updates: DataFrame) -> DataFrame:
    """Find timeouts in ``updates`` with ``provisioning`` and ``deleted`` flags, assuming all deadlines have passed.

    Only two updates per deployment matter: the latest as of the deadline and the first provisioning update after
    it. Both can be found by aggregation, which avoids sorting the history.
    """
    deadlines = get_first_updates(
        updates,
        "preview",
        add_duration(col("created_at"), PROVISIONING_TIMEOUT).alias("deadline"),
    )
    is_after_deadline = col("observed_at") > col("deadline")
    deadline_states = (
        lookup_join(
            updates.drop("preview"),
            deadlines.drop(*UPDATE_ORDER),
            ["deployment_id"],
            "inner",
        )
        .groupBy("deployment_id", "preview", "deadline")
        .agg(
            F.max(
                when(
                    ~is_after_deadline, struct(*UPDATE_ORDER, "provisioning", "deleted")
                )
            ).alias("in_force"),
            F.min(
                when(is_after_deadline & col("provisioning"), col("observed_at"))
            ).alias("provisioning_late_at"),
            bool_or(is_after_deadline).alias("heard_of_later"),
        )
    )
    missed_deadline = col("in_force.provisioning") & (
        col("heard_of_later") | ~col("in_force.deleted")
    )
    timed_out_at = when(missed_deadline, col("deadline")).otherwise(
        col("provisioning_late_at")
    )
    return deadline_states.select(
        "deployment_id", "preview", "deadline", timed_out_at.alias("timed_out_at")
    ).dropna()
