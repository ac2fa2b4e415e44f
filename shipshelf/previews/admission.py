"""Defaults and validation rules applied to a requested environment before it is deployed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, struct

from shipshelf.functions.arrays import length
from shipshelf.functions.conditions import all_matches, any_of, is_true
from shipshelf.functions.text import or_blank
from shipshelf.previews.updates import get_first_updates

# Defaults for the settings that an environment's spec leaves unset.
SPEC_DEFAULTS = {"resource_tier": "medium", "replicas": 1, "ttl": "48h"}
TIER_REQUIRING_APPROVAL = "large"
MAX_REPLICAS = 5
# Replica counts above this are admitted, but with a cost warning.
REPLICA_WARNING_THRESHOLD = 3

_TTL_PATTERN = r"\A[0-9]+[hm]\z"


def get_setting(spec: Column, name: str) -> Column:
    """Return the setting ``name`` from ``spec``, falling back to its value in ``SPEC_DEFAULTS``."""
    return coalesce(spec[name], lit(SPEC_DEFAULTS[name]))


def with_defaults(spec: Column) -> Column:
    """Return ``spec`` with defaults applied to its unset fields."""
    enrichment = spec.enrichment
    enrichment_enabled = is_true(enrichment.enabled)
    fields = {name: get_setting(spec, name) for name in SPEC_DEFAULTS}
    fields["requires_approval"] = is_true(
        (spec.resource_tier == TIER_REQUIRING_APPROVAL) | spec.requires_approval
    )
    fields["enrichment"] = struct(
        enrichment_enabled.alias("enabled"),
        (
            enrichment_enabled
            & coalesce(enrichment.data_enabled, enrichment.data_needed, lit(True))
        ).alias("data_enabled"),
        (enrichment_enabled & coalesce(enrichment.tests_enabled, lit(True))).alias(
            "tests_enabled"
        ),
        enrichment.data_needed.alias("data_needed"),
    )
    for name, value in fields.items():
        spec = spec.withField(name, value)
    return spec


def spec_errors(spec: Column) -> Column:
    """Return the names of the ``spec`` fields that are invalid, or enabled but missing a required setting.

    Defaults must already be applied to ``spec``.
    """

    def is_missing(value: Column) -> Column:
        return or_blank(value) == ""

    telemetry = spec.telemetry
    code_host = spec.code_host
    telemetry_incomplete = is_missing(telemetry.language) | (
        (telemetry.language == "go") & is_missing(telemetry.go_target)
    )
    return all_matches(
        {
            "ttl": ~spec.ttl.rlike(_TTL_PATTERN),
            "replicas": ~spec.replicas.between(1, MAX_REPLICAS),
            "migration": spec.migration.enabled & (length(spec.migration.command) == 0),
            "data_load": spec.data_load.enabled & (length(spec.data_load.command) == 0),
            "telemetry": telemetry.enabled & telemetry_incomplete,
            "code_host": code_host.enabled
            & any_of(is_missing(code_host[f]) for f in ("owner", "repo", "token_ref")),
        }
    )


def evaluate_admission(updates: DataFrame) -> DataFrame:
    """Apply defaults to each deployment's initial ``spec``, then add ``errors``, ``admitted`` and ``warning``."""
    spec = col("spec")
    return (
        get_first_updates(updates, "preview", "spec")
        .select("deployment_id", "preview", with_defaults(spec).alias("spec"))
        .withColumn("errors", array_join(spec_errors(spec), ","))
        .withColumns(
            {
                "admitted": col("errors") == "",
                "warning": spec.replicas > REPLICA_WARNING_THRESHOLD,
            }
        )
    )
