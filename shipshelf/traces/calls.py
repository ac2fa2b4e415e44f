"""The service call graph, derived from traces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from shipshelf.functions.arrays import select_fields
from shipshelf.traces.browse import UNKNOWN
from shipshelf.traces.tags import has_error_tag, lookup_service


def build_call_graph(traces: DataFrame) -> DataFrame:
    """Aggregate call counts, failures and durations per caller and callee, from cross-service parent-child spans.

    Duplicate span IDs keep the first occurrence. Parents are resolved within each row, so only aggregates are shuffled.
    """

    def find_span_index(span_id: Column) -> Column:
        return (array_position("ids", span_id) - 1).cast("int")

    def build_call(span: Column, index: Column) -> Column:
        caller = get("services", find_span_index(span.parent_id))
        callee = get("services", index)
        metrics = [
            span.duration_us.alias("duration_us"),
            has_error_tag(span).alias("failed"),
        ]
        is_call = (caller != callee) & (find_span_index(span.span_id) == index)
        return when(
            is_call, struct(caller.alias("caller"), callee.alias("callee"), *metrics)
        )

    def resolve_service(process_id: Column) -> Column:
        return coalesce(lookup_service(process_id, col("processes")), lit(UNKNOWN))

    traces_with_services = traces.select(
        "trace_id",
        col("spans.span_id").alias("ids"),
        transform("spans.process_id", resolve_service).alias("services"),
        select_fields("spans", "span_id", "parent_id", "duration_us", "tags").alias(
            "spans"
        ),
    )
    return (
        traces_with_services.select(
            "trace_id", inline(array_compact(transform("spans", build_call)))
        )
        .groupBy("caller", "callee")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            count_distinct("trace_id").alias("traces"),
            F.sum("duration_us").alias("total_us"),
            F.max("duration_us").alias("max_us"),
        )
    )
