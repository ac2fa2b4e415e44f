"""Helpers for reading span and process tags. Tag values are strings; span tags also record their original type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, exists, get

from shipshelf.functions.arrays import flatten_arrays, first_where, last_element
from shipshelf.functions.conditions import is_true

ERROR_TAG = "error"
# Process tags that identify the preview environment a trace comes from.
ORIGIN_TAGS = {
    "preview": "preview.name",
    "pr_number": "preview.pr_number",
    "branch": "preview.branch",
    "namespace": "k8s.namespace.name",
}


def is_truthy(tag: Column) -> Column:
    """Return whether a tag's value is truthy for its type. The string 'false' is truthy; boolean false is not."""
    is_false = tag["type"].eqNullSafe("bool") & (tag.value == "false")
    is_zero = tag["type"].eqNullSafe("int64") & (tag.value == "0")
    return is_true((tag.value != "") & ~is_false & ~is_zero)


def span_tag(span: Column, key: str) -> Column:
    """Return the span's tag with ``key``, taking the last one if the key is duplicated."""
    return last_element(F.filter(span.tags, lambda tag: tag.key == key))


def any_span_tag(
    spans: Column, key: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return whether any of ``spans`` has a tag with ``key`` that satisfies ``predicate``."""
    return is_true(
        exists(
            flatten_arrays(spans.tags), lambda tag: (tag.key == key) & predicate(tag)
        )
    )


def has_error(spans: Column) -> Column:
    """Return whether any of ``spans`` has a truthy error tag."""
    return any_span_tag(spans, ERROR_TAG, is_truthy)


def has_error_tag(span: Column) -> Column:
    """Return whether a span has an error tag whose value is exactly 'true'."""
    return is_true(
        exists(span.tags, lambda tag: (tag.key == ERROR_TAG) & (tag.value == "true"))
    )


def origin_tag(processes: Column, field: str) -> Column:
    """Return the first non-null value of the ``ORIGIN_TAGS[field]`` tag across ``processes``."""
    return first_where(
        flatten_arrays(processes.tags),
        lambda tag: (tag.key == ORIGIN_TAGS[field]) & tag.value.isNotNull(),
    ).value


def lookup_service(process_id: Column, processes: Column) -> Column:
    """Return the service of the first process that matches ``process_id``."""
    return get(
        processes.service,
        (array_position(processes.process_id, process_id) - 1).cast("int"),
    )


def trace_start(spans: Column) -> Column:
    """Return the earliest start time of ``spans``, in microseconds since the Unix epoch."""
    return array_min(spans.start_us)
