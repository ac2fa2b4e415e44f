"""Helpers for combining boolean conditions and evaluating rules."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    return coalesce(
        *[when(condition, label) for label, condition in rules.items()], lit(otherwise)
    )


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules, in rule order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in rules.items()])
    )


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in ``mapping``, returning null if it is not found."""
    return coalesce(
        *[when(value == key, mapped_value) for key, mapped_value in mapping.items()]
    )
