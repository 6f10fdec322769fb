"""Conditional and lookup expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    element_at,
    lit,
    map_from_arrays,
    when,
)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def literal_map(entries: Mapping[Any, Any]) -> Column:
    """Convert a small dictionary to a map column. Lookups of missing keys return null."""
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))


def argmin_name(values: Mapping[Any, Column]) -> Column:
    """Return the name of the smallest value. Ties resolve to the first entry."""
    candidates = array(*values.values())
    position = array_position(candidates, array_min(candidates)).cast("int")
    return element_at(lit(list(values)), position)


def argmax_name(values: Mapping[Any, Column]) -> Column:
    """Return the name of the largest value. Ties resolve to the first entry."""
    return argmin_name({name: -value for name, value in values.items()})
