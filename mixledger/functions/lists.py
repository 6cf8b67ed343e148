"""Expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def length_or_zero(values: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def distinct_non_null(values: Column) -> Column:
    """Return the distinct non-null elements in first-seen order; empty for a null array."""
    return coalesce_to_empty(F.array_distinct(F.array_compact(values)))


def sorted_distinct(values: Column) -> Column:
    """Sort and deduplicate an array, avoiding ``array_distinct``'s quadratic cost on structs."""

    def drop_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values, lambda x, i: (i == 0) | (x != F.get(sorted_values, i - 1))
        )

    return bind_once(F.sort_array(values), drop_adjacent_duplicates)


def collect_sorted_set(column: str | Column) -> Column:
    """Aggregate a group's distinct non-null values into an array sorted by code point."""
    return F.sort_array(F.collect_set(column))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so the optimizer cannot inline it into downstream filters."""
    return F.explode_outer(F.array(value))
