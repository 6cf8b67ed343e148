"""Arithmetic whose result does not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(count: Column, total: Column) -> Column:
    """Return ``count / total``, rounded half up to three decimal places.

    Doubles give 0.502 for 201/400, and wider decimals lose the digits needed to round correctly.
    """
    return (count.cast("decimal(19,0)") / total.cast("decimal(19,0)")).cast(
        "decimal(4,3)"
    )


def subtract_as_bigint(left: Column, right: Column) -> Column:
    """Return ``left - right`` as a bigint to avoid int overflow."""
    return left.cast("bigint") - right


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals with twelve places, so the result is independent of row order."""
    return F.sum(value.cast("decimal(28,12)")).cast("double")


def argmax(value: str, score: str) -> Column:
    """Return the group's ``value`` with the highest ``score``, breaking ties by smallest value."""
    return F.min_by(value, F.struct(-F.col(score), F.col(value)))
