"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for nulls in the hash input. Existing keys depend on this exact value.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the column values joined by ``-``, aliased as ``table_id``.

    ``("a-b", "c")`` and ``("a", "b-c")`` collide, so this key only labels rows for downstream
    consumers. Every merge and join in this library uses the natural key.
    """
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER)) for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts)).alias("table_id")
