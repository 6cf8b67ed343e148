"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.operators.frames import create_literal_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "dor", "pi", "ne"]
# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_COLUMNS = [
    "key",
    "row",
    "fields",
    "size",
    "count",
    "score",
    "kept",
    "fingerprint",
    "block",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def prose(seed: int, length: int = 60) -> str:
    """Generate deterministic text of `length` synthetic words, grouped into sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, length, 9)
    )
    return " ".join(sentences)


# Null, blank, short, non-ASCII, repetitive and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "no break here \x1c\x85 ÀÉİ 😀 \x00 end",
    "line\r\nline\r\n\nline\nline\n \n \n",
    "x" * 50_000,
    "again " * 3_000,
    prose(-1, 120_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    padded = [(*row, None)[:3] for row in rows]
    return create_literal_df(
        spark, padded, "doc_id bigint, text string, source string"
    ).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def fetch_duckdb_rows(sql: str, **tables: pa.Table) -> list[tuple[Any, ...]]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return sorted(connection.sql(sql).fetchall(), key=repr)
