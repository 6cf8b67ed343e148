"""Readers for daily files whose content type and date are encoded in the file name.

CSV extracts are named ``<table>_<day>.csv``. Raw documents are ``playlist_json_data_<day>.json``
and ``playlist_artist_json_data_<day>.json``. Files are discovered recursively, and a large file may
be split across directories, which are ordered by name. Lines are ordered per block, with one task
for each block. Only files for the requested days are opened.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.functions.documents import parse_json_strictly
from mixledger.functions.lists import prevent_inlining
from mixledger.schemas import ARTISTS_TYPE, PLAYLIST_FIELDS
from mixledger.sources.csv_files import (
    assemble_csv_records,
    read_file_lines,
    with_line_numbers,
)

PLAYLIST_FILE_STEM = "playlist_json_data"
ARTIST_FILE_STEM = "playlist_artist_json_data"
RUN_TIME = time(7)

_DAY_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_DOCUMENT_FIELDS = {"id": "string", **PLAYLIST_FIELDS, "artists": ARTISTS_TYPE}
_DOCUMENT_SCHEMA = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _DOCUMENT_FIELDS.items())}>"


def read_dated_csv(
    spark: SparkSession,
    input_dir: str,
    days: Collection[date] | None = None,
    run_time: time = RUN_TIME,
) -> DataFrame:
    """Read CSV records as ``extract_lines`` rows with their ``file_name``. Headers are line 0.

    These files do not record which playlist's run wrote them, so the path is used as ``playlist_id``.
    """
    records_df = assemble_csv_records(
        _read_dated_lines(spark, input_dir, "*", days, "csv")
    )
    stem, ds, ts = _parse_file_name(run_time)
    run_cols = (F.col("path").alias("playlist_id"), ds, ts)
    return records_df.select(
        stem.alias("table_name"), *run_cols, "line_no", "line", "file_name"
    )


def read_dated_json(
    spark: SparkSession,
    input_dir: str,
    days: Collection[date] | None = None,
    run_time: time = RUN_TIME,
) -> DataFrame:
    """Read one row per JSON line, with its file ``kind``, ``folder``, day, ``line_no`` and ``document``.

    A line that is not a single JSON object has a null ``document`` and keeps its text in ``line``.
    """
    lines_df = _read_dated_lines(
        spark, input_dir, f"{{{PLAYLIST_FILE_STEM},{ARTIST_FILE_STEM}}}", days, "json"
    )
    stem, ds, ts = _parse_file_name(run_time)
    parsed_df = (
        lines_df.filter(F.col("text").rlike(r"\S"))
        .withColumn(
            "document",
            prevent_inlining(parse_json_strictly(F.col("text"), _DOCUMENT_SCHEMA)),
        )
        .withColumn("line", F.when(F.col("document").isNull(), F.col("text")))
        .drop("text")
    )
    return with_line_numbers(parsed_df).select(
        stem.alias("kind"),
        F.regexp_replace("path", "[^/]*$", "").alias("folder"),
        *("file_name", ds, ts, "line_no", "document", "line"),
    )


def _read_dated_lines(
    spark: SparkSession,
    input_dir: str,
    stem_glob: str,
    days: Collection[date] | None,
    extension: str,
) -> DataFrame:
    day_glob = _DAY_GLOB if days is None else "{" + ",".join(map(str, days)) + "}"
    pattern = f"{stem_glob}_{day_glob}.{extension}"
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return read_file_lines(reader, [input_dir])


def _parse_file_name(run_time: time) -> tuple[Column, Column, Column]:
    """Parse ``file_name`` into its stem, its date and the run timestamp for that date."""
    stem, day = (
        F.regexp_extract("file_name", r"^(.*)_([0-9-]{10})\.\w+$", group)
        for group in (1, 2)
    )
    run_ts = F.concat(day, F.lit(f" {run_time.isoformat()}")).cast("timestamp_ntz")
    return stem, day.cast("date").alias("ds"), run_ts.alias("ts")
