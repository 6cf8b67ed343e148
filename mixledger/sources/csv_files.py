"""Lossless CSV I/O for the daily extracts and the manually maintained genre lookup.

Files are standard CSV with a header. Quotes are escaped by doubling, backslashes are literal, null
is an empty field and the empty string is ``""``.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F

from mixledger.functions.cells import ends_inside_quotes, parse_cell, split_record
from mixledger.functions.lists import prevent_inlining
from mixledger.runtime import materialized
from mixledger.schemas import GENRE_CATEGORIES, LOAD_ORDER_FIELDS, Table
from mixledger.sources.versioned import FileFormat, VersionedTable

# Multiline CSV files are not splittable, so cap the file size to bound each read task.
RECORDS_PER_FILE = 1_000_000

_LAST_FOUR_CELLS_REVERSED = r'\A\d++,\d++,(?:"(?:[^"]++|"")*+"|[^",]*+),Z[0-9T:.-]++,'

_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
RECORD_OPTIONS = {
    **_DIALECT_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV = FileFormat(
    "csv",
    write_options={
        **RECORD_OPTIONS,
        "header": "true",
        "lineSep": "\n",
        "maxRecordsPerFile": str(RECORDS_PER_FILE),
    },
    read_options={
        **_DIALECT_OPTIONS,
        "header": "true",
        "lineSep": "\n",
        "multiLine": "true",
        "mode": "FAILFAST",
        # Empty fields are always null. Use a sentinel, as the default would also read "" as null.
        "nullValue": f"no-cell-holds-this-{uuid.uuid4().hex}",
    },
)


def get_extract_table(
    spark: SparkSession, root: str, table: Table, compression: str = "none"
) -> VersionedTable:
    """Return the daily CSV extract table for a stored table, with load order columns appended."""
    extract_schema = replace(table.extended(LOAD_ORDER_FIELDS), key=(), day_column="ds")
    return VersionedTable(spark, root, extract_schema, CSV.compressed(compression))


def read_file_lines(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read files into one row per line, with its ``text``, ``path`` and ``file_name``.

    ``block`` orders the input splits of a file, and ``place`` orders the lines within a split. Two
    scans may split a file differently, so materialize the result before reusing it.
    """
    return reader.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to ``read_file_lines`` output without shuffling it.

    The lines may have been filtered or parsed, but must still be in scan order.
    """
    lines_df = materialized(
        lines_df.withColumn("place", F.monotonically_increasing_id())
    )
    blocks_df = lines_df.groupBy("path", "block").agg(
        F.count("*").alias("count"), F.min("place").alias("first")
    )
    preceding_count = F.sum("count").over(_cumulative_window("block", "path")) - F.col(
        "count"
    )
    offsets_df = blocks_df.select(
        "path", "block", (preceding_count - F.col("first") + 1).alias("shift")
    )
    return (
        lines_df.join(materialized(offsets_df), ["path", "block"])
        .withColumn("line_no", (F.col("place") + F.col("shift")).cast("int"))
        .drop("shift")
    )


def assemble_csv_records(lines_df: DataFrame) -> DataFrame:
    """Assemble ``read_file_lines`` output into raw CSV records with ``line`` and ``line_no``.

    The header has ``line_no`` 0. Records are counted independently per block for both possible
    start states: outside and inside a quoted field. One summary row per block then resolves the
    actual start state and record offset. A stray quote in the middle of a field does not open a
    quoted field and corrupts only its own record. Blank lines are skipped. Only multiline records
    need another shuffle to be reassembled.
    """
    block_window = _cumulative_window("place", "path", "block")
    opens, stays_open = (
        ends_inside_quotes(F.col("text"), in_quotes) for in_quotes in (False, True)
    )
    record_counts = (
        F.sum(1 - F.col("is_open")[in_quotes]).over(block_window)
        for in_quotes in (0, 1)
    )
    prev_state = F.lag("is_open").over(
        Window.partitionBy("path", "block").orderBy("place")
    )
    line_states_df = materialized(
        lines_df.withColumns(
            {"opens": opens.cast("int"), "stays_open": stays_open.cast("int")}
        )
        .transform(_with_quote_state, block_window)
        .withColumn("ended", F.array(*record_counts))
        .withColumn("was_open", F.coalesce(prev_state, F.lit([0, 1])))
        .select(*lines_df.columns, "was_open", "is_open", "ended")
    )
    ends_record = 1 - F.get("is_open", "inside")
    line_no = F.col("start") + F.get("ended", "inside") - ends_record
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "text")))
    # Materialize the block summary so its size is known and Spark does not broadcast the lines.
    joined_df = line_states_df.join(
        materialized(_compute_block_start_states(line_states_df)), ["path", "block"]
    )
    record_key = ("path", "file_name", line_no.cast("int").alias("line_no"))
    is_single_line = (F.get("was_open", "inside") == 0) & (ends_record == 1)
    multiline_groups = joined_df.filter(~is_single_line).groupBy(*record_key)
    return (
        joined_df.filter(is_single_line)
        .select(*record_key, F.col("text").alias("line"))
        .unionByName(
            multiline_groups.agg(F.array_join(sorted_lines["text"], "\n").alias("line"))
        )
        .withColumn("line", F.rtrim("line", F.lit("\r")))
        .filter(F.col("line") != "")
    )


def _cumulative_window(order_col: str, *partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``is_open``, the quote state after each line or block, for both possible start states.

    Index 0 assumes a start outside a quoted field and index 1 a start inside one. Each row either
    resets the state to a fixed value, preserves it or toggles it, so the state after any row
    follows from the last reset and the number of toggles since.
    """
    toggle_count = F.count_if(F.col("opens") > F.col("stays_open")).over(window)
    reset_offset = F.when(
        F.col("opens") == F.col("stays_open"), F.col("opens") - F.col("reversals")
    )
    states = (
        F.coalesce("settled", F.lit(in_quotes)) + F.col("reversals")
        for in_quotes in (0, 1)
    )
    return (
        df.withColumn("reversals", toggle_count)
        .withColumn("settled", F.last(reset_offset, True).over(window))
        .withColumn(
            "is_open", F.array(*(F.pmod(state, 2).cast("int") for state in states))
        )
    )


def _compute_block_start_states(line_states_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``inside``) and first record number (``start``)."""
    file_window = _cumulative_window("block", "path")
    prev_state = F.lag(F.col("is_open")[0], 1, 0).over(
        Window.partitionBy("path").orderBy("block")
    )
    record_count = F.get("ended", "inside")
    return (
        line_states_df.groupBy("path", "block")
        .agg(
            F.max_by(F.col("is_open")[0], "place").alias("opens"),
            F.max_by(F.col("is_open")[1], "place").alias("stays_open"),
            F.array(*(F.max(F.col("ended")[in_quotes]) for in_quotes in (0, 1))).alias(
                "ended"
            ),
        )
        .transform(_with_quote_state, file_window)
        .withColumn("inside", prev_state)
        .select(
            "path",
            "block",
            "inside",
            (F.sum(record_count).over(file_window) - record_count).alias("start"),
        )
    )


def read_extract_records(
    spark: SparkSession, extracts: Collection[VersionedTable], days: Collection[date]
) -> DataFrame:
    """Read tables from ``get_extract_table`` as ``extract_lines`` rows for standard validation.

    The last four fields of each record identify the run and the list positions. If they cannot be
    parsed they are not stripped, so the record ends up with the wrong field count.
    """
    paths = [path for extract in extracts for path in extract.current_paths(days)]
    records_df = assemble_csv_records(read_file_lines(spark.read, paths)).filter(
        F.col("line_no") > 0
    )
    # Paths end in <table>/version=N/ds=<day>/<file>.
    table_name, partition_dir = (
        F.split_part("path", F.lit("/"), F.lit(index)) for index in (-4, -2)
    )
    order_suffix = F.reverse(
        F.regexp_extract(F.reverse("line"), _LAST_FOUR_CELLS_REVERSED, 0)
    )
    order_fields = split_record(F.col("tail"), keep_empty_text=True)
    parsed_df = records_df.withColumn(
        "tail", prevent_inlining(order_suffix)
    ).withColumn("order", order_fields)
    return parsed_df.select(
        table_name.alias("table_name"),
        F.get("order", 2).alias("playlist_id"),
        F.substring_index(partition_dir, "=", -1).cast("date").alias("ds"),
        parse_cell(F.get("order", 1), "timestamp_ntz").alias("ts"),
        F.coalesce(F.get("order", 3).try_cast("int"), "line_no").alias("line_no"),
        F.left("line", F.length("line") - F.length("tail")).alias("line"),
        F.get("order", 4).try_cast("int").alias("sublist_position"),
        "file_name",
    )


def read_lookup_csv(
    spark: SparkSession, path: str, line_end: str = "\r\n"
) -> DataFrame:
    """Read the genre lookup from a spreadsheet export without trimming, case folding or filtering.

    The read fails if the header does not match the three columns, e.g. with the wrong ``line_end``.
    """
    options = {**CSV.read_options, "lineSep": line_end, "enforceSchema": "false"}
    return spark.read.schema(GENRE_CATEGORIES.ddl).options(**options).csv(path)
