"""Validate incoming records and split them into accepted and rejected rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.functions.cells import CELL_PATTERNS_BY_TYPE, parse_cell, split_record
from mixledger.functions.lists import prevent_inlining, length_or_zero
from mixledger.operators.frames import repartition_small_input, union_by_name
from mixledger.schemas import STORED_TABLES, Table
from mixledger.sources.csv_files import RECORD_OPTIONS


@dataclass(frozen=True)
class Batch:
    """Rows pending load, independent of their source format.

    ``accepted`` maps each stored table to its typed rows, with the ``LOAD_ORDER`` columns appended.
    Keys may be duplicated unless ``is_reduced`` is set, meaning the rows have been deduplicated
    into staging tables. ``rejected`` has the quarantine schema.
    """

    accepted: Mapping[str, DataFrame]
    rejected: DataFrame
    is_reduced: bool = False

    def also_rejecting(self, records: DataFrame) -> Batch:
        return replace(self, rejected=union_by_name([self.rejected, records]))


def validate_records(
    lines: DataFrame,
    tables: Collection[str] = tuple(STORED_TABLES),
    keep_empty_text: bool = False,
) -> DataFrame:
    """Split raw CSV records into ``cells`` and validate them in a single pass.

    ``reason`` is null for a valid record. Otherwise it is the first that applies of
    ``unknown_table``, ``cell_count`` (which includes malformed quoting), ``null_key`` and
    ``bad_value``. For the last two, ``column_name`` is the leftmost invalid column. Records for
    stored tables not in ``tables`` are filtered out. With ``keep_empty_text``, a quoted empty cell
    is read as an empty string instead of null.
    """
    null_key_index = _first_invalid_index({"key": lambda cell: cell.isNull()})
    bad_value_index = _first_invalid_index(
        {kind: partial(_is_malformed, kind=kind) for kind in CELL_PATTERNS_BY_TYPE}
    )
    error = (
        F.when(F.col("layout").isNull(), _build_error_struct("unknown_table"))
        .when(
            length_or_zero(F.col("cells")) != F.size("layout.columns"),
            _build_error_struct("cell_count"),
        )
        .when(F.col("no_key").isNotNull(), _build_error_struct("null_key", "no_key"))
        .when(
            F.col("bad_value").isNotNull(),
            _build_error_struct("bad_value", "bad_value"),
        )
    )
    excluded_tables = [table for table in STORED_TABLES if table not in tables]
    cells = split_record(F.col("line"), keep_empty_text)
    return (
        lines.filter(~F.col("table_name").isin(excluded_tables))
        .select("*", prevent_inlining(cells).alias("cells"))
        .withColumn("layout", _get_table_layout(F.col("table_name")))
        .withColumns({"no_key": null_key_index, "bad_value": bad_value_index})
        .select(*lines.columns, "cells", prevent_inlining(error).alias("fault"))
        .select(*lines.columns, "cells", "fault.*")
    )


def _get_column_indexes(table: Table, role: str) -> list[int]:
    """Return the indexes of the columns matching ``role``, which is ``key`` or a data type."""
    return [
        index
        for index, (name, kind) in enumerate(table.types.items())
        if kind == role or (role == "key" and name in table.key)
    ]


def _get_table_layout(table_name: Column) -> Column:
    """Look up the ``columns`` of a record's target table and their indexes by role.

    Encoding the layout as data lets one small expression validate the records of every table.
    """
    roles = ["key", *CELL_PATTERNS_BY_TYPE]
    layouts = {
        name: {"columns": table.columns}
        | {role: _get_column_indexes(table, role) for role in roles}
        for name, table in STORED_TABLES.items()
    }
    fields = ", ".join(f"`{role}`: array<int>" for role in roles)
    schema = f"map<string, struct<columns: array<string>, {fields}>>"
    return F.try_element_at(F.from_json(F.lit(json.dumps(layouts)), schema), table_name)


def _first_invalid_index(
    predicates: Mapping[str, Callable[[Column], Column]],
) -> Column:
    """Return the index of the first cell that its role's predicate flags as invalid."""
    invalid_indexes = []
    for role, is_invalid in predicates.items():
        for i in range(
            max(
                len(_get_column_indexes(table, role))
                for table in STORED_TABLES.values()
            )
        ):
            index = F.get(F.col("layout")[role], i)
            invalid_indexes.append(F.when(is_invalid(_get_cell(index)), index))
    return F.least(*invalid_indexes)


def _get_cell(index: Column | int) -> Column:
    return F.get("cells", index)


def _is_malformed(cell: Column, kind: str) -> Column:
    return cell.isNotNull() & parse_cell(cell, kind).isNull()


def _build_error_struct(reason: str, index_col: str | None = None) -> Column:
    column_name = (
        F.get("layout.columns", index_col) if index_col else F.lit(None).cast("string")
    )
    return F.struct(F.lit(reason).alias("reason"), column_name.alias("column_name"))


def cast_valid_records(validated_df: DataFrame, table_name: str) -> DataFrame:
    """Cast a table's valid records to its schema and append the ``LOAD_ORDER`` columns."""
    types = STORED_TABLES[table_name].types
    valid_df = validated_df.filter(
        (F.col("table_name") == table_name) & F.col("reason").isNull()
    )
    sublist_position = (
        F.col("sublist_position")
        if "sublist_position" in valid_df.columns
        else F.lit(1)
    )
    return valid_df.select(
        *[
            parse_cell(_get_cell(index), kind).alias(name)
            for index, (name, kind) in enumerate(types.items())
        ],
        "ds",
        "ts",
        F.col("playlist_id").alias("run_playlist_id"),
        F.col("line_no").alias("list_position"),
        sublist_position.alias("sublist_position"),
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, in the quarantine schema."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("cells")


def build_batch_from_records(
    validated_df: DataFrame, tables: Iterable[str] = STORED_TABLES
) -> Batch:
    """Build a batch for ``tables`` from the output of ``validate_records``."""
    return Batch(
        {name: cast_valid_records(validated_df, name) for name in tables},
        get_rejected_records(validated_df),
    )


def build_batch_for_table(lines: DataFrame, table_name: str) -> Batch:
    """Build a batch from the raw CSV records for a single table."""
    table_lines = repartition_small_input(
        lines.filter(F.col("table_name") == table_name)
    )
    return build_batch_from_records(
        validate_records(table_lines, [table_name]), [table_name]
    )


def build_batch_from_rows(flattened_dfs: Mapping[str, DataFrame]) -> Batch:
    """Build a batch from each table's flattened rows, where null keys are the only possible error."""
    return Batch(
        {
            name: df.dropna(subset=STORED_TABLES[name].key)
            for name, df in flattened_dfs.items()
        },
        union_by_name(
            _get_null_key_rejects(df, name) for name, df in flattened_dfs.items()
        ),
    )


def _get_null_key_rejects(df: DataFrame, table_name: str) -> DataFrame:
    """Return rows with a null key as quarantine records, each serialized as a CSV line."""
    table = STORED_TABLES[table_name]
    null_key_column = F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in table.key]
    )
    return df.filter(null_key_column.isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.col("run_playlist_id").alias("playlist_id"),
        "ds",
        "ts",
        F.col("list_position").alias("line_no"),
        F.to_csv(F.struct(*table.columns), RECORD_OPTIONS).alias("line"),
        F.lit("null_key").alias("reason"),
        null_key_column.alias("column_name"),
    )
