"""Strict parsing of CSV records and their cell values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixledger.functions.lists import bind_once

# Matches one cell and its trailing comma. Possessive quantifiers avoid a stack overflow on long
# cells.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_UNTERMINATED_RECORD_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|[^",]*+),)*+"(?:[^"]++|"")*+\z'
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-5][0-9])"

# Accepted formats for each type. Spark's casts alone would trim whitespace and parse leniently.
CELL_PATTERNS_BY_TYPE = {
    "int": r"-?[0-9]+(\.0)?",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}",
    "timestamp_ntz": f"{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}",
}


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a CSV line ends inside a quoted cell, so its record spans the next line."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    has_odd_quotes = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2 == 1
    return has_odd_quotes & text.rlike(_UNTERMINATED_RECORD_PATTERN)


def split_record(record: Column, keep_empty_text: bool = False) -> Column:
    """Split a CSV record into unquoted cells, or return null if any quoting is malformed.

    Empty cells become null. With ``keep_empty_text``, quoted empty cells become empty strings.
    """

    def null_if_empty(text: Column) -> Column:
        return F.when(text != "", text)

    def unquote(raw: Column) -> Column:
        inner = F.replace(
            raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        text = inner if keep_empty_text else F.when(raw != '""', inner)
        return F.when(raw.startswith('"'), text).otherwise(null_if_empty(raw))

    def unquote_if_valid(raw_cells: Column) -> Column:
        return F.when(
            F.array_join(raw_cells, ",") == record, F.transform(raw_cells, unquote)
        )

    needs_regex = record.contains('"') | record.contains("\r") | record.contains("\n")
    matched_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    split_cells = F.transform(F.split(record, ","), null_if_empty)
    return F.when(needs_regex, bind_once(matched_cells, unquote_if_valid)).otherwise(
        split_cells
    )


def parse_cell(text: Column, kind: str) -> Column:
    """Cast ``text`` to type ``kind``, or return null if it does not match that type's format.

    A ``timestamp`` applies the text's UTC offset and a ``timestamp_ntz`` drops it.
    """
    if kind == "string":
        return text
    value = F.substring_index(text, ".", 1) if kind == "int" else text
    return F.when(
        text.rlike(rf"\A{CELL_PATTERNS_BY_TYPE[kind]}\z"), value.try_cast(kind)
    )
