"""Tests for column expressions on hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mixledger.functions.cells import parse_cell
from mixledger.functions.dates import utc_date, week_start
from mixledger.functions.documents import parse_json_strictly, to_position_keyed_json
from mixledger.functions.keys import surrogate_key
from mixledger.functions.lists import sorted_distinct
from mixledger.functions.numbers import share
from mixledger.operators.frames import create_literal_df


def evaluate(spark, expression, ddl, rows):
    return [
        value
        for (value,) in create_literal_df(spark, rows, ddl).select(expression).collect()
    ]


def test_surrogate_key_hashes_dates_and_nulls_as_strings(spark):
    rows = [("a1", date(2025, 9, 1)), ("a1", None)]
    assert evaluate(spark, surrogate_key("id", "day"), "id string, day date", rows) == [
        "ee557a39d53fbb6a5135ac3acda2bc98",
        "72f660eb636c3ea51b64544ea3e349de",
    ]


def test_share_rounds_half_up_without_double_rounding(spark):
    rows = [(1, 16), (201, 400), (1, 2001), (5, 5), (10**15 - 1, 2 * 10**18)]
    shares = evaluate(
        spark, share(F.col("part"), F.col("whole")), "part long, whole long", rows
    )
    assert shares == [
        Decimal(text) for text in ("0.063", "0.503", "0.000", "1.000", "0.000")
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("int", {"57": 57, "57.0": 57, "-007": -7, "-2147483648": -(2**31)}),
        (
            "int",
            dict.fromkeys(
                ["41.5", "57.00", "n/a", " 5", "5\n", "+5", "2147483648", "٥"]
            ),
        ),
        ("date", {"2024-02-29": date(2024, 2, 29)}),
        (
            "date",
            dict.fromkeys(["2025-02-29", "2025-9-1", "2025-09-01T", "0000-01-01"]),
        ),
        (
            "timestamp_ntz",
            {"2025-09-01T07:00:00.5+02:00": datetime(2025, 9, 1, 7, 0, 0, 500_000)},
        ),
        (
            "timestamp_ntz",
            dict.fromkeys(["2025-09-01T07:00:00", "2025-09-01T24:00:00Z"]),
        ),
    ],
)
def test_parse_cell_requires_exact_format(spark, kind, expected):
    values = evaluate(
        spark, parse_cell(F.col("text"), kind), "text string", zip(expected)
    )
    assert values == list(expected.values())


def test_utc_date_accounts_for_timestamp_offset(spark):
    date_col = utc_date(parse_cell(F.col("text"), "timestamp"))
    rows = [
        ("2024-12-31T23:30:00-02:00",),
        ("2025-01-01T20:00:00Z",),
        ("1969-12-31T23:59:59.5Z",),
    ]
    assert evaluate(spark, date_col, "text string", rows) == [
        date(2025, 1, 1),
        date(2025, 1, 1),
        date(1969, 12, 31),
    ]


def test_weeks_start_on_monday(spark):
    rows = [(date(2025, 9, 7),), (date(2025, 9, 8),)]
    week_starts = evaluate(spark, week_start(F.col("day")), "day date", rows)
    assert week_starts == [date(2025, 9, 1), date(2025, 9, 8)]


def test_arrays_serialize_to_position_keyed_json(spark):
    rows = [(None,), ([],), (["a"],), (["a", None, 'q"'],), (list("abcdefghijk"),)]
    json_strings = evaluate(
        spark, to_position_keyed_json(F.col("v"), first=2), "v array<string>", rows
    )
    assert json_strings[:4] == ["{}", "{}", "{}", '{"2":null,"3":"q\\""}']
    assert json_strings[4].endswith('"9":"i","10":"j","11":"k"}')


def test_strict_parsing_requires_exactly_one_complete_json_value(spark):
    # The malformed inputs are synthetic.
    json_strings = [
        ' {"a": 1}\n',
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
    ]
    json_strings += [
        '{"a": 1}],"x":[1',
        '{"a": 1}],"x":[',
        '{"a": 1}],"values":[',
        '{"a": 1}]}',
    ]
    parsed_col = parse_json_strictly(F.col("text"), "struct<a: int>")["a"]
    assert evaluate(spark, parsed_col, "text string", zip(json_strings)) == [
        1,
        *[None] * 9,
    ]


def test_sorted_distinct_removes_duplicates(spark):
    rows = [([3, 1, 3, 2, 1],), ([],), (None,)]
    assert evaluate(spark, sorted_distinct(F.col("v")), "v array<int>", rows) == [
        [1, 2, 3],
        [],
        None,
    ]
