"""Generate a small catalog of edge-case test data.

All data is synthetic, including the deliberately malformed JSON and CSV. Only the tables' key
constraints are respected: any other value may be null, extreme or difficult to serialize.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mixledger.schemas import ALL_TABLES, STORED_TABLES, Table

Row = dict[str, Any]

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        " padded ",
        "None",
        "N/A",
        "007",
        "null",
        "\\N",
        "#hash",
        "a,b",
        '"',
        '""',
        'x"y',
    ],
    *[
        "back\\slash\\",
        "tab\there",
        "two\nlines",
        "cr\rlf\r\nend\n",
        "nul\x00,",
        "﻿mark",
    ],
    *["Mix", "mix", "MIX  ", "café", "café", "\U0001f3b5", "～", "long " * 9_000],
]
GENRES = [
    "rock",
    "Rock",
    "rock ",
    "alt rock",
    "pop",
    "b-c",
    "c",
    "",
    "(blank)",
    'lo-fi, "ish"',
]
CATEGORIES = [
    "loud",
    "Loud",
    "soft",
    "",
    "(blank)",
    "(uncategorized)",
    "\U0001f3b8",
    "a\r\nb\nc",
]
NUMBERS = [0, 0, 1, 5, 7, 20, 50, 50, 57, 64, 99, 100, -3, 2**31 - 1, -(2**31)]
ADDED_AT = [
    *[
        "2025-09-03T10:00:00Z",
        "2024-12-31T23:30:00-02:00",
        "2025-09-05T00:10:00.25+02:00",
    ],
    *[
        "1970-01-01T00:00:00Z",
        "unknown",
        "",
        "2025-02-30T00:00:00Z",
        "2025-09-03T10:00:00",
    ],
    *["2025-09-03 10:00:00Z", "2025-09-03T24:00:00Z", "2025-09-03T10:00:00Z\n"],
]
MALFORMED_CELLS = [
    "41.5",
    "n/a",
    " 5",
    "5\n",
    "+5",
    "1e2",
    "2147483648",
    "2025-02-30",
    "2025-9-1",
    "",
]
FIRST_DAY = date(2025, 9, 1)


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.playlists = [f"p{n}" for n in range(7)] + ["P0"]
        self.tracks = [f"t{n}" for n in range(30)]
        self.artists = [f"a{n}" for n in range(22)] + ["a", "a-b"]

    def pick(self, values: Sequence[Any], nulls: float = 0.12) -> Any:
        return None if self.random.random() < nulls else self.random.choice(values)

    def maybe(self, value: Any) -> Any:
        return self.pick([value], nulls=0.07)

    def some(self, factory: Callable[[], Any], max_items: int) -> list[Any] | None:
        return self.maybe([factory() for _ in range(self.random.randint(0, max_items))])

    def day(self, num_days: int = 16) -> date:
        return FIRST_DAY + timedelta(self.random.randrange(num_days))

    def moment(self) -> datetime:
        offset = timedelta(
            minutes=self.random.randrange(9), microseconds=self.pick([0, 1], 0)
        )
        return datetime(2025, 9, self.random.randint(1, 3), 7) + offset

    def artist_id(self) -> str | None:
        return self.pick(self.artists + ["a0"] * 8)

    def credit(self) -> Row | None:
        return self.maybe(
            {"id": self.artist_id(), "name": self.pick(EDGE_CASE_STRINGS[:-1])}
        )

    def item(self) -> Row | None:
        album = {
            "id": self.pick(["x", "y"]),
            "name": "LP",
            "artists": self.some(self.credit, 3),
        }
        track = {
            "id": self.pick(self.tracks[:11] + ["new1", "new2"]),
            "name": self.pick(EDGE_CASE_STRINGS[:-1]),
            "popularity": self.pick(NUMBERS),
            "external_urls": self.maybe({"web": self.pick(EDGE_CASE_STRINGS[:-1])}),
            "album": self.maybe(album),
        }
        return self.maybe({"added_at": self.pick(ADDED_AT), "track": self.maybe(track)})

    def artist(self) -> Row | None:
        entry = {
            "id": self.artist_id(),
            "name": self.pick(["Ash", "Ash", "Ash", "", 'A,"sh']),
            "popularity": self.pick(NUMBERS),
            "genres": self.some(lambda: self.pick(GENRES), self.pick([1, 3, 12], 0)),
            "followers": self.maybe({"total": self.pick(NUMBERS)}),
            "external_urls": self.maybe({"web": self.pick(EDGE_CASE_STRINGS[:-1])}),
        }
        return self.maybe(entry)

    def page(self, max_items: int) -> Row:
        total = self.pick([-1, 0, 3, 4, 5, 9])
        limit = self.pick([0, 4, 4, 100])
        return {
            "total": total,
            "limit": limit,
            "items": self.some(self.item, max_items),
        }

    def playlist(self, max_items: int) -> Row:
        return {
            "name": self.pick(EDGE_CASE_STRINGS[:-1]),
            "description": self.pick(EDGE_CASE_STRINGS),
            "owner": self.maybe({"id": self.pick(["o1", "o2"])}),
            "followers": self.maybe({"total": self.pick(NUMBERS)}),
            "external_urls": self.maybe({"web": self.pick(EDGE_CASE_STRINGS)}),
            "tracks": self.maybe(self.page(max_items)),
        }

    def run(self, num_days: int) -> Row:
        return {"playlist_id": self.pick(self.playlists, 0), "ds": self.day(num_days)}

    def snapshot(self) -> Row:
        artists = self.some(self.artist, 12)
        return {
            **self.run(5),
            "ts": self.moment(),
            **self.playlist(24),
            "artists": artists,
        }

    def response(self) -> Row:
        kind = self.pick(
            ["playlist", "playlist", "page", "page", "artists", "artists", "other"], 0
        )
        payloads = {"playlist": self.playlist(4), "page": self.page(4)}
        payload = payloads.get(kind, {"artists": self.some(self.artist, 4)})
        body = json.dumps(
            payload, indent=self.pick([1], 0.7), ensure_ascii=self.pick([True], 0.5)
        )
        malformed = [
            None,
            "",
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            "<html>",
            "{}",
            "null",
        ]
        return {
            **self.run(3),
            "kind": kind,
            "seq": self.pick(
                [0, 1, 1, 2, 2, 3] if kind == "page" else [0, 0, 0, 0, 1, -1], 0
            ),
            "fetched_at": self.moment(),
            "status": self.pick([200] * 8 + [429, 500], 0),
            "retry_after": self.pick([1, 30], 0.5),
            "body": body if self.random.random() < 0.8 else self.pick(malformed, 0),
        }

    def value(self, table: Table, column: str) -> Any:
        null_rate = 0 if column in table.key else 0.12
        genres = json.dumps(
            dict(enumerate(self.some(lambda: self.pick(GENRES), 3) or [], 1))
        )
        extra_artists = json.dumps(
            {"2": self.maybe({"track_artist_id": self.artist_id()})}
        )
        values_by_column = {
            "playlist_id": self.playlists + ["p0"] * 3,
            "track_id": self.tracks,
            "artist_id": (
                self.artists[6:] if table.name == "dim_artist_genres" else self.artists
            ),
            "track_artist_id": self.artists + ["a7"] * 10,
            "artist_genre": GENRES,
            "track_genre": GENRES,
            "genre_category": CATEGORIES,
            "playlist_name": EDGE_CASE_STRINGS[:4],
            "playlist_owner_id": ["o1", "o2", ""],
            "track_name": ["Mix", "mix", " MIX\t", "\n", "other", " mix"],
            "track_album_id": ["x", "y", "z"],
            "artist_genres": [genres, genres, genres[:-1], genres + "x"],
            "track_additional_artists": [
                "{}",
                extra_artists,
                extra_artists,
                extra_artists[:-2],
            ],
        }
        utc_ts = datetime(
            2025, 9, self.random.randint(1, 28), self.pick([0, 12, 23], 0), tzinfo=UTC
        )
        values_by_type = {
            "string": EDGE_CASE_STRINGS,
            "int": NUMBERS,
            "date": [self.day()],
            "timestamp": [utc_ts, utc_ts, utc_ts, datetime(1970, 1, 1, tzinfo=UTC)],
            "timestamp_ntz": [self.moment()],
        }
        return self.pick(
            values_by_column.get(column) or values_by_type[table.types[column]],
            null_rate,
        )

    def stored_row(self, table: Table) -> Row:
        return {column: self.value(table, column) for column in table.columns}

    def cell(self, value: Any) -> str:
        if self.random.random() < 0.03:
            value = self.pick(MALFORMED_CELLS + ADDED_AT, 0)
        elif isinstance(value, datetime):
            value = value.replace(tzinfo=None).isoformat() + self.pick(
                ["Z", "+02:00", "-09:30"], 0
            )
        elif isinstance(value, int):
            value = f"{value}{self.pick(['', '', '.0'], 0)}"
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    def extract_line(self) -> Row:
        table = self.pick(list(STORED_TABLES.values()), 0)
        line = ",".join(map(self.cell, self.stored_row(table).values()))
        malformed = [
            "",
            line + ",",
            line + '"',
            '"' + line,
            line + "\n",
            line.partition(",")[2],
        ]
        return {
            "table_name": self.pick(
                [table.name] * 60 + ["", table.name.upper(), "../x"], 0
            ),
            **self.run(3),
            "ts": self.moment(),
            "line_no": self.random.randint(1, 4),
            "line": line if self.random.random() < 0.92 else self.pick(malformed, 0),
        }

    def rows(self, table: Table, factory: Callable[[], Row], count: int) -> list[Row]:
        rows = [factory() for _ in range(count)]
        if table.key:
            rows = list(
                {tuple(row[name] for name in table.key): row for row in rows}.values()
            )
        if table.name not in STORED_TABLES:
            rows += self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _DataGenerator(seed)
    staging_specs = {
        "api_responses": (generator.response, 500),
        "snapshots": (generator.snapshot, 70),
        "extract_lines": (generator.extract_line, 500),
    }
    row_counts = {
        "dim_playlists": 9,
        "dim_tracks": 60,
        "dim_artists": 40,
        "dim_artist_genres": 30,
    }
    tables = {}
    for name, table in ALL_TABLES.items():
        count = row_counts.get(name, 150 if table.day_column else 50)
        factory, count = staging_specs.get(
            name, (lambda table=table: generator.stored_row(table), count)
        )
        tables[name] = generator.rows(table, factory, count)
    return tables


def to_arrow_table(table: Table, rows: Sequence[Row]) -> pa.Table:
    """Build an Arrow table with the declared schema. Missing columns and fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def write_tables(data_dir: Path, tables: dict[str, list[Row]]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table in ALL_TABLES.items():
        pq.write_table(
            to_arrow_table(table, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
