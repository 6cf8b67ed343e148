"""Helpers for building synthetic test rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mixledger.schemas import Table
from tests.awkward_data import Row, to_arrow_table


def day(number: int) -> date:
    return date(2025, 9, number)


def moment(number: int, hour: int = 7, minute: int = 0) -> datetime:
    return datetime(2025, 9, number, hour, minute)


def item(track_id: str | None, *artist_ids: str, popularity: int | None = None) -> Row:
    artists = [{"id": artist_id, "name": artist_id.title()} for artist_id in artist_ids]
    name = track_id and track_id.title()
    track = {
        "id": track_id,
        "name": name,
        "popularity": popularity,
        "album": {"artists": artists},
    }
    return {"track": track}


def artist(artist_id: str, *genres: str, popularity: int | None = None) -> Row:
    return {
        "id": artist_id,
        "name": artist_id.title(),
        "genres": genres,
        "popularity": popularity,
    }


def snapshot(
    playlist_id: str,
    number: int,
    items: Sequence[Row],
    artists: Sequence[Row] = (),
    hour: int = 7,
) -> Row:
    return {
        "playlist_id": playlist_id,
        "ds": day(number),
        "ts": moment(number, hour),
        "name": playlist_id.title(),
        "tracks": {"total": len(items), "items": items},
        "artists": artists,
    }


def response(kind: str, seq: int, body: Any, minute: int = 0, status: int = 200) -> Row:
    return {
        "playlist_id": "mix",
        "ds": day(1),
        "kind": kind,
        "seq": seq,
        "fetched_at": moment(1, minute=minute),
        "status": status,
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def make_first_page(
    total: int, limit: int, items: Sequence[Row], minute: int = 0
) -> Row:
    tracks = {
        "total": total,
        "limit": limit,
        "offset": 0,
        "next": "more",
        "items": items,
    }
    return response("playlist", 0, {"name": "Mix", "tracks": tracks}, minute)


def make_record(table_name: str, line: str, number: int = 1, line_no: int = 1) -> Row:
    return {
        "table_name": table_name,
        "playlist_id": "mix",
        "ds": day(number),
        "ts": moment(number),
        "line_no": line_no,
        "line": line,
    }


def make_df(spark: SparkSession, table: Table, rows: Sequence[Row]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def get_file_mtimes(root: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }
