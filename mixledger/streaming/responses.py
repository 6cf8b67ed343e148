"""Streaming jobs that process incoming API responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import collect_distinct_dates
from mixledger.operators.skew import filter_by_values
from mixledger.plans.responses import (
    USABLE_RESPONSES,
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    assemble_playlists,
    is_playlist_page,
    deduplicate_responses,
    parse_responses,
    filter_usable_responses,
)
from mixledger.runtime import materialized
from mixledger.schemas import API_RESPONSES, RUN_KEY, Table
from mixledger.sources.archive import JSON_LINES, PLAYLIST_DOCUMENTS
from mixledger.sources.warehouse import Warehouse
from mixledger.streaming.job import StreamJob

HEALTH_WINDOWS = Table(
    "windows",
    {
        "window_start": "timestamp_ntz",
        "responses": "bigint",
        "rate_limited": "bigint",
        "other_failures": "bigint",
        "max_retry_after": "int",
    },
    key=("window_start",),
)
SEEN_RESPONSES = Table(
    "seen",
    {name: dtype for name, dtype in API_RESPONSES.types.items() if name != "body"}
    | {"fetched_on": "date", "window": "string"},
    key=("window", "fetched_on", *API_RESPONSES.key),
    day_column="fetched_on",
)
PAGES = replace(USABLE_RESPONSES, key=API_RESPONSES.key)
COMPLETE_PLAYLISTS = PLAYLIST_DOCUMENTS.extended({"completed_at": "timestamp_ntz"})


class ResponseHealth(StreamJob):
    """Maintains ``windows``: response, rate limit and other failure counts per five-minute window.

    Responses are stored by date and window in a table rather than the state store, and each
    micro-batch recomputes the affected windows. Duplicates count once, however late they arrive.
    """

    name = "response_health"
    source = API_RESPONSES

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._seen = self._own_table(SEEN_RESPONSES, {"status": "int"})
        self.windows = self._own_groups(HEALTH_WINDOWS, HEALTH_WINDOWS.key)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *API_RESPONSES.key,
            "status",
            "retry_after",
            F.col("fetched_at").cast("date").alias("fetched_on"),
            F.window("fetched_at", "5 minutes")["start"].cast("string").alias("window"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_df)
        responses_df = self._seen.read(collect_distinct_dates(batch_df, "fetched_on"))
        is_rate_limited = F.col("status") == HTTP_TOO_MANY_REQUESTS
        window_start = F.col("window").cast("timestamp_ntz").alias("window_start")
        metrics_df = (
            filter_by_values(responses_df, batch_df, "window")
            .groupBy(window_start)
            .agg(
                F.count("*").alias("responses"),
                F.count_if(is_rate_limited).alias("rate_limited"),
                F.count_if(~is_rate_limited & (F.col("status") != HTTP_OK)).alias(
                    "other_failures"
                ),
                F.max(F.when(is_rate_limited, F.col("retry_after"))).alias(
                    "max_retry_after"
                ),
            )
        )
        self.windows.replace(batch_df.select(window_start), metrics_df, batch_id)


class PageAssembly(StreamJob):
    """Maintains ``playlists``: the JSON document of every run whose pages have all arrived.

    Pages are staged in a date-partitioned table, and each micro-batch assembles only the affected
    runs. A newer response replaces the document, or deletes it if pages are now missing.
    """

    name = "page_assembly"
    source = API_RESPONSES

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._pages = self._own_table(PAGES, {"fetched_at": "timestamp_ntz"})
        self.playlists = self._own_groups(COMPLETE_PLAYLISTS, RUN_KEY, JSON_LINES)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_usable_responses(
            parse_responses(stream_df.filter(is_playlist_page()))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._pages.append(batch_df)
        playlist_pages_df = filter_by_values(
            self._pages.read(collect_distinct_dates(batch_df)), batch_df, "playlist_id"
        )
        run_pages_df = playlist_pages_df.join(
            batch_df.select(*RUN_KEY).distinct(), list(RUN_KEY), "left_semi"
        )
        assembled_df = assemble_playlists(
            materialized(deduplicate_responses(run_pages_df))
        )
        self.playlists.replace(
            batch_df, assembled_df.filter(F.col("missing_pages") == 0), batch_id
        )
