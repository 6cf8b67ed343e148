"""Assemble playlist and artist documents from logged API responses.

A run requests its playlist (kind ``playlist``, which includes the first page of items), each
subsequent ``page``, and its ``artists`` in batches of 50. Any request may have retries, duplicate
responses or no response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.functions.documents import parse_json_objects, parse_json_strictly
from mixledger.functions.lists import (
    bind_once,
    distinct_non_null,
    prevent_inlining,
    length_or_zero,
    coalesce_to_empty,
)
from mixledger.operators.frames import filter_non_null_keys
from mixledger.operators.merge import last_per_key
from mixledger.plans.snapshots import (
    ARTISTS_PER_REQUEST,
    artist_request_batches,
    extract_album_artist_ids,
)
from mixledger.schemas import (
    API_RESPONSES,
    ARTISTS_TYPE,
    ITEMS_TYPE,
    PLAYLIST_FIELDS,
    REQUEST_KEY,
    RUN_KEY,
    Table,
)

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

_PAGES_PER_CHUNK = 4_096
_BODY_FIELDS = {**PLAYLIST_FIELDS, "items": ITEMS_TYPE, "artists": ARTISTS_TYPE}
_BODY_SCHEMA = (
    "struct<"
    + ", ".join(f"{name}: {data_type}" for name, data_type in _BODY_FIELDS.items())
    + ">"
)

# The latest usable response for each request, with the timestamp of its first usable response.
USABLE_RESPONSES = Table(
    "answers",
    {
        **{name: API_RESPONSES.types[name] for name in API_RESPONSES.key},
        "body": _BODY_SCHEMA,
        "first_answered_at": "timestamp_ntz",
    },
    key=REQUEST_KEY,
    day_column="ds",
)


def summarize_response_statuses(responses: DataFrame) -> DataFrame:
    """Count responses by day, kind and outcome, with the maximum rate-limit ``retry_after``."""
    is_rate_limited = F.col("status") == HTTP_TOO_MANY_REQUESTS
    outcome = F.when(F.col("status") == HTTP_OK, "success").when(
        is_rate_limited, "rate_limited"
    )
    return (
        responses.drop("body")
        .distinct()
        .groupBy("ds", "kind", outcome.otherwise("warning").alias("outcome"))
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("playlist_id").alias("playlists"),
            F.max(F.when(is_rate_limited, F.col("retry_after"))).alias(
                "max_retry_after"
            ),
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse response bodies. ``problem`` is the reason a response is unusable, or null if usable."""
    is_success = F.col("status") == HTTP_OK
    body = F.when(is_success, _parse_body(F.col("body")))
    parsed_df = responses.select(
        *API_RESPONSES.key, "status", prevent_inlining(body).alias("body")
    )
    problem = (
        F.when(~is_success, "http_error")
        .when(F.col("body").isNull(), "unreadable_body")
        .when(~_has_expected_list(F.col("body")), "missing_list")
    )
    return parsed_df.withColumn("problem", problem)


def _has_expected_list(body: Column) -> Column:
    kind = F.col("kind")
    return (
        ((kind == "playlist") & body["tracks"]["items"].isNotNull())
        | ((kind == "page") & body["items"].isNotNull())
        | ((kind == "artists") & body["artists"].isNotNull())
    )


def _parse_body(text: Column) -> Column:
    """Parse a JSON response body, falling back to parsing its arrays element by element.

    The fallback is needed because Spark nulls the whole array if any element is not an object.
    """

    def parse_elements(variant_body: Column) -> Column:
        return (
            variant_body.withField(
                "tracks.items",
                parse_json_objects(variant_body["tracks"]["items"], ITEMS_TYPE),
            )
            .withField("items", parse_json_objects(variant_body["items"], ITEMS_TYPE))
            .withField(
                "artists", parse_json_objects(variant_body["artists"], ARTISTS_TYPE)
            )
        )

    variant_schema = _BODY_SCHEMA.replace(ITEMS_TYPE, "array<variant>").replace(
        ARTISTS_TYPE, "array<variant>"
    )
    fallback_body = bind_once(parse_json_strictly(text, variant_schema), parse_elements)
    typed_body = parse_json_strictly(text, _BODY_SCHEMA)
    return F.coalesce(
        bind_once(typed_body, lambda body: F.when(_has_expected_list(body), body)),
        fallback_body,
    )


def filter_usable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that have no errors, in the ``USABLE_RESPONSES`` schema."""
    usable_df = parsed_df.filter(F.col("problem").isNull())
    return usable_df.withColumn("first_answered_at", F.col("fetched_at")).select(
        *USABLE_RESPONSES.columns
    )


def deduplicate_responses(usable_df: DataFrame) -> DataFrame:
    """Keep the latest response per request. The input may mix earlier output with new responses."""
    earliest = F.min("first_answered_at").alias("earliest")
    latest_df = last_per_key(
        filter_non_null_keys(usable_df, REQUEST_KEY),
        REQUEST_KEY,
        ["fetched_at"],
        earliest,
    )
    return latest_df.withColumn("first_answered_at", F.col("earliest")).drop("earliest")


def get_latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Parse raw responses and return the latest usable one for each request."""
    return deduplicate_responses(filter_usable_responses(parse_responses(responses)))


def _is_first_page() -> Column:
    return (F.col("kind") == "playlist") & (F.col("seq") == 0)


def _is_subsequent_page() -> Column:
    return (F.col("kind") == "page") & (F.col("seq") > 0)


def is_playlist_page() -> Column:
    """Return a predicate matching requests for a page of playlist items."""
    return _is_first_page() | _is_subsequent_page()


def _concat_in_seq_order(entries: Column) -> Column:
    """Return an aggregate that concatenates the arrays of a run's responses in ``seq`` order."""
    parts = F.sort_array(F.collect_list(F.struct("seq", entries.alias("entries"))))
    return F.flatten(parts.getField("entries"))


def _compute_page_counts(usable_df: DataFrame) -> DataFrame:
    """Compute the page size and total page count for each run that has a first page."""
    total = F.col("body.tracks.total")
    limit = F.col("body.tracks.limit")
    page_count = (
        F.when((total > 0) & (limit > 0), F.ceil(total / limit))
        .otherwise(1)
        .cast("int")
    )
    # Filtering on the computed column keeps the filter above the shuffle of ``usable_df``, so other
    # consumers can reuse it. A filter on the request would be pushed down and reparse the bodies.
    pages_needed = F.when(_is_first_page(), page_count).alias("pages_needed")
    return usable_df.select(*RUN_KEY, limit.alias("page_size"), pages_needed).dropna(
        subset="pages_needed"
    )


def _find_pending_requests(required_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return required requests that lack a usable response, with ``attempts`` and ``last_status``."""
    join_keys = [*RUN_KEY, "seq"]
    attempts_df = (
        parse_responses(responses)
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("fetched_at").alias("attempts"),
            F.max_by("status", "fetched_at").alias("last_status"),
            F.bool_or(F.col("problem").isNull()).alias("answered"),
        )
    )
    joined_df = required_df.join(attempts_df, join_keys, "left").fillna(
        {"attempts": 0, "answered": False}
    )
    return joined_df.filter(~F.col("answered")).drop("answered")


def find_missing_pages(responses: DataFrame) -> DataFrame:
    """Return each run's missing pages, with their attempt count and last HTTP status."""
    pagination = F.struct(
        F.struct("body.tracks.total", "body.tracks.limit").alias("tracks")
    )
    first_pages = filter_usable_responses(
        parse_responses(responses.filter(_is_first_page()))
    )
    # Generate page numbers in chunks so that an implausibly large total cannot create a huge array.
    last_page = F.col("pages_needed") - 1
    chunk_starts = F.when(
        last_page > 0, F.sequence(F.lit(1), last_page, F.lit(_PAGES_PER_CHUNK))
    )
    chunk_end_offset = F.least(last_page - F.col("first"), F.lit(_PAGES_PER_CHUNK - 1))
    required_df = (
        _compute_page_counts(
            deduplicate_responses(first_pages.withColumn("body", pagination))
        )
        .withColumn("first", F.explode(chunk_starts))
        .withColumn(
            "seq", F.explode(F.sequence("first", F.col("first") + chunk_end_offset))
        )
        .select(
            *RUN_KEY, "seq", (F.col("seq") * F.col("page_size")).alias("page_offset")
        )
    )
    return _find_pending_requests(required_df, responses.filter(_is_subsequent_page()))


def find_missing_artist_requests(responses: DataFrame) -> DataFrame:
    """Return the pending artist requests and their artist ids for runs with no missing pages."""
    complete_playlists = assemble_playlists(
        get_latest_usable_responses(responses)
    ).filter(F.col("missing_pages") == 0)
    required_df = artist_request_batches(complete_playlists).withColumnRenamed(
        "batch_no", "seq"
    )
    return _find_pending_requests(
        required_df, responses.filter(F.col("kind") == "artists")
    )


def assemble_playlists(usable_df: DataFrame) -> DataFrame:
    """Assemble one playlist document per run that has a first page, with items in page order.

    Retries and out-of-range pages are removed before aggregation, so each group is exactly one
    document. ``missing_pages`` is the number of pages without a usable response, and
    ``completed_at`` is the maximum ``first_answered_at`` of the pages used.
    """
    page_responses = usable_df.filter(is_playlist_page())
    is_in_range = F.col("seq") < F.col("pages_needed")
    pages = page_responses.join(
        _compute_page_counts(page_responses), list(RUN_KEY)
    ).filter(is_in_range)
    items = F.when(_is_first_page(), F.col("body.tracks.items")).otherwise(
        F.col("body.items")
    )
    metadata = F.col("body").dropFields("items", "artists", "tracks.items")
    runs = pages.groupBy(*RUN_KEY, "pages_needed").agg(
        F.max(F.when(_is_first_page(), F.col("fetched_at"))).alias("ts"),
        F.any_value(F.when(_is_first_page(), metadata), True).alias("heading"),
        _concat_in_seq_order(items).alias("items"),
        F.count("*").cast("int").alias("requests"),
        F.max("first_answered_at").alias("completed_at"),
    )
    tracks = F.struct(
        "heading.tracks.total",
        "heading.tracks.limit",
        F.lit(None).cast("int").alias("offset"),
        F.lit(None).cast("string").alias("next"),
        F.col("requests").alias("total_number_of_requests"),
        "items",
    )
    return runs.select(
        *RUN_KEY,
        "ts",
        *[f"heading.{name}" for name in PLAYLIST_FIELDS if name != "tracks"],
        tracks.alias("tracks"),
        (F.col("pages_needed") - F.col("requests")).alias("missing_pages"),
        "completed_at",
    )


def assemble_snapshots(usable_df: DataFrame) -> DataFrame:
    """Assemble playlist and artist documents, with ``missing_requests``, per run with a first page."""
    artist_count = F.array_size(distinct_non_null(extract_album_artist_ids()))
    playlists = assemble_playlists(usable_df).withColumn(
        "batches_needed", F.ceil(artist_count / ARTISTS_PER_REQUEST).cast("int")
    )
    artists = (
        usable_df.filter(F.col("kind") == "artists")
        .join(playlists.select(*RUN_KEY, "batches_needed"), list(RUN_KEY))
        .filter(F.col("seq").between(0, F.col("batches_needed") - 1))
        .groupBy(*RUN_KEY)
        .agg(
            _concat_in_seq_order(F.col("body.artists")).alias("artists"),
            F.count("*").cast("int").alias("artist_requests"),
        )
    )
    missing_requests = (
        F.col("missing_pages") + F.col("batches_needed") - F.col("artist_requests")
    )
    return (
        playlists.join(artists, list(RUN_KEY), "left")
        .fillna({"artist_requests": 0})
        .withColumns(
            {
                "artists": coalesce_to_empty(F.col("artists")),
                "missing_requests": missing_requests,
            }
        )
        .drop("missing_pages", "batches_needed", "completed_at")
    )


def summarize_landing(responses: DataFrame, assembled_df: DataFrame) -> DataFrame:
    """Summarize completeness per run. A run without a first page reports one missing request."""
    counts = assembled_df.select(
        *RUN_KEY,
        F.col("tracks.total_number_of_requests").alias("page_requests"),
        "artist_requests",
        length_or_zero(F.col("tracks.items.added_at")).alias("item_count"),
        length_or_zero(F.col("artists.id")).alias("artist_count"),
        "missing_requests",
    )
    runs = responses.select(*RUN_KEY).distinct().join(counts, list(RUN_KEY), "left")
    filled_df = runs.fillna({"missing_requests": 1}).fillna(0)
    return filled_df.withColumn("landed", F.col("missing_requests") == 0)


def explode_artist_entries(usable_df: DataFrame) -> DataFrame:
    """Explode artist responses into one row per entry, numbered consecutively within each run."""
    batches = usable_df.filter(F.col("kind") == "artists").select(
        *REQUEST_KEY, "body.artists"
    )
    # Window over the array lengths only, so a run's arrays are not shuffled into a single task.
    run_window = Window.partitionBy(*RUN_KEY)
    length = F.col("length")
    offsets = batches.select(
        *REQUEST_KEY, F.array_size("artists").alias("length")
    ).select(
        *REQUEST_KEY,
        (F.sum(length).over(run_window.orderBy("seq")) - length).alias("earlier"),
        F.count("*").over(run_window).cast("int").alias("requests"),
    )
    batches_with_offsets = batches.join(offsets, list(REQUEST_KEY))
    return batches_with_offsets.select(
        "*", F.posexplode("artists").alias("index", "artist")
    ).select(
        *RUN_KEY,
        (F.col("earlier") + F.col("index") + 1).cast("int").alias("artist_position"),
        "seq",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
        F.col("artist.popularity").alias("artist_popularity"),
        F.col("artist.followers.total").alias("artist_total_followers"),
        F.col("requests").alias("total_number_of_requests"),
    )
