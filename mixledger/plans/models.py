"""The 17 tables and 3 report views that are rebuilt from the stored tables on every run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.functions.keys import surrogate_key
from mixledger.plans import genres
from mixledger.schemas import STORED_TABLES, Table

STAGING = "staging"
INTERMEDIATE = "intermediate"
PRESENTATION = "presentation"
LAYERS = (STAGING, INTERMEDIATE, PRESENTATION)


@dataclass(frozen=True)
class Model:
    """A derived table: its layer, its input tables and the ``key`` column that is validated.

    A ``stamped`` model is published with the build time as ``table_created_at``, and one with a
    ``day_column`` is partitioned by day. A ``by_playlist`` model can be computed in playlist
    buckets, and a ``bucketed`` one is also written in those buckets for downstream models to reuse.
    """

    name: str
    layer: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: str = "table_id"
    stamped: bool = True
    day_column: str | None = None
    by_playlist: bool = False
    bucketed: bool = False

    def rows(
        self, inputs: Sequence[DataFrame], buckets: int | None = None
    ) -> DataFrame:
        """Apply the model's transformation to its input DataFrames."""
        return (
            self.define(*inputs, buckets=buckets)
            if self.by_playlist
            else self.define(*inputs)
        )


@dataclass(frozen=True)
class Report:
    """A view of a presentation table without its ids, sorted by ``ranked_by`` descending if set."""

    name: str
    model: str
    hidden: tuple[str, ...]
    ranked_by: str | None = None

    def view(self, rows: DataFrame) -> DataFrame:
        """Build the report from its model's rows. Null scores sort first and ids break ties."""
        if self.ranked_by:
            rows = rows.orderBy(F.desc_nulls_first(self.ranked_by), *self.hidden)
        return rows.drop(*self.hidden, "table_created_at")

    def publish(self, rows: DataFrame) -> DataFrame:
        """Register the report as a temporary view under its name, and return it."""
        view = self.view(rows)
        view.createOrReplaceTempView(self.name)
        return view


def stage(table: Table, rows: DataFrame) -> DataFrame:
    """Select a stored table's columns, prepending a surrogate key if it has a composite key."""
    key_columns = [surrogate_key(*table.key)] if len(table.key) > 1 else []
    return rows.select(*key_columns, *table.columns)


def _staging_model(table: Table) -> Model:
    key = "table_id" if len(table.key) > 1 else table.key[0]
    transform = partial(stage, table)
    options = {"stamped": False, "day_column": table.day_column}
    return Model(f"stg_{table.name}", STAGING, transform, (table.name,), key, **options)


def _make_model(
    transform: Callable[..., DataFrame], layer: str, *inputs: str, **options
) -> Model:
    return Model(transform.__name__, layer, transform, inputs, **options)


# Listed in topological order: every model comes after its dependencies.
MODELS = {
    model.name: model
    for model in (
        *map(_staging_model, STORED_TABLES.values()),
        _make_model(
            genres.track_genres_joined,
            INTERMEDIATE,
            "stg_dim_tracks",
            "stg_dim_track_artists",
            "stg_dim_artist_genres",
            by_playlist=True,
            bucketed=True,
        ),
        _make_model(
            genres.track_genres_categorized,
            INTERMEDIATE,
            "track_genres_joined",
            "genre_categories",
            by_playlist=True,
            bucketed=True,
        ),
        _make_model(
            genres.playlist_genre_counts,
            INTERMEDIATE,
            "track_genres_joined",
            "genre_categories",
            by_playlist=True,
        ),
        _make_model(
            genres.playlist_category_rollup, INTERMEDIATE, "playlist_genre_counts"
        ),
        _make_model(
            genres.track_genre_sets,
            INTERMEDIATE,
            "track_genres_categorized",
            key="track_id",
        ),
        _make_model(
            genres.artist_genre_sets,
            INTERMEDIATE,
            "track_genres_categorized",
            key="artist_id",
        ),
        _make_model(
            genres.playlist_genre_share, PRESENTATION, "playlist_category_rollup"
        ),
        _make_model(
            genres.track_summary,
            PRESENTATION,
            "stg_dim_tracks",
            "track_genre_sets",
            key="track_id",
            stamped=False,
        ),
        _make_model(
            genres.artist_summary,
            PRESENTATION,
            "artist_genre_sets",
            "stg_dim_artists",
            key="artist_id",
        ),
    )
}

GENRE_REPORT = Report("playlist_genre_report", "playlist_genre_share", ("table_id",))
TRACK_REPORT = Report(
    "tracks_by_popularity",
    "track_summary",
    ("track_id", "playlist_id"),
    "track_popularity",
)
ARTIST_REPORT = Report(
    "artists_by_popularity",
    "artist_summary",
    ("artist_id", "playlist_id"),
    "artist_popularity",
)
REPORTS = (GENRE_REPORT, TRACK_REPORT, ARTIST_REPORT)


def build_model_plan(
    name: str, tables: Mapping[str, DataFrame], buckets: int | None = None
) -> DataFrame:
    """Build a model as a single lazy plan over ``tables``, reusing any models already in it.

    If the plan both builds and categorizes genre rows and ``buckets`` is not given, the tracks are
    counted eagerly to choose the number of buckets.
    """
    if name in tables or name not in MODELS:
        return tables[name]
    if name == "track_genres_categorized" and "track_genres_joined" not in tables:
        buckets = buckets or genres.estimate_playlist_buckets(
            build_model_plan("stg_dim_tracks", tables)
        )
    model = MODELS[name]
    return model.rows(
        [build_model_plan(source, tables, buckets) for source in model.inputs], buckets
    )
