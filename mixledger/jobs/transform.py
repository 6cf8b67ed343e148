"""Stage 4: reload the lookup, rebuild all models, publish reports and run data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mixledger.operators.frames import create_literal_df, union_by_name
from mixledger.plans.checks import CHECK_RESULTS_SCHEMA, run_checks
from mixledger.plans.genres import estimate_playlist_buckets
from mixledger.plans.models import LAYERS, MODELS, PRESENTATION, REPORTS, STAGING, Model
from mixledger.runtime import job_pool
from mixledger.schemas import GENRE_CATEGORIES
from mixledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Build:
    """The published outputs of a build, read back from storage."""

    models: Mapping[str, DataFrame]
    reports: Mapping[str, DataFrame]
    checks: DataFrame

    def row_counts(self) -> DataFrame:
        """Return the row count of each table and view."""
        published = [
            *[(name, "table", df) for name, df in self.models.items()],
            *[(name, "view", df) for name, df in self.reports.items()],
        ]
        return union_by_name(
            df.agg(
                F.lit(name).alias("model"),
                F.lit(materialization).alias("stored_as"),
                F.count("*").alias("row_count"),
            )
            for name, materialization, df in published
        )


def reload_lookup(lookup: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the genre lookup and return the new table."""
    table = warehouse.table(GENRE_CATEGORIES.name)
    table.write(lookup)
    return table.read()


def publish_models(
    warehouse: Warehouse, models: Collection[Model], built_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Write each model as soon as its upstream models have been written."""
    with job_pool(warehouse.spark, len(models)) as submit:
        futures = _submit_models(submit, warehouse, models, built_at, {})
    return {name: future.result() for name, future in futures.items()}


def _submit_models(
    submit: Callable[..., Future],
    warehouse: Warehouse,
    models: Collection[Model],
    built_at: datetime | None,
    upstream_futures: Mapping[str, Future[DataFrame]],
) -> dict[str, Future[DataFrame]]:
    """Submit one job per model and return their futures merged with ``upstream_futures``.

    Each job waits only for its own inputs.
    """
    build_timestamp = F.lit(built_at or datetime.now(UTC))
    futures = dict(upstream_futures)

    def resolve_input(name: str) -> DataFrame:
        return futures[name].result() if name in futures else warehouse[name]

    @cache
    def get_num_buckets() -> int | None:
        return estimate_playlist_buckets(resolve_input("stg_dim_tracks"))

    def publish(model: Model) -> DataFrame:
        inputs = [resolve_input(name) for name in model.inputs]
        if day_column := model.day_column:
            # Rebalance and sort by day up front to avoid shuffling or sorting surrogate keys.
            inputs = [
                df.hint("rebalance", day_column).sortWithinPartitions(day_column)
                for df in inputs
            ]
        num_buckets = get_num_buckets() if model.by_playlist else None
        model_df = model.rows(inputs, num_buckets)
        if model.stamped:
            model_df = model_df.withColumn("table_created_at", build_timestamp)
        if num_buckets and model.bucketed:
            return warehouse.publish_in_buckets(
                model.layer, model.name, model_df, "playlist_id", num_buckets
            )
        return warehouse.publish(
            model.layer, model.name, model_df, day_column, rebalance=False
        )

    for model in models:
        futures[model.name] = submit(publish, model)
    return futures


def build_and_test(
    lookup: DataFrame, warehouse: Warehouse, built_at: datetime | None = None
) -> Build:
    """Rebuild all models and reports and run the data quality checks.

    Each layer is checked as soon as it is published, while the next is being built. Failed checks
    do not trigger a rollback; results are written to ``audit/checks``.
    """

    def check_layer(layer: str) -> list[Row]:
        published = {
            m.name: futures[m.name].result()
            for m in MODELS.values()
            if m.layer == layer
        }
        return run_checks(
            warehouse if layer == STAGING else {}, published, written=True
        ).collect()

    with job_pool(warehouse.spark, 1 + len(MODELS) + len(LAYERS)) as submit:
        lookup_futures = {
            GENRE_CATEGORIES.name: submit(reload_lookup, lookup, warehouse)
        }
        futures = _submit_models(
            submit, warehouse, MODELS.values(), built_at, lookup_futures
        )
        check_futures = [submit(check_layer, layer) for layer in LAYERS]
        models = {name: futures[name].result() for name in MODELS}
        reports = {
            report.name: report.publish(models[report.model]) for report in REPORTS
        }
    results = [row for future in check_futures for row in future.result()]
    checks = create_literal_df(warehouse.spark, results, CHECK_RESULTS_SCHEMA).coalesce(
        1
    )
    return Build(models, reports, warehouse.publish("audit", "checks", checks))


def register_reports(warehouse: Warehouse, database: str) -> None:
    """Create or replace catalog views over the latest build, for other sessions and tools."""
    for report in REPORTS:
        path = warehouse.published_path(PRESENTATION, report.model).replace("`", "``")
        columns = report.view(warehouse.published(PRESENTATION, report.model)).columns
        order_by = [f"{report.ranked_by} DESC NULLS FIRST", *report.hidden]
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{report.name} AS "
            f"SELECT {', '.join(columns)} FROM parquet.`{path}`"
            + (f" ORDER BY {', '.join(order_by)}" if report.ranked_by else "")
        )
