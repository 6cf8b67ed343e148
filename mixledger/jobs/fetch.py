"""Stage 1: land each complete run's responses as a playlist document and an artist document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import repartition_small_input
from mixledger.plans.responses import (
    assemble_snapshots,
    summarize_landing,
    deduplicate_responses,
    parse_responses,
    filter_usable_responses,
)
from mixledger.runtime import materialized, run_concurrently
from mixledger.sources.warehouse import Warehouse


def land_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Archive runs with no missing requests and return a completeness summary for every run.

    Unusable responses never fail the job; they are written to ``audit/unusable_responses``.
    """
    parsed_df = materialized(parse_responses(repartition_small_input(responses)))
    unusable_df = parsed_df.filter(F.col("problem").isNotNull()).drop("body").distinct()

    def land_complete_runs() -> DataFrame:
        snapshots = materialized(
            assemble_snapshots(
                deduplicate_responses(filter_usable_responses(parsed_df))
            )
        )
        warehouse.documents.land(snapshots.filter(F.col("missing_requests") == 0))
        return snapshots

    results = run_concurrently(
        warehouse.spark,
        {
            "runs": land_complete_runs,
            "audit": lambda: warehouse.publish(
                "audit", "unusable_responses", unusable_df
            ),
        },
    )
    return summarize_landing(responses, results["runs"])
