"""Helpers for measuring a code block's shuffle writes using Spark stage metrics."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import functions as F

from mixledger.session import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def traffic(spark):
    """Yield shuffle write ``bytes`` and ``rows``, populated on exit. Disables auto-broadcast joins."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with settings(spark, NO_BROADCAST):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )


def incompressible_text(kilobytes):
    """Return a string column of hashes derived from ``id`` that resists shuffle compression."""
    hashes = (
        F.sha2(F.concat_ws("-", "id", F.lit(salt)), 512)
        for salt in range(8 * kilobytes)
    )
    return F.concat(*hashes)


def generate_rows(spark, table, count, **columns):
    """Generate ``count`` rows for ``table``, null except for ``columns``, which may reference ``id``."""
    return spark.range(0, count, 1, 2).select(
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in table.types.items()
        )
    )
