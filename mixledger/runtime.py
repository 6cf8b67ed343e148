"""Utilities for shared scratch storage, lineage truncation and concurrent Spark jobs.

Intermediate results are stored in the directory configured by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any, ParamSpec, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")
Arguments = ParamSpec("Arguments")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp one."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mixledger-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/mixledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so it can be reused without recomputation."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and supports column
    pruning, which iterative algorithms and join inputs need.
    """
    spark = rows.sparkSession
    step_dir = _step_folder.get()
    path = (
        f"{step_dir}/{uuid.uuid4().hex}"
        if step_dir
        else new_scratch_path(spark, "step")
    )
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the ``with`` block on exit.

    The tables are written to a new directory dedicated to the block, and only that is deleted.
    """
    step_dir = new_scratch_path(spark, "steps")
    token = _step_folder.set(step_dir)
    try:
        yield
    finally:
        _step_folder.reset(token)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(step_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def keeps_only_result(
    steps: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(steps)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with passing_steps(SparkSession.active()):
            return caller_context.run(materialized, steps(*args, **kwargs))

    return wrapper


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    tasks = {index: partial(materialized, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, tasks).values())


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialized(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def job_pool(spark: SparkSession, max_workers: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark work to a thread pool, and wait for all tasks on exit."""
    with ThreadPoolExecutor(max(max_workers, 1)) as pool:
        yield lambda task, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(task), *args
        )


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark jobs concurrently, wait for all, and raise the first failure."""
    with job_pool(spark, len(tasks)) as submit:
        futures = {name: submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they are shipped with the tasks that call them.

    Executors then need only Spark's own Python packages, not this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
