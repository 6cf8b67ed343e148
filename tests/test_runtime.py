"""Test scratch space management and concurrent job execution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from mixledger.runtime import (
    materialize_all,
    keeps_only_result,
    materialized,
    new_scratch_path,
    get_shared_folder,
    run_concurrently,
)


def make_stub_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith(
        "hdfs:///shared/mixledger/step-"
    )
    assert new_scratch_path(session, "step") != new_scratch_path(session, "step")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master))


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    df = materialized(spark.range(3))
    assert df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_task_failure_is_raised_after_other_tasks_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"bad": lambda: 1 / 0, "good": lambda: finished.append(True)}
        )
    assert finished


def test_cleanup_removes_intermediate_tables_and_keeps_inputs_and_results(spark):
    intermediate_files = []

    @keeps_only_result
    def duplicate_rows(df):
        left_df, right_df = materialize_all(df, df)
        intermediate_files.extend(left_df.inputFiles() + right_df.inputFiles())
        return left_df.union(right_df)

    input_df = materialized(spark.range(3))
    assert duplicate_rows(input_df).count() == 6 and input_df.count() == 3
    assert intermediate_files and not any(
        Path(path.removeprefix("file:")).exists() for path in intermediate_files
    )
