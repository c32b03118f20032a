"""Spark session configuration and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from tests.compare import assert_results_equal, run_duckdb_query
from tickloom.files import HadoopFileSystem
from tickloom.plans.history.queries import validate_ticks
from tickloom.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    new_scratch_path,
    get_shared_root,
    tidy_step,
)
from tickloom.session import run_concurrently


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_DIR_SETTING))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_results_are_independent_of_initial_session_time_zone(
    spark, small_dir, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    assert_results_equal(
        validate_ticks(spark, small_dir), run_duckdb_query("validate_ticks", small_dir)
    )


def test_concurrent_steps_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_step_cleans_up_only_its_own_scratch_tables(spark):
    existing_df = materialize(spark.range(3))
    step_files = []
    with tidy_step(spark):
        run_concurrently(
            spark, lambda: step_files.extend(materialize(spark.range(3)).inputFiles())
        )
    assert step_files and not any(
        HadoopFileSystem(spark, path).exists(path) for path in step_files
    )
    assert existing_df.count() == 3
