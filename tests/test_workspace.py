from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillstar.jobs.catalog import JOBS
from tillstar.session import run_concurrently
from tillstar.sources.workspace import save, saved_briefly, get_shared_folder


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    result = save(session.range(5), top=F.max("id"))
    assert (result.row_count, result.metrics["top"]) == (5, 4)
    assert all(str(tmp_path) in path for path in result.rows.inputFiles())

    paths_before = set(tmp_path.iterdir())
    with saved_briefly(session, session.range(5)) as temp_result:
        assert temp_result.rows.count() == 5 and set(tmp_path.iterdir()) > paths_before
    assert set(tmp_path.iterdir()) == paths_before


@pytest.mark.parametrize(
    "name",
    [
        "land_json_line_files",
        "stream_hourly_sales",
        "warehouse_daily_run",
        "build_customer_dimension",
    ],
)
def test_job_returning_written_table_leaves_no_temp_files(
    spark, awkward_dir, tmp_path, name
):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    assert JOBS[name](spark, awkward_dir, target=str(tmp_path)).count()
    assert set(shared_dir.iterdir()) == paths_before and not list(
        tmp_path.rglob("scratch-*")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
