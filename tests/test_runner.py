"""The batch runner stores a job's result."""

import pytest

from hirepath.plans import jobs
from hirepath.plans.run import run_job

from .conftest import data_dir
from .oracle import same_rows


def test_runner_stores_the_job_result(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "kpi")
    run_job(spark, "kpi_summary", folder, out)
    assert same_rows(spark.read.parquet(out).collect(), jobs.kpi_summary(spark, folder).collect())
    run_job(spark, "stage_metrics", folder, str(tmp_path / "metrics_csv"), fmt="csv")
    assert spark.read.option("header", True).csv(str(tmp_path / "metrics_csv")).count() > 0


def test_runner_rejects_unknown_jobs(spark, tmp_path):
    with pytest.raises(ValueError):
        run_job(spark, "no_such_job", data_dir("sf0.001"), str(tmp_path / "x"))
