"""Where results are kept, and that a new copy replaces the previous one."""

import os
from types import SimpleNamespace

import pytest

from hirepath.plans import jobs
from hirepath.plans.run import run_job
from hirepath.session import shared_root
from hirepath.sources.tables import SchemaMismatchError, read_table

from .conftest import data_dir


def test_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)
    with pytest.raises(RuntimeError):
        shared_root(session)


def test_missing_column_fails(spark, tmp_path):
    read_table(spark, data_dir("sf0.001"), "candidates").drop("owner").write.parquet(str(tmp_path / "candidates.parquet"))
    with pytest.raises(SchemaMismatchError):
        jobs.missing_owner(spark, str(tmp_path))


def test_own_sql_file_runs(spark, tmp_path):
    statement = tmp_path / "own.sql"
    statement.write_text("SELECT count(*) AS n FROM candidates;")
    run_job(spark, "run_sql", data_dir("sf0.001"), str(tmp_path / "out"), options={"statement": str(statement)})
    assert spark.read.parquet(str(tmp_path / "out")).first().n == read_table(spark, data_dir("sf0.001"), "candidates").count()


def test_two_loads_leave_one_copy(spark, tmp_path):
    folder, warehouse = data_dir("odd"), str(tmp_path / "warehouse")
    first = jobs.load_tables(spark, folder, warehouse, strict=False).collect()
    held = spark.read.parquet(f"{warehouse}/*/stage_events").count()
    assert jobs.load_tables(spark, folder, warehouse, strict=False).collect() == first
    assert spark.read.parquet(f"{warehouse}/*/stage_events").count() == held == {r.table_name: r.rows_written for r in first}["stage_events"]
    assert {r.table_name: r.rows_read for r in first}["stage_events"] == read_table(spark, folder, "stage_events").count() > held


def test_sql_reads_the_last_load_and_counts_repeated_events_once(spark, tmp_path):
    folder, warehouse, statement = data_dir("odd"), str(tmp_path / "warehouse"), "SELECT count(*) AS n FROM stage_events"
    distinct = read_table(spark, folder, "stage_events").distinct().count()
    assert jobs.run_sql(spark, folder, statement).first().n == distinct
    jobs.load_tables(spark, data_dir("sf0.001"), warehouse, strict=False)
    other = jobs.run_sql(spark, folder, statement, warehouse).first().n
    assert other == read_table(spark, data_dir("sf0.001"), "stage_events").distinct().count() != distinct


def test_hire_model_scores_after_an_export_in_the_same_session(spark, tmp_path):
    jobs.export_clean(spark, data_dir("sf0.001"), str(tmp_path / "clean"))
    assert jobs.hire_propensity_model(spark, data_dir("sf0.001")).count() > 0
