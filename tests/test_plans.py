"""Physical plans: the shapes the operators are built to get from Catalyst."""

import re

import pytest

from hirepath.operators.hygiene import candidate_rollup, orphan_stage_events
from hirepath.plans import jobs

from .conftest import data_dir
from .rows import candidates, events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "stage_metrics",
        "stage_aging_report",
        "weekly_metrics",
        "role_funnel_metrics",
        "kpi_summary",
        "data_hygiene_report",
        "clean_candidates",
        "clean_events",
        "current_stage_mismatch",
        "candidate_journey",
        "constraint_violations",
    ],
)
def test_core_reports_stay_in_the_jvm(spark, name):
    text = plan(spark, name)
    assert not any(node in text for node in PYTHON_NODES), text


def test_only_the_chain_uses_python_in_its_plan(spark):
    assert not any(node in plan(spark, "stage_transition_counts") for node in PYTHON_NODES)
    assert "FlatMapGroupsInPandas" in plan(spark, "stage_to_hire_probability")


def test_weekly_counts_do_not_expand_rows(spark):
    text = plan(spark, "weekly_metrics")
    assert "Expand" not in text
    assert "count(distinct" not in text


def test_coverage_does_not_repeat_scorecards(spark):
    assert "Expand" not in plan(spark, "panel_scorecard_coverage")


def test_stale_threshold_is_applied_before_the_first_shuffle(spark):
    text = plan(spark, "stale_stays_by_owner")
    scan_side = text[text.rindex("Exchange") :]
    assert "604800" in scan_side


def test_scans_read_only_the_needed_columns(spark):
    text = plan(spark, "stage_reach")
    assert re.search(r"ReadSchema: struct<candidate_id:bigint,stage_name:string>", text), text
    text = plan(spark, "stage_durations")
    assert "PushedFilters: [IsNotNull(entered_stage_at)" in text


@pytest.mark.parametrize("name", ["sync_current_stage_plan", "current_stage_mismatch", "dedupe_candidates", "candidate_journey"])
def test_per_candidate_work_uses_no_window(spark, name):
    if name == "sync_current_stage_plan":
        from hirepath.operators.cleaning import sync_current_stage
        from hirepath.sources.tables import read_table

        folder = data_dir("sf0.001")
        df = sync_current_stage(read_table(spark, folder, "candidates"), read_table(spark, folder, "stage_events"))
        text = df._jdf.queryExecution().executedPlan().toString()
    else:
        text = plan(spark, name)
    assert "Window" not in text


def test_histories_are_ordered_in_buckets_without_python(spark):
    for name in ("stage_transition_counts", "candidate_journey_steps"):
        text = plan(spark, name)
        assert not any(node in text for node in PYTHON_NODES)
        assert re.search(r"hashpartitioning\(candidate_id#\d+L, bucket#\d+", text), text


def test_combined_aging_sorts_the_stale_stays_once(spark):
    assert plan(spark, "stage_aging_combined").count("rangepartitioning") == 1


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for large tables; measured small sides may still be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10MB")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_orphan_ids_are_sent_to_the_log(spark, large_tables):
    # Small enough for the one orphan, too small for all ids of the log.
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10KB")
    log = events(spark, [(i, i, "Sourced", None, None) for i in range(3000)] * 2)
    known = candidates(spark, [{"candidate_id": i, "full_name": "A"} for i in range(1, 3000)])
    found = orphan_stage_events(log, known)
    assert [r.event_id for r in found.collect()] == [0]
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"BroadcastHashJoin .*LeftSemi", final), final


def test_stage_histories_are_spread_by_moment(spark, large_tables):
    assert re.search(r"hashpartitioning\(candidate_id#\d+L, recorded_at#\d+", plan(spark, "current_stage_history"))
