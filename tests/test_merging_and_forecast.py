"""Merged people, loads of CSV exports that break constraints, and the hiring forecast."""

import pytest
from pyspark.sql import functions as F

from hirepath.operators.openings import hiring_forecast
from hirepath.plans import jobs, merging
from hirepath.sources.validation import constraint_violations

from .conftest import data_dir
from .rows import candidates, events, roles, scorecards


def test_moving_rows_shuffles_the_log_once(spark, monkeypatch):
    monkeypatch.setattr(merging, "TOGETHER", 2)
    stays = [(i, i % 3 if i % 2 else 7, "Sourced", f"2025-01-01T00:00:{i:02d}", None) for i in range(20)]
    log, ids = events(spark, stays * 2), spark.createDataFrame([(0, 0), (1, 1), (2, 1), (7, 0)], "candidate_id long, merged_id long").filter("candidate_id != 0")
    moved = merging.moved_rows(log, ids.hint("merge"))
    want = {(i, {1: 1, 2: 1, 7: 0}[c]) for i, c, *_ in stays if c}
    assert sorted((r.event_id, r.candidate_id) for r in moved.collect()) == sorted(want)
    plan = moved._jdf.queryExecution().sparkPlan().toString()
    shuffles = moved._jdf.queryExecution().executedPlan().initialPlan().toString().split("Exchange hashpartitioning(")[1:]
    assert "SortMergeJoin" in plan and shuffles and not any("entered_stage_at" in keys.split(")")[0] for keys in shuffles)


def test_forecast_adds_the_odds_of_candidates_in_progress(spark):
    # Of two finished cases one ended Hired, so an open candidate in Offer has even odds.
    stays = [(1, 1, "Offer", "2025-01-01T00:00:00", None), (2, 1, "Hired", "2025-01-02T00:00:00", None)]
    stays += [(3, 2, "Offer", "2025-01-01T00:00:00", None), (4, 2, "Rejected", "2025-01-02T00:00:00", None)]
    stays += [(5, 3, "Offer", "2025-01-01T00:00:00", None)] * 2 + [(6, 4, "Panel", "2025-01-01T00:00:00", None)]
    people = candidates(spark, [{"candidate_id": i, "full_name": "x", "target_role": role} for i, role in enumerate(["Dev", "Dev", " Dev", "Dev", "Ops"], 1)])
    openings = roles(spark, [{"role_id": 1, "role_name": "Dev ", "status": "Open", "headcount": 2}, {"role_id": 2, "role_name": "Ops", "status": "Hold", "headcount": 1}, {"role_id": 3, "role_name": " "}])
    found = {tuple(r) for r in hiring_forecast(openings, people, events(spark, stays)).collect()}
    assert found == {("Dev", 2, 2, 0.5), ("Ops", 0, 0, 0.0)}


def test_forecast_stays_within_the_candidates_in_progress(spark):
    rows = jobs.hiring_forecast(spark, data_dir("odd"))
    assert rows.count() > 0 and rows.filter(~F.col("expected_hires").between(0, F.col("n_in_progress"))).count() == 0
