"""Semantic rules of the reports, each on a few hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirepath.functions import ratio_half_even, ratio_half_up, year_week
from hirepath.operators import aging, cleaning, funnel, hygiene, journeys, kpis, weekly
from hirepath.sources.validation import constraint_violations

from .rows import candidates, events, roles, scorecards

T = "2026-01-05T09:00:00"


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def checks(df):
    return {r.check_name: r.n for r in df.collect()}


def metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_reach_is_independent_of_order_and_ratios_are_not_clamped(spark):
    ev = events(spark, [(1, 1, "Hired", T, None), (2, 2, "Hired", T, None), (3, 2, "Offer", T, None)])
    row = one(funnel.funnel_metrics(ev))
    assert (row.n_offer, row.n_hired, row.offer_to_hired) == (1, 2, 2.0)
    assert one(hygiene.hired_without_offer(ev)).n == 1


def test_interview_counts_a_candidate_once(spark):
    ev = events(spark, [(1, 1, "Hiring Manager", T, T), (2, 1, "Panel", T, T), (3, 1, "Panel", T, T)])
    assert one(funnel.funnel_metrics(ev)).n_interview == 1


def test_empty_inputs(spark):
    ev = events(spark, [])
    c = candidates(spark, [])
    s = scorecards(spark, [])
    r = roles(spark, [])
    row = one(funnel.funnel_metrics(ev))
    assert all(v is None for v in row)
    summary = metrics(kpis.kpi_summary(r, c, ev, s))
    assert len(summary) == 11
    assert summary["offers"] == 0.0 and summary["open_roles"] == 0.0
    assert summary["offer_acceptance_rate"] is None and summary["scorecard_completion_rate"] is None
    report = checks(hygiene.data_hygiene_report(c, ev, s))
    assert list(report) == list(hygiene.CHECK_ORDER) and set(report.values()) == {0}
    assert {r.metric: r.n for r in cleaning.cleaning_report(c, ev).collect()} == {
        "candidates_duplicates_removed": 0,
        "invalid_stage_events": 0,
    }


@pytest.mark.parametrize(
    "day,label",
    [("2025-12-31", "2025-52"), ("2026-01-01", "2026-00"), ("2026-01-05", "2026-01"), ("2026-01-11", "2026-01")],
)
def test_monday_weeks(spark, day, label):
    got = spark.createDataFrame([(day,)], "d string").select(year_week(F.to_date("d")).alias("w")).first().w
    assert got == label


def test_monday_weeks_match_strftime_over_forty_years(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 14610, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", year_week(F.col("d")).alias("w"))
    for r in df.collect():
        assert r.w == r.d.strftime("%Y-%W")


def test_three_meanings_of_invalid(spark):
    ev = events(spark, [(1, 1, "InvalidStage", T, None), (2, 1, "panel", T, None), (3, 1, " Panel", T, None)])
    assert metrics(kpis.kpi_invalid_stage_events(ev))["invalid_stage_events"] == 1.0
    assert sorted(r.stage_name for r in cleaning.invalid_stage_events(ev).collect()) == ["InvalidStage", "panel"]
    assert one(hygiene.invalid_stage_labels(ev)).n == 3


def test_stale_is_strictly_more_than_seven_days(spark):
    ev = events(
        spark,
        [(1, 1, "Panel", "2026-01-01T00:00:00", "2026-01-08T00:00:00"), (2, 2, "Panel", "2026-01-01T00:00:00", "2026-01-08T00:00:01")],
    )
    rows = aging.stage_aging_report(ev).collect()
    assert [(r.candidate_id, r.duration_days) for r in rows] == [(2, 7.0)]
    assert metrics(kpis.kpi_stale_candidates(ev))["stale_candidates_gt_7d"] == 1.0


def test_negative_and_open_stays(spark):
    ev = events(spark, [(1, 1, "Panel", "2026-01-02T00:00:00", "2026-01-01T00:00:00"), (2, 2, "Panel", T, None)])
    row = one(aging.stage_metrics(ev))
    assert (row.n_events, row.min_days) == (1, -1.0)
    assert one(hygiene.stage_date_issues_exited_le_entered(ev)).n == 1


def test_junk_entry_counts_but_has_no_duration_or_week(spark):
    ev = events(spark, [(1, 1, "Panel", "junk", "2026-01-02T00:00:00"), (2, 2, "Panel", "2026-01-01T00:00:00", "2026-01-02T00:00:00")])
    row = one(aging.stage_metrics(ev))
    assert (row.n_events, row.avg_days_in_stage) == (2, 1.0)
    weeks = {r.candidate_id: r.year_week for r in weekly.event_weeks(ev).collect()}
    assert weeks == {1: None, 2: "2026-00"}


def test_durations_ignore_the_session_time_zone(spark):
    ev = events(spark, [(1, 1, "Panel", "2026-03-08T02:30:00", "2026-03-08T04:30:00")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
        days = one(aging.stage_durations(ev)).duration_days
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == pytest.approx(2 / 24)


def test_two_trims(spark):
    c = candidates(spark, [{"candidate_id": 1, "full_name": "A", "owner": " "}, {"candidate_id": 2, "full_name": "B", "owner": "\t"}])
    assert one(hygiene.missing_owner(c)).n == 1
    assert {r.owner for r in cleaning.normalize_text(c).collect()} == {""}


def test_unicode_white_space_is_stripped_but_zero_width_is_kept(spark):
    c = candidates(spark, [{"candidate_id": 1, "full_name": "\u3000\u00a0Ana \x1f\n", "owner": "x\u200b"}])
    row = one(cleaning.normalize_text(c))
    assert (row.full_name, row.owner) == ("Ana", "x\u200b")


def test_two_duplicate_counts(spark):
    base = {"full_name": "Ana", "current_company": "Co", "target_role": "Dev"}
    c = candidates(spark, [{**base, "candidate_id": i} for i in (7, 3, 5)] + [{"candidate_id": 9, "full_name": "Bo"}])
    assert one(hygiene.duplicate_candidates(c)).n == 1
    removed = {r.metric: r.n for r in cleaning.cleaning_report(c, events(spark, [])).collect()}
    assert removed["candidates_duplicates_removed"] == 2
    assert sorted(r.candidate_id for r in cleaning.dedupe_candidates(c).collect()) == [3, 9]


def test_normalized_repeats_are_removed(spark):
    c = candidates(
        spark,
        [
            {"candidate_id": 1, "full_name": "Ana ", "current_company": None, "target_role": "Dev"},
            {"candidate_id": 2, "full_name": "Ana", "current_company": " ", "target_role": "Dev\t"},
        ],
    )
    assert one(hygiene.duplicate_candidates(c)).n == 0
    assert [r.candidate_id for r in cleaning.dedupe_candidates(c).collect()] == [1]


def test_two_roundings(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (0, 0), (5, 2000)], "n long, d long")
    got = [(r.up, r.even) for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("up"), ratio_half_even(F.col("n"), F.col("d")).alias("even")).collect()]
    assert got == [(0.063, 0.062), (0.125, 0.125), (None, None), (0.003, 0.002)]


def test_kpi_rate_rounds_half_to_even(spark):
    rows = [(100 + i, i, "Offer", T, None) for i in range(16)] + [(200, 0, "Hired", T, None)]
    ev = events(spark, rows)
    assert one(funnel.funnel_metrics(ev)).offer_to_hired == 0.063
    assert metrics(kpis.kpi_offer_acceptance_rate(ev))["offer_acceptance_rate"] == 0.062


def test_day_rounding_ties_go_away_from_zero(spark):
    # 243 hours is exactly 10.125 days; 1296 seconds is exactly 0.015 days.
    ev = events(
        spark,
        [(1, 1, "Panel", "2026-01-01T00:00:00", "2026-01-11T03:00:00"), (2, 2, "Offer", "2026-01-01T00:00:00", "2026-01-01T00:21:36")],
    )
    got = {r.stage_name: r.max_days for r in aging.stage_metrics(ev).collect()}
    assert got == {"Panel": 10.13, "Offer": 0.02}
    assert [r.duration_days for r in aging.stage_aging_report(ev).collect()] == [10.13]


def test_latest_stage_rules(spark):
    c = candidates(
        spark,
        [
            {"candidate_id": 1, "full_name": "A", "current_stage": "Sourced"},
            {"candidate_id": 2, "full_name": "B", "current_stage": "Sourced"},
            {"candidate_id": 3, "full_name": "C", "current_stage": None},
        ],
    )
    ev = events(
        spark,
        [
            (10, 1, "Panel", T, None),
            (11, 1, "Offer", T, None),
            (9, 1, "Contacted", "2025-01-01T00:00:00", None),
            (20, 2, "Hired", None, None),
            (21, 2, "Rejected", "2027-01-01T00:00:00", None),
            (30, 4, "Hired", T, None),
        ],
    )
    synced = {r.candidate_id: r.current_stage for r in cleaning.sync_current_stage(c, ev).collect()}
    assert synced == {1: "Offer", 2: "Hired", 3: None}
    mismatch = {r.candidate_id: (r.current_stage, r.latest_stage) for r in cleaning.current_stage_mismatch(c, ev).collect()}
    assert mismatch == {1: ("Sourced", "Offer"), 2: ("Sourced", "Hired")}


def test_numeric_coercion(spark):
    values = ["4", "4.5", "abc", " 7 ", "$95,000", "120k", "1e3", "inf", "NaN", "5+", "", None, "-2", "95000.50"]
    c = candidates(spark, [{"candidate_id": i, "full_name": "x", "years_experience": v} for i, v in enumerate(values)])
    got = [r.years_experience for r in cleaning.coerced_numbers(c).orderBy("candidate_id").collect()]
    assert got == [4.0, 4.5, None, 7.0, None, None, 1000.0, None, None, None, None, None, -2.0, 95000.5]


def test_stale_rows_reuse_the_average_columns(spark):
    ev = events(spark, [(1, 9, "Panel", "2026-01-01T00:00:00", "2026-01-11T00:00:00")])
    rows = {r.section: r for r in aging.stage_aging_combined(ev).collect()}
    assert (rows["STALE"].n_events, rows["STALE"].avg_days_in_stage, rows["STALE"].min_days) == (9, 10.0, None)
    assert rows["STAGE_AVG"].n_events == 1


def test_weekly_counts_are_distinct_per_week(spark):
    ev = events(spark, [(1, 1, "Hiring Manager", "2026-01-05T00:00:00", None), (2, 1, "Panel", "2026-01-12T00:00:00", None)])
    weeks = {r.year_week: r.interview for r in weekly.weekly_metrics(ev).collect()}
    assert weeks == {"2026-01": 1, "2026-02": 1}
    assert one(funnel.funnel_metrics(ev)).n_interview == 1


def test_histories_hold_any_calendar_year_and_unknown_entries(spark):
    log = events(
        spark,
        [
            (5, 1, "Offer", "9999-12-31T23:59:59", None),
            (4, 1, "Screen", "2300-01-01T00:00:00", None),
            (3, 1, "Sourced", "0026-01-05T00:00:00", None),
            (2_000_000, 1, "Hired", "TBD", None),
            (1, 1, "Panel", None, None),
            (6, 1, None, "2300-01-01T00:00:00", None),
        ],
    )
    steps = {r.position: r.event_id for r in journeys.candidate_journey_steps(log).select("position", "event_id").collect()}
    assert steps == {1: 3, 2: 4, 3: 6, 4: 5, 5: 1, 6: 2_000_000}
    moves = {(r.from_stage, r.to_stage) for r in journeys.stage_transition_counts(log).collect()}
    assert moves == {("Sourced", "Screen"), ("Screen", None), (None, "Offer")}
