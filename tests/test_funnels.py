"""Funnels on hand-worked rows."""

from hirepath.operators import aging, funnel, kpis, weekly
from hirepath.operators.weekly import event_weeks
from hirepath.spec import FunnelSpec

from . import rows

# Three candidates made up for the test: one hired without a screen, one screened, one only sourced.
STAYS = [
    (1, 1, "Sourced", None, None),
    (2, 1, "Contacted", None, None),
    (3, 1, "Offer", None, None),
    (4, 1, "Hired", None, None),
    (5, 2, "Sourced", None, None),
    (6, 2, "Recruiter Screen", None, None),
    (7, 2, "Rejected", None, None),
    (8, 3, "Sourced", None, None),
    (9, 3, " Contacted ", None, None),
    (10, 99, "Sourced", None, None),
]
PEOPLE = [
    {"candidate_id": 1, "full_name": "A", "target_role": "Data Engineer", "owner": "x", "source_channel": "Referral"},
    {"candidate_id": 2, "full_name": "B", "target_role": "Data Engineer", "owner": None, "source_channel": "Referral"},
    {"candidate_id": 3, "full_name": "C", "target_role": " ", "owner": "x", "source_channel": None},
]


def test_overall_funnel(spark):
    row = funnel.funnel_metrics(rows.events(spark, STAYS)).first().asDict()
    assert (row["n_sourced"], row["n_contacted"], row["n_screen"], row["n_interview"], row["n_offer"], row["n_hired"]) == (4, 1, 1, 0, 1, 1)
    assert (row["sourced_to_contacted"], row["contacted_to_screen"], row["interview_to_offer"]) == (0.25, 1.0, None)
    assert (row["n_rejected"], row["n_withdrawn"]) == (1, 0)


def test_clean_funnel_strips_labels_and_leaves_out_unknown_candidates(spark):
    people = rows.candidates(spark, PEOPLE)
    row = funnel.clean_funnel_metrics(rows.events(spark, STAYS), people).first()
    assert (row.n_sourced, row.n_contacted) == (3, 2)
    only_invalid = rows.events(spark, [(1, 1, "InvalidStage", None, None)])
    assert all(value is None for value in funnel.clean_funnel_metrics(only_invalid, people).first())


def test_funnels_by_attribute(spark):
    log, people = rows.events(spark, STAYS), rows.candidates(spark, PEOPLE)
    assert [(r.target_role, r.n_sourced, r.n_hired) for r in funnel.role_funnel_metrics(log, people).collect()] == [("Data Engineer", 2, 1)]
    assert [(r.owner, r.n_sourced, r.n_screen) for r in funnel.owner_funnel(log, people).collect()] == [("x", 2, 0), (None, 1, 1)]
    assert [(r.source_channel, r.n_sourced) for r in funnel.source_channel_funnel(log, people).collect()] == [("Referral", 2), (None, 1)]


def test_counts_follow_the_labels_of_the_spec(spark):
    spec = FunnelSpec(hired_label="Placed")
    log = rows.events(spark, [(1, 1, "Placed", None, None)])
    assert {r.metric: r.value for r in kpis.kpi_stage_candidates(log, spec).collect()}["hired"] == 1


def test_weeks_of_early_years_have_four_digits(spark):
    log = rows.events(spark, [(1, 1, "Sourced", "0026-01-05T00:00:00", None)])
    assert event_weeks(log).first().year_week == "0026-01"


# Made-up stays over two weeks, with a repeat, a blank and an impossible entry time and the marker label.
DATED = [
    (1, 1, "Sourced", "2026-01-05T09:00:00", "2026-01-20T09:00:00"),
    (1, 1, "Sourced", "2026-01-05T09:00:00", "2026-01-20T09:00:00"),
    (2, 1, "Hiring Manager", "2026-01-11T23:59:59", "2026-01-12T11:59:59"),
    (3, 1, "Panel", "2026-01-11T23:59:59", "2026-01-11T23:59:59"),
    (4, 2, "Sourced", "2026-01-12T00:00:00", "2026-01-15T00:00:00"),
    (5, 2, "sourced", "2026-01-13T00:00:00", None),
    (6, 2, "Offer", "2026-13-40T25:00:00", None),
    (7, 3, "Hired", "", None),
    (8, 3, "InvalidStage", "2026-01-05T00:00:00", None),
    (9, 99, "Sourced", "2026-01-06T00:00:00", None),
]


def steps(row, prefix=""):
    names = ("sourced", "contacted", "screen", "interview", "offer", "hired", "rejected", "withdrawn")
    return [row[prefix + name] for name in names]


def test_reached_steps_of_each_candidate(spark):
    found = {r.candidate_id: steps(r, "reached_") for r in funnel.stage_reach(rows.events(spark, DATED)).collect()}
    assert found == {1: [1, 0, 0, 1, 0, 0, 0, 0], 2: [1, 0, 0, 0, 1, 0, 0, 0], 3: [0, 0, 0, 0, 0, 1, 0, 0], 99: [1, 0, 0, 0, 0, 0, 0, 0]}


def test_weekly_entries_by_week_and_role(spark):
    log = rows.events(spark, DATED)
    overall = [(r.year_week, steps(r)) for r in weekly.weekly_metrics(log).collect()]
    assert overall == [(None, [0, 0, 0, 0, 1, 0, 0, 0]), ("2026-01", [2, 0, 0, 1, 0, 0, 0, 0]), ("2026-02", [1, 0, 0, 0, 0, 0, 0, 0])]
    by_role = {(r.target_role, r.year_week): steps(r) for r in weekly.weekly_metrics_by_role(log, rows.candidates(spark, PEOPLE)).collect()}
    assert by_role == {
        ("Data Engineer", None): [0, 0, 0, 0, 1, 0, 0, 0],
        ("Data Engineer", "2026-01"): [1, 0, 0, 1, 0, 0, 0, 0],
        ("Data Engineer", "2026-02"): [1, 0, 0, 0, 0, 0, 0, 0],
    }


def test_cohorts_of_an_application_week(spark):
    applied = ["2025-12-29T00:00:00", "2026-01-04T23:59:59", "unknown"]
    people = rows.candidates(spark, [{**person, "applied_at": time} for person, time in zip(PEOPLE, applied, strict=True)])
    found = [(r.cohort_week, r.n_candidates, steps(r, "n_")) for r in funnel.weekly_cohort_funnel(rows.events(spark, DATED), people).collect()]
    # The Monday week of 29 December 2025 is its 52nd; 4 January 2026 comes before that year's first Monday.
    assert found == [(None, 1, [0, 0, 0, 0, 0, 1, 0, 0]), ("2025-52", 1, [1, 0, 0, 1, 0, 0, 0, 0]), ("2026-00", 1, [1, 0, 0, 0, 1, 0, 0, 0])]


def test_stage_averages_above_long_stays(spark):
    found = [tuple(r) for r in aging.stage_aging_combined(rows.events(spark, DATED)).collect()]
    assert sorted(found) == sorted(
        [
            ("STAGE_AVG", "Hiring Manager", 1, 0.5, 0.5, 0.5),
            ("STAGE_AVG", "Panel", 1, 0.0, 0.0, 0.0),
            ("STAGE_AVG", "Sourced", 2, 9.0, 3.0, 15.0),
            ("STALE", "Sourced", 1, 15.0, None, None),
        ]
    )
