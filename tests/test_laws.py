"""Laws that tie reports together, and independence from the session time zone."""

import pytest

from hirepath.operators import aging, hygiene, kpis
from hirepath.plans import jobs
from hirepath.sources.tables import read_table
from hirepath.spec import FunnelSpec

from .conftest import data_dir
from .oracle import first_difference, same_rows
from .rows import events


def test_panel_candidates_split_into_scored_and_unscored(spark):
    folder = data_dir("odd")
    ev, cards = read_table(spark, folder, "stage_events"), read_table(spark, folder, "scorecards")
    without = hygiene.panel_without_scorecard(ev, cards).first().n
    with_cards = kpis.kpi_panel_with_scorecards(ev, cards).first().value
    panel = {r.metric: r.value for r in kpis.kpi_stage_candidates(ev).collect()}["panel_candidates"]
    assert without + with_cards == panel


def test_stale_stays_by_owner_sums_to_the_aging_report(spark):
    ev = read_table(spark, data_dir("odd"), "stage_events")
    total = sum(r.n_stale_stays for r in aging.stale_stays_by_owner(ev).collect())
    assert total == aging.stage_aging_report(ev).count()


def test_combined_aging_stacks_both_reports(spark):
    ev = read_table(spark, data_dir("odd"), "stage_events")
    assert aging.stage_aging_combined(ev).count() == aging.stage_metrics(ev).count() + aging.stage_aging_report(ev).count()


@pytest.mark.parametrize(
    "name", ["stage_durations", "event_weeks", "weekly_metrics", "time_to_hire", "open_stale_stays", "candidate_journey", "weekly_cohort_funnel"]
)
def test_results_ignore_the_session_time_zone(spark, name):
    folder = data_dir("sf0.001")
    base = getattr(jobs, name)(spark, folder).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
        shifted = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert same_rows(shifted, base), first_difference(shifted, base)


def test_the_spec_drives_the_threshold(spark):
    ev = events(spark, [(1, 1, "Panel", "2026-01-01T00:00:00", "2026-01-05T00:00:00")])
    assert aging.stage_aging_report(ev).count() == 0
    assert aging.stage_aging_report(ev, FunnelSpec(stale_after_days=3)).count() == 1
