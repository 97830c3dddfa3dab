"""Brute-force comparisons, error bounds and laws of the operators."""

import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirepath.operators import aging, cleaning, journeys, weekly
from hirepath.operators.ordered import consecutive_pairs
from hirepath.plans import jobs, reports
from hirepath.sources.tables import read_table

from .conftest import data_dir
from .oracle import first_difference, same_rows
from .rows import events


def test_consecutive_pairs_match_pandas_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = 1 if i % 3 == 0 else rng.randint(2, 400)
        rows.append((group, rng.randint(0, 50), i, f"s{rng.randint(0, 5)}"))
    df = spark.createDataFrame(rows, "g long, t long, id long, v string")
    got = sorted(tuple(r) for r in consecutive_pairs(df.withColumn("b", F.floor(F.col("t") / 7)), "g", "b", ["t", "id"], "v").collect())
    pdf = pd.DataFrame(rows, columns=["g", "t", "id", "v"]).sort_values(["g", "t", "id"])
    pdf["next_g"], pdf["next_v"] = pdf["g"].shift(-1), pdf["v"].shift(-1)
    same = pdf[pdf["g"] == pdf["next_g"]]
    want = sorted(zip(same["g"].astype(int), same["v"], same["next_v"]))
    assert got == want
    # The hot group is cut into several buckets; pairs across the cuts must not be lost.
    assert sum(1 for g, _, _ in got if g == 1) == 999


def _exact_hire_probability(moves, active, hired):
    """Least non-negative solution by exact elimination over fractions."""
    out = {}
    totals = {}
    for (a, b), n in moves.items():
        totals[a] = totals.get(a, 0) + n
    moving = [s for s in active if totals.get(s, 0) > 0]
    h = {s: Fraction(0) for s in moving}
    # Value iteration from 0 converges monotonically to the least solution; with exact
    # fractions, iterate until no value changes in the printed precision.
    for _ in range(2000):
        new = {}
        for s in moving:
            acc = Fraction(0)
            for (a, b), n in moves.items():
                if a == s:
                    p = Fraction(n, totals[s])
                    acc += p * (1 if b == hired else h.get(b, 0))
            new[s] = acc
        h = new
    for s in active:
        out[s] = float(h[s]) if s in h else None
    return out


def test_hire_probability_matches_an_exact_solution(spark):
    # Made-up stage histories: a cycle Contacted -> Sourced, a stage nobody leaves (Offer),
    # and one with no way to Hired (Panel).
    histories = {
        1: ["Sourced", "Contacted", "Recruiter Screen", "Hired"],
        2: ["Sourced", "Contacted", "Sourced", "Rejected"],
        3: ["Sourced", "Recruiter Screen", "Hiring Manager", "Hired"],
        4: ["Contacted", "Recruiter Screen", "Withdrawn"],
        5: ["Hiring Manager", "Panel", "Rejected"],
        6: ["Sourced", "Offer"],
        7: ["Sourced", "Contacted", "panel", "Hired"],
    }
    rows, eid = [], 0
    for cand, stages in histories.items():
        for i, stage in enumerate(stages):
            eid += 1
            rows.append((eid, cand, stage, f"2026-01-{i + 1:02d}T00:00:00", None))
    ev = events(spark, rows)
    got = {r.stage_name: r.hire_probability for r in journeys.stage_to_hire_probability(ev).collect()}
    valid = {"Sourced", "Contacted", "Recruiter Screen", "Hiring Manager", "Panel", "Offer", "Hired", "Rejected", "Withdrawn"}
    active = ["Sourced", "Contacted", "Recruiter Screen", "Hiring Manager", "Panel", "Offer"]
    moves = {}
    for stages in histories.values():
        for a, b in zip(stages, stages[1:]):
            if a in active and b in valid:
                moves[(a, b)] = moves.get((a, b), 0) + 1
    want = _exact_hire_probability(moves, active, "Hired")
    assert set(got) == set(want)
    for s in active:
        if want[s] is None:
            assert got[s] is None
        else:
            assert got[s] == pytest.approx(want[s], abs=1e-9)
    assert got["Offer"] is None and got["Panel"] == 0.0


def test_approximate_quantiles_stay_within_the_rank_bound(spark):
    ev = read_table(spark, data_dir("sf0.01"), "stage_events")
    approx = {r.stage_name: r for r in aging.approx_stage_duration_quantiles(ev).collect()}
    exact = aging.stage_durations(ev).filter(F.col("duration_days").isNotNull())
    for stage, values in exact.groupBy("stage_name").agg(F.collect_list("duration_days").alias("v")).collect():
        values = sorted(values)
        n = len(values)
        row = approx[stage]
        assert row.n_events == n
        for q, got in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{stage}: {got} is not a duration of the group"
            lo, hi = min(ranks), max(ranks)
            # Ranks are whole numbers, so a group of fewer than 100 rows can miss q*n by up to
            # one rank even for an exact quantile; the sketch adds at most n/accuracy more.
            slack = max(1.0, 0.01 * n)
            target = q * n
            assert lo - slack <= target <= hi + slack, (stage, q, n, lo, hi)


def test_approximate_weekly_distinct_within_five_percent(spark):
    ev = read_table(spark, data_dir("sf0.01"), "stage_events")
    valid = ["Sourced", "Contacted", "Recruiter Screen", "Hiring Manager", "Panel", "Offer", "Hired", "Rejected", "Withdrawn"]
    exact = {
        r.year_week: r.n
        for r in weekly.event_weeks(ev)
        .filter(F.col("stage_name").isin(*valid))
        .groupBy("year_week")
        .agg(F.count_distinct("candidate_id").alias("n"))
        .collect()
    }
    approx = {r.year_week: r.approx_candidates for r in weekly.approx_weekly_distinct_candidates(ev).collect()}
    assert set(approx) == set(exact)
    for week, n in exact.items():
        assert abs(approx[week] - n) <= 0.05 * n


def test_clean_and_quarantine_partition_the_log(spark):
    ev = read_table(spark, data_dir("odd"), "stage_events")
    clean = cleaning.clean_events(ev)
    quarantine = cleaning.invalid_stage_events(ev)
    assert clean.count() + quarantine.count() == ev.count()
    assert clean.join(quarantine.select("event_id"), "event_id", "left_semi").count() == 0
    assert cleaning.clean_events(clean).exceptAll(clean).count() == 0


def test_cleaning_candidates_twice_changes_nothing(spark):
    c = read_table(spark, data_dir("odd"), "candidates")
    once = cleaning.dedupe_candidates(c)
    twice = cleaning.dedupe_candidates(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    normalized = cleaning.normalize_text(c)
    assert normalized.exceptAll(cleaning.normalize_text(normalized)).count() == 0


@pytest.mark.parametrize("name", ["stage_metrics", "weekly_metrics", "role_funnel_metrics", "stage_transition_counts", "kpi_summary"])
def test_results_do_not_depend_on_partitioning(spark, name, tmp_path):
    folder = data_dir("sf0.001")
    base = getattr(jobs, name)(spark, folder).collect()
    reshuffled = tmp_path / "tables"
    for table in ("job_roles", "candidates", "stage_events", "scorecards", "talent_market_map"):
        read_table(spark, folder, table).repartition(13).write.parquet(str(reshuffled / f"{table}.parquet"))
    again = getattr(jobs, name)(spark, str(reshuffled)).collect()
    assert same_rows(again, base), first_difference(again, base)


def test_export_stops_at_the_first_failing_report(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = {t: read_table(spark, folder, t) for t in ("job_roles", "candidates", "stage_events", "scorecards", "talent_market_map")}
    # Casting text to a number fails at run time in ANSI mode, so the KPI report breaks.
    tables["job_roles"] = tables["job_roles"].withColumn("status", F.expr("cast(cast(concat('x', role_name) as int) as string)"))
    written = reports.export_reports(spark, tables, str(tmp_path / "reports"))
    assert [r.report for r in written.collect()] == ["stage_metrics", "stage_aging_report", "data_hygiene_report"]
    assert not (tmp_path / "reports" / "role_funnel_metrics").exists()


def test_ordered_positions_match_pandas_with_a_hot_group(spark):
    from hirepath.operators.ordered import ordered_positions

    rng = random.Random(11)
    rows = [(1 if i % 2 == 0 else rng.randint(2, 300), rng.randint(0, 40), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g long, t long, id long")
    bucketed = df.withColumn("b", F.floor(F.col("t") / 7))
    got = sorted((r.g, r.t, r.id, r.position) for r in ordered_positions(bucketed, "g", "b", ["t", "id"]).collect())
    pdf = pd.DataFrame(rows, columns=["g", "t", "id"]).sort_values(["g", "t", "id"])
    pdf["position"] = pdf.groupby("g").cumcount() + 1
    want = sorted(map(tuple, pdf[["g", "t", "id", "position"]].to_numpy().tolist()))
    assert got == want


def test_reports_over_a_distinct_log_need_no_de_duplication(spark):
    events = read_table(spark, data_dir("odd"), "stage_events")
    loaded = events.distinct()
    for name in ("stage_metrics", "stage_aging_report"):
        plain = getattr(aging, name)(events).collect()
        hinted = getattr(aging, name)(loaded, log_is_distinct=True).collect()
        assert same_rows(hinted, plain), first_difference(hinted, plain)
