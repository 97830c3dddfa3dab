"""Reports that learn from the tables, each against a plain calculation over all rows at once."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from hirepath.operators.finalists import past_finalists_for_openings
from hirepath.plans import jobs
from hirepath.spec import DEFAULT_SPEC

from . import rows
from .conftest import data_dir

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module")
def log():
    events = pd.read_parquet(os.path.join(data_dir("odd"), "stage_events.parquet")).drop_duplicates()
    shape = events["entered_stage_at"].str.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d").eq(True)
    events["entered"] = pd.to_datetime(events["entered_stage_at"].where(shape), errors="coerce")
    return events


@pytest.fixture(scope="module")
def people():
    return pd.read_parquet(os.path.join(data_dir("odd"), "candidates.parquet"))


def test_expected_entries_of_recent_weeks(spark, log):
    as_of, counts = dt.datetime(2025, 3, 3), defaultdict(lambda: defaultdict(list))
    known = log[log["stage_name"].isin(DEFAULT_SPEC.valid_labels) & (log["entered"] < as_of)]
    for stage, entered, recorded in zip(known["stage_name"], known["entered"], known["recorded_at"], strict=True):
        counts[stage][(entered - dt.timedelta(days=entered.weekday())).date()].append(recorded)
    want = {}
    for stage, weeks in counts.items():
        age = {week: (as_of - dt.datetime.combine(week, dt.time())) // WEEK for week in weeks}
        n = {(week, a): sum(r < dt.datetime.combine(week, dt.time()) + a * WEEK for r in recorded) for week, recorded in weeks.items() for a in range(1, age[week] + 1)}
        factor = {}
        for a in range(1, max(age.values()) + 1):
            older = [week for week in weeks if age[week] > a]
            below = sum(n[week, a] for week in older)
            factor[a] = sum(n[week, a + 1] for week in older) / below if below else 1
        for week in weeks:
            if now := n[week, age[week]]:
                want[stage, week] = now, now * np.prod([f for a, f in factor.items() if a >= age[week]])
    got = {(r.stage_name, r.week_start): (r.n_recorded, r.n_expected) for r in jobs.weekly_entries_nowcast(spark, data_dir("odd"), as_of).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)
    assert any(expected > now for now, expected in got.values())


def test_known_stages_at_every_moment(spark, log, people):
    want = set()
    for candidate, own in log[log["candidate_id"].isin(people["candidate_id"])].groupby("candidate_id"):
        best, stage, periods = None, None, []
        for moment, arrived in own.sort_values("recorded_at").groupby("recorded_at"):
            for row in arrived.itertuples():
                key = (pd.isna(row.entered), pd.Timestamp(0) if pd.isna(row.entered) else row.entered, row.event_id)
                if best is None or key > best:
                    best, stage = key, row.stage_name
            if not periods or periods[-1][0] != stage:
                periods.append((stage, moment))
        ends = [start for _, start in periods[1:]] + [None]
        want |= {(candidate, stage, start.to_pydatetime(), end and end.to_pydatetime()) for (stage, start), end in zip(periods, ends, strict=True)}
    got = jobs.current_stage_history(spark, data_dir("odd")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    latest = {r.candidate_id: r.current_stage for r in jobs.sync_current_stage(spark, data_dir("odd")).collect()}
    assert all(latest[r.candidate_id] == r.current_stage for r in got if r.valid_to is None)


def test_finalists_are_ranked_by_score(spark):
    role = {"role_id": 1, "role_name": " Dev ", "status": "Open"}
    openings = rows.roles(spark, [role, {**role, "role_id": 2}, {"role_id": 3, "role_name": "Ops", "status": "Hold"}])
    applied = ["Dev"] * 7 + ["Ops", "dev"]
    candidates = rows.candidates(spark, [{"candidate_id": i, "full_name": "x", "target_role": role} for i, role in enumerate(applied)])
    histories = [
        ["Panel", "Rejected"], ["Panel", "Offer", "Withdrawn"], ["Panel", "Hired"], ["Contacted", "Rejected"], ["Panel"],
        ["Panel", "Rejected"], ["Offer", "Rejected"], ["Panel", "Rejected"], ["Panel", "Rejected"],
    ]
    stays = [(10 * i + k, i, label, f"2025-01-0{k + 1}T00:00:00", None) for i, labels in enumerate(histories) for k, label in enumerate(labels)]
    scores = [(0, 3), (0, 4), (1, 5), (1, 9), (5, 5), (5, None)]
    cards = rows.scorecards(spark, [{"scorecard_id": i, "candidate_id": c, "score": s} for i, (c, s) in enumerate(scores)])
    found = past_finalists_for_openings(openings, candidates, rows.events(spark, [*stays, stays[0]]), cards.unionAll(cards)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        ("Dev", 1, 1, "Offer", "Withdrawn", 1, 5.0),
        ("Dev", 2, 5, "Panel", "Rejected", 1, 5.0),
        ("Dev", 3, 0, "Panel", "Rejected", 2, 3.5),
        ("Dev", 4, 6, "Offer", "Rejected", 0, None),
    ]


def test_finalists_of_all_tables_have_unbroken_ranks(spark):
    found = jobs.past_finalists_for_openings(spark, data_dir("odd")).toPandas()
    for _, own in found.groupby("role_name"):
        own = own.sort_values("position")
        assert own["position"].tolist() == list(range(1, len(own) + 1))
        assert own.sort_values(["mean_score", "candidate_id"], ascending=[False, True])["candidate_id"].tolist() == own["candidate_id"].tolist()


def test_finalists_are_found_once_and_ranked_as_stored(spark):
    found = jobs.past_finalists_for_openings(spark, data_dir("sf0.001"))
    assert {os.path.basename(os.path.dirname(path)) for path in found.inputFiles()} == {"finalists"}


def test_adjusted_scores_solve_the_least_squares_problem(spark):
    cards = pd.read_parquet(os.path.join(data_dir("odd"), "scorecards.parquet")).drop_duplicates()
    cards = cards[cards["score"].between(1, 5) & cards["interviewer_name"].notna()]
    who, people = pd.factorize(cards["candidate_id"])
    by, staff = pd.factorize(cards["interviewer_name"])
    design, mean = np.zeros((len(cards), len(people) + len(staff))), cards["score"].mean()
    design[np.arange(len(cards)), who] = design[np.arange(len(cards)), len(people) + by] = 1
    effects = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (cards["score"] - mean).to_numpy("float64"))
    want = {int(c): (n, avg, mean + effects[i]) for i, (c, n, avg) in enumerate(zip(people, np.bincount(who), np.bincount(who, cards["score"]) / np.bincount(who), strict=True))}
    got = {r.candidate_id: (r.n_scores, r.mean_score, r.adjusted_score) for r in jobs.adjusted_candidate_scores(spark, data_dir("odd")).collect()}
    assert got.keys() == want.keys() and all(got[c] == pytest.approx(want[c], abs=1e-8) for c in want)


def test_hazard_ratios_maximise_the_partial_likelihood(spark, log, people, monkeypatch):
    monkeypatch.setattr("hirepath.operators.hazards.PART_ROWS", 500)
    found = jobs.hiring_speed_factors(spark, data_dir("odd")).collect()
    times = log.dropna(subset="entered").groupby("candidate_id")["entered"].max().rename("last")
    for label in ("Sourced", "Hired"):
        times = pd.merge(times, log[log["stage_name"] == label].groupby("candidate_id")["entered"].min().rename(label), how="left", on="candidate_id")
    cases = people.merge(times, on="candidate_id")
    years = pd.to_numeric(cases["years_experience"].str.strip().where(cases["years_experience"].str.strip().str.fullmatch(r"[\d.]+").eq(True)))
    channel = cases["source_channel"].str.strip().str.lower()
    lasted = (cases["Hired"].fillna(cases["last"]) - cases["Sourced"]).dt.total_seconds()
    names = [r.factor for r in found[:-1]]
    hires = channel[cases["Hired"].notna() & (lasted > 0) & years.notna() & channel.ne("")].value_counts()
    assert found[-1].factor == "years_experience" and set(hires.index) - set(names) == {hires.index[0]}
    keep = (lasted > 0) & years.notna() & channel.isin(hires.index)
    x = np.column_stack([*[channel[keep] == name for name in names], years[keep]]).astype(float)
    lasted, hired, b = lasted[keep].to_numpy(), cases["Hired"][keep].notna().to_numpy(), np.log([r.hazard_ratio for r in found])
    gradient = np.zeros(len(b))
    for i in np.flatnonzero(hired):
        at_risk = x[lasted >= lasted[i]]
        weight = np.exp(at_risk @ b)
        gradient += x[i] - weight @ at_risk / weight.sum()
    assert len(gradient) > 3 and np.abs(gradient).max() < 1e-5 * hired.sum()


def test_tables_without_scores_or_hires_give_no_rows(spark):
    from hirepath.operators import fairness, hazards, nowcast

    log = rows.events(spark, [(1, 1, "Sourced", "2025-01-01T00:00:00", None)])
    assert fairness.adjusted_candidate_scores(rows.scorecards(spark, [])).collect() == []
    assert hazards.hiring_speed_factors(rows.candidates(spark, [{"candidate_id": 1, "full_name": "x"}]), log).collect() == []
    assert nowcast.weekly_entries_nowcast(log.limit(0)).collect() == []
