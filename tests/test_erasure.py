"""Erased people leave no personal data behind and change no report."""

import pandas as pd
import pytest

from hirepath.operators import cleaning, funnel, kpis
from hirepath.plans import erasure
from .rows import candidates, events, scorecards

KEPT = ["stage_events", "job_roles", "talent_market_map"]


def reports(tables):
    people, log = tables["candidates"], tables["stage_events"]
    return [
        funnel.funnel_metrics(log).collect(),
        funnel.role_funnel_metrics(log, people).collect(),
        kpis.kpi_summary(tables["job_roles"], people, log, tables["scorecards"]).collect(),
        sorted(r.candidate_id for r in cleaning.dedupe_candidates(people).collect()),
    ]


def test_last_contact_of_a_person_counts_for_all_their_rows(spark):
    same = {"full_name": "Ada", "current_company": "Co", "target_role": "Dev"}
    people = candidates(
        spark,
        [
            {**same, "candidate_id": 1, "applied_at": "2020-01-01T00:00:00"},
            {**same, "candidate_id": 2, "full_name": " Ada "},
            {"candidate_id": 3, "full_name": "Bo", "applied_at": "2020-01-01T00:00:00"},
            {"candidate_id": 4, "full_name": "Cy", "applied_at": "unknown"},
            {"candidate_id": 5, "full_name": "Di", "applied_at": "2020-01-01T00:00:00"},
            {**same, "candidate_id": 7, "full_name": "Ed", "applied_at": "2020-01-01T00:00:00"},
            {**same, "candidate_id": 6, "full_name": "Ed"},
        ],
    )
    log = events(spark, [(1, 2, "Panel", "2023-01-01T00:00:00", "2024-03-31T00:00:00"), (2, 3, "Sourced", "2024-03-30T23:59:59", "pending")])
    cards = scorecards(spark, [{"scorecard_id": 1, "candidate_id": 5, "submitted_at": "2025-01-01T00:00:00"}])
    assert sorted(map(tuple, erasure.expired_people(people, log, cards).collect())) == [(3, 3), (6, 6), (7, 6)]


def test_only_older_rows_are_compared_with_expired_people(spark):
    times = ["2024-03-30T23:59:59", "unknown", None, "2024-03-31T00:00:00"]
    people = candidates(spark, [{"candidate_id": i, "applied_at": time} for i, time in enumerate(times)])
    everyone = people.selectExpr("candidate_id", "candidate_id AS person_id")
    found = erasure.with_person(people, everyone, "applied_at", erasure.KEEP_FROM)
    assert sorted((r.candidate_id, r.person_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, None)]
