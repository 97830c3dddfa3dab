"""Building small input tables for tests."""

from __future__ import annotations

import datetime as dt

from hirepath.sources.schemas import CANDIDATES, JOB_ROLES, SCORECARDS, STAGE_EVENTS

RECORDED = dt.datetime(2025, 1, 1)


def events(spark, rows):
    """Stage events from (event_id, candidate_id, stage_name, entered, exited[, owner]) tuples."""
    full = []
    for r in rows:
        event_id, candidate_id, stage, entered, exited = r[:5]
        owner = r[5] if len(r) > 5 else "rec.a"
        full.append((event_id, candidate_id, stage, entered, exited, None, owner, RECORDED))
    return spark.createDataFrame(full, STAGE_EVENTS)


def candidates(spark, rows):
    """Candidates from dicts; unspecified columns are NULL."""
    names = [f.name for f in CANDIDATES.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CANDIDATES)


def scorecards(spark, rows):
    names = [f.name for f in SCORECARDS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCORECARDS)


def roles(spark, rows):
    names = [f.name for f in JOB_ROLES.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_ROLES)
