"""Streams over hand-built arrivals: repeats, late rows, failures and restarts."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hirepath.operators import aging, cleaning, funnel
from hirepath.sources.schemas import STAGE_EVENTS
from hirepath.streaming import current_stage, ingest, running, stale, waiting
from hirepath.streaming.source import read_event_stream, run_to_end

from .oracle import first_difference, same_rows
from .rows import candidates

LATE = dt.datetime(2026, 6, 1)


def rows(spec):
    out = []
    for event_id, candidate_id, stage, entered, exited, recorded in spec:
        out.append((event_id, candidate_id, stage, entered, exited, None, "rec.a", recorded))
    return out


ARRIVALS = [
    rows(
        [
            (1, 1, "Sourced", "2026-01-01T00:00:00", "2026-01-02T00:00:00", dt.datetime(2026, 1, 2)),
            (2, 1, "Contacted", "2026-01-02T00:00:00", "2026-01-20T00:00:00", dt.datetime(2026, 1, 20)),
            (3, 2, "Sourced", "2026-01-05T00:00:00", None, dt.datetime(2026, 1, 5)),
            (4, 2, "panel", "2026-01-06T00:00:00", None, dt.datetime(2026, 1, 6)),
        ]
    ),
    rows(
        [
            (2, 1, "Contacted", "2026-01-02T00:00:00", "2026-01-20T00:00:00", dt.datetime(2026, 1, 20)),
            (5, 1, "Hired", "2026-01-21T00:00:00", None, dt.datetime(2026, 1, 21)),
            (6, 3, "Offer", "2025-12-29T00:00:00", "2026-01-30T00:00:00", LATE),
        ]
    ),
    rows(
        [
            (1, 1, "Sourced", "2026-01-01T00:00:00", "2026-01-02T00:00:00", dt.datetime(2026, 1, 2)),
            (7, 2, "Rejected", "2026-01-07T00:00:00", None, LATE),
            (8, 9, "Sourced", "2026-01-07T00:00:00", None, LATE),
        ]
    ),
]


def land(spark, landing, i):
    spark.createDataFrame(ARRIVALS[i], STAGE_EVENTS).write.parquet(os.path.join(landing, f"arrival-{i}"))


def all_rows(spark):
    return spark.createDataFrame([r for a in ARRIVALS for r in a], STAGE_EVENTS)


def run_arrivals(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    for i in range(len(ARRIVALS)):
        land(spark, landing, i)
        run_to_end(start(read_event_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)))


def test_ingest_replays_a_failed_batch_without_double_rows(spark, tmp_path):
    table, quarantine, checkpoint = str(tmp_path / "events"), str(tmp_path / "quarantine"), str(tmp_path / "ck")
    landing = str(tmp_path / "landing")
    land(spark, landing, 0)
    # A plain file where the quarantine folder should be makes the first batch fail after the
    # events table was already written.
    blocker = tmp_path / "quarantine"
    blocker.write_text("in the way")
    failed = ingest.start_event_ingest(read_event_stream(spark, os.path.join(landing, "*")), table, quarantine, checkpoint)
    with pytest.raises(StreamingQueryException):
        failed.awaitTermination()
    blocker.unlink()
    for i in (1, 2):
        land(spark, landing, i)
    run_to_end(ingest.start_event_ingest(read_event_stream(spark, os.path.join(landing, "*")), table, quarantine, checkpoint))
    stored = ingest.stored_events(spark, table)
    want = all_rows(spark).distinct()
    assert same_rows(stored.collect(), want.collect()), first_difference(stored.collect(), want.collect())
    bad = ingest.stored_events(spark, quarantine)
    assert same_rows(bad.collect(), cleaning.invalid_stage_events(want).collect())


def test_running_funnel_and_weekly_counts_match_the_batch_reports(spark, tmp_path):
    counts, checkpoint = str(tmp_path / "counts"), str(tmp_path / "ck")
    run_arrivals(spark, tmp_path, lambda s: running.start_funnel_counts(s, counts, checkpoint))
    got = running.funnel_from_counts(spark, counts).collect()
    want = funnel.funnel_metrics(all_rows(spark)).collect()
    assert same_rows(got, want), first_difference(got, want)


def test_running_weekly_counts_keep_late_rows(spark, tmp_path):
    from hirepath.operators import weekly

    counts, checkpoint = str(tmp_path / "weekly"), str(tmp_path / "ck2")
    (tmp_path / "w").mkdir()
    run_arrivals(spark, tmp_path / "w", lambda s: running.start_weekly_counts(s, counts, checkpoint))
    got = running.weekly_from_counts(spark, counts).collect()
    want = weekly.weekly_metrics(all_rows(spark)).collect()
    assert same_rows(got, want), first_difference(got, want)
    assert any(r.year_week == "2025-52" and r.offer == 1 for r in got)


def test_stale_stays_are_emitted_once(spark, tmp_path):
    out, checkpoint = str(tmp_path / "stale"), str(tmp_path / "ck")
    run_arrivals(spark, tmp_path, lambda s: stale.start_stale_stays(s, out, checkpoint))
    got = spark.read.parquet(out).collect()
    want = aging.stage_aging_report(all_rows(spark)).collect()
    assert len(got) == 2
    assert same_rows(got, want), first_difference(got, want)


def test_waits_are_reported_once_and_while_they_go_on(spark, tmp_path):
    def day(n, hour=0):
        return dt.datetime(2026, 1, n, hour)

    def event(event_id, candidate_id, stage, recorded, entered="2026-01-01T00:00:00"):
        return (event_id, candidate_id, stage, entered, None, None, "rec.a", recorded)

    arrivals = [
        # Candidate 1 moves on after exactly seven days, candidate 2 an hour later; 3 is done.
        [event(1, 1, "Sourced", day(1)), event(2, 2, "Panel", day(1)), event(3, 2, "Offer", day(1), "2025-12-01T00:00:00"), event(4, 3, "Hired", day(1))],
        [event(5, 1, "Contacted", day(8)), event(6, 2, "Offer", day(8, 1)), event(2, 2, "Panel", day(1))],
        # Nothing happens to 1 and 2 any more; 5 is recorded at the last moment of the arrival before.
        [event(7, 4, "Sourced", day(15, 1)), event(8, 5, "Sourced", day(8, 1))],
        [event(9, 4, "Rejected", day(16), "2026-01-02T00:00:00"), event(6, 2, "Offer", day(8, 1))],
    ]
    landing, out, checkpoint, seen = str(tmp_path / "landing"), str(tmp_path / "waiting"), str(tmp_path / "ck"), []
    for i, arrival in enumerate(arrivals):
        spark.createDataFrame(arrival, STAGE_EVENTS).write.parquet(os.path.join(landing, f"arrival-{i}"))
        run_to_end(waiting.start_waiting_candidates(read_event_stream(spark, os.path.join(landing, "*")), out, checkpoint))
        seen.append(sorted(map(tuple, spark.read.parquet(out).collect())))
    second = [(2, day(1), "Panel")]
    third = sorted([*second, (1, day(8), "Contacted")])
    assert seen == [[], second, third, sorted([*third, (2, day(8, 1), "Offer"), (5, day(8, 1), "Sourced")])]


def test_current_stage_follows_the_latest_stay_only(spark, tmp_path):
    people = candidates(
        spark,
        [
            {"candidate_id": 1, "full_name": "A", "current_stage": "Sourced", "owner": " x "},
            {"candidate_id": 2, "full_name": "B", "current_stage": None},
            {"candidate_id": 3, "full_name": "C", "current_stage": "Offer"},
            {"candidate_id": 4, "full_name": "D", "current_stage": "Panel"},
        ],
    )
    table, checkpoint = str(tmp_path / "candidates"), str(tmp_path / "ck")
    current_stage.store_initial(spark, people, table)
    run_arrivals(spark, tmp_path, lambda s: current_stage.start_current_stage(spark, s, table, checkpoint))
    stored = current_stage.read_candidates(spark, table)
    got = {r.candidate_id: r.current_stage for r in stored.collect()}
    # Candidate 2's late Rejected stay is its latest entry, so it wins; candidate 4 has no stays.
    assert got == {1: "Hired", 2: "Rejected", 3: "Offer", 4: "Panel"}
    want = cleaning.sync_current_stage(people, all_rows(spark))
    assert same_rows(stored.collect(), want.collect()), first_difference(stored.collect(), want.collect())
    assert stored.filter(F.col("candidate_id") == 1).first().owner == " x "
    current_stage.compact(spark, table)
    compacted = current_stage.read_candidates(spark, table)
    assert same_rows(compacted.collect(), want.collect())
    current_stage.compact(spark, table)
    assert same_rows(current_stage.read_candidates(spark, table).collect(), want.collect())


def test_state_of_waits_is_kept_by_groups_of_candidates(spark, tmp_path):
    """A call for each candidate takes too long for a large log."""
    arrival = [(i, i, "Sourced", "2026-01-01T00:00:00", None, None, "rec.a", dt.datetime(2026, 1, 1)) for i in range(3 * waiting.BUCKETS)]
    arrival.append((10_000, 10_000, "Hired", "2026-01-09T00:00:00", None, None, "rec.a", dt.datetime(2026, 1, 9)))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "waiting")
    spark.createDataFrame(arrival, STAGE_EVENTS).write.parquet(os.path.join(landing, "arrival-0"))
    query = waiting.start_waiting_candidates(read_event_stream(spark, os.path.join(landing, "*")), out, str(tmp_path / "ck"))
    run_to_end(query)
    assert spark.read.parquet(out).count() == 3 * waiting.BUCKETS
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= waiting.BUCKETS
