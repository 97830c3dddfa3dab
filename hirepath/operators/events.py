"""Views of the stage-event log shared by the reports.

The log may deliver a row twice; the copy is equal in every column, so a row is identified by
its ``event_id``. Reports that count rows first reduce the log to distinct rows of only the
columns they need, which keeps the de-duplicating shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import is_present, parse_time
from hirepath.spec import DEFAULT_SPEC, FunnelSpec


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows of the log, projected on ``event_id`` and ``columns``."""
    keep = ["event_id", *[c for c in columns if c != "event_id"]]
    return events.select(*keep).distinct()


def dedupe_stage_events(events: DataFrame) -> DataFrame:
    """The log with exact repeated deliveries kept once; values are not touched."""
    return events.distinct()


def entry_order_key(parsed: str = "entered") -> F.Column:
    """Sort key of a stay by entry time in which an unknown entry counts as the latest.

    ``parsed`` names a column holding the parsed entry time. A struct (unknown, entry time,
    event_id): unknown is 1 for a NULL, blank or unparseable entry, so those stays sort after
    every dated one and among themselves by ``event_id``.
    """
    ts = F.col(parsed)
    return F.struct(
        F.when(ts.isNull(), 1).otherwise(0).alias("unknown"),
        ts.alias("entered"),
        F.col("event_id").alias("event_id"),
    )


def latest_stage(events: DataFrame) -> DataFrame:
    """(candidate_id, latest_stage): the label of each candidate's latest-entered stay.

    The latest stay has the greatest entry time; an unknown entry counts as later than every
    time and ties go to the higher ``event_id``. ``max_by`` is a plain aggregate, so a candidate
    holding a large share of the log is reduced map-side and never gathered into one task.
    """
    parsed = events.withColumn("entered", parse_time(F.col("entered_stage_at")))
    return parsed.groupBy("candidate_id").agg(F.max_by(F.col("stage_name"), entry_order_key()).alias("latest_stage"))


def step_flags(spec: FunnelSpec = DEFAULT_SPEC, stage: str = "stage_name") -> list[F.Column]:
    """One 0/1 aggregate per funnel step: does the group hold a stay with that step's label."""
    return [
        F.max(F.when(F.col(stage).isin(*labels), 1).otherwise(0)).alias(f"reached_{name}")
        for name, labels in spec.steps
    ]


def stale_condition(spec: FunnelSpec = DEFAULT_SPEC) -> F.Column:
    """True for a row that is a finished, non-terminal stay longer than the stale threshold.

    Evaluated on a raw row, so it can feed duplicate-insensitive aggregates directly.
    """
    seconds = (parse_time(F.col("exited_stage_at")) - parse_time(F.col("entered_stage_at"))).cast("long")
    return (
        is_present(F.col("entered_stage_at"))
        & is_present(F.col("exited_stage_at"))
        & ~F.col("stage_name").isin(*spec.terminal_stages, spec.invalid_marker)
        & (seconds > spec.stale_after_days * 86400)
    )


def finished_stays(
    events: DataFrame,
    spec: FunnelSpec = DEFAULT_SPEC,
    extra: tuple[str, ...] = (),
    only: F.Column | None = None,
    log_is_distinct: bool = False,
) -> DataFrame:
    """Distinct finished, non-terminal stays with their length in whole seconds.

    A stay is kept when both times hold text and its label is neither terminal nor the marker
    label, compared as stored. ``seconds`` is NULL when either time does not parse. ``only``
    narrows the raw rows further before they are de-duplicated, so that only the rows a report
    needs are shuffled. ``log_is_distinct`` states that the log holds no repeated rows (as a
    loaded table does), which skips the de-duplicating shuffle.
    """
    keep = (
        is_present(F.col("entered_stage_at"))
        & is_present(F.col("exited_stage_at"))
        & ~F.col("stage_name").isin(*spec.terminal_stages, spec.invalid_marker)
    )
    if only is not None:
        keep = keep & only
    cols = ("candidate_id", "stage_name", "entered_stage_at", "exited_stage_at", *extra)
    kept = events.filter(keep)
    rows = kept.select("event_id", *cols) if log_is_distinct else distinct_events(kept, *cols)
    seconds = (parse_time(F.col("exited_stage_at")) - parse_time(F.col("entered_stage_at"))).cast("long")
    return rows.withColumn("seconds", seconds)
