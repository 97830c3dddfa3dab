"""Weekly trends by the Monday week of a stay's entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import is_present, parse_time, year_week
from hirepath.operators.events import distinct_events, step_flags
from hirepath.spec import DEFAULT_SPEC, FunnelSpec
from hirepath.operators.ordering import order_small


def _dated(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    # The week is derived from the date column, so the entry text is parsed once per row.
    kept = events.filter(is_present(F.col("entered_stage_at")) & (F.col("stage_name") != spec.invalid_marker))
    dated = kept.withColumn("entered_date", F.to_date(parse_time(F.col("entered_stage_at"))))
    return dated.withColumn("year_week", year_week(F.col("entered_date")))


def event_weeks(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each distinct stay with an entry text and a label other than the marker, with its week.

    An entry that is not a real calendar time keeps its row with a NULL date and week.
    """
    rows = distinct_events(events, "candidate_id", "stage_name", "entered_stage_at")
    return _dated(rows, spec).select("candidate_id", "stage_name", "entered_date", "year_week")


def _week_flags(events: DataFrame, spec: FunnelSpec, keys=("year_week", "candidate_id")) -> DataFrame:
    # Distinct candidates per week and step, as flags per (week, candidate) summed afterwards:
    # two plain aggregates instead of one multi-distinct aggregate that multiplies rows.
    return _dated(events.select("candidate_id", "stage_name", "entered_stage_at"), spec).groupBy(*keys).agg(
        *step_flags(spec)
    )


def _week_sums(spec: FunnelSpec) -> list[F.Column]:
    return [F.sum(f"reached_{s}").alias(s) for s in spec.step_names]


def weekly_metrics(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entry week: distinct candidates entering each step; the NULL week is one group."""
    return (
        _week_flags(events, spec)
        .groupBy("year_week")
        .agg(*_week_sums(spec))
        .transform(lambda df: order_small(df, F.col("year_week").asc_nulls_first()))
    )


def weekly_metrics_by_role(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The weekly step counts split by the candidate's target role, known candidates only."""
    roles = candidates.select("candidate_id", "target_role")
    return (
        _week_flags(events, spec)
        .join(roles, "candidate_id", "inner")
        .groupBy("target_role", "year_week")
        .agg(*_week_sums(spec))
    )


def approx_weekly_distinct_candidates(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct candidates per entry week over stays with a valid label.

    HyperLogLog++ sketches merge map-side, so a week's estimate never needs its candidates in
    one place; ``rsd`` is the relative standard deviation of the estimate.
    """
    rows = _dated(events.select("candidate_id", "stage_name", "entered_stage_at"), spec)
    return (
        rows.filter(F.col("stage_name").isin(*spec.valid_labels))
        .groupBy("year_week")
        .agg(F.approx_count_distinct("candidate_id", rsd).alias("approx_candidates"))
    )
