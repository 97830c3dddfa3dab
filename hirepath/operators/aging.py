"""Stage aging: how long finished stays last, and which ones went stale.

Durations are exact whole seconds between two zone-less times; days are derived from them. Means
are computed from the summed seconds and rounded with integer arithmetic, so a tie such as 10.125
days always rounds to 10.13.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirepath.functions import days_half_up, is_present, mean_days_half_up, parse_time, seconds_to_days
from hirepath.functions.times import SECONDS_PER_DAY
from hirepath.operators.events import distinct_events, finished_stays, stale_condition
from hirepath.spec import DEFAULT_SPEC, FunnelSpec
from hirepath.operators.ordering import order_small

DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0)


def _stale(spec: FunnelSpec) -> F.Column:
    return F.col("seconds") > spec.stale_after_days * SECONDS_PER_DAY


def _moment(as_of: dt.datetime | str) -> F.Column:
    # Built from its text so that no time zone is applied to the moment.
    text = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%dT%H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def stage_durations(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Days spent in each distinct finished, non-terminal stay, unrounded.

    ``duration_days`` is NULL when a time does not parse; zero and negative durations stay.
    """
    return finished_stays(events, spec).select(
        "candidate_id",
        "stage_name",
        "entered_stage_at",
        "exited_stage_at",
        seconds_to_days(F.col("seconds")).alias("duration_days"),
    )


def _aging_aggregates() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.sum("seconds").alias("total_seconds"),
        F.count("seconds").alias("n_timed"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    ]


def _aging_columns() -> list[F.Column]:
    return [
        F.col("n_events"),
        mean_days_half_up(F.col("total_seconds"), F.col("n_timed")).alias("avg_days_in_stage"),
        days_half_up(F.col("min_seconds")).alias("min_days"),
        days_half_up(F.col("max_seconds")).alias("max_days"),
    ]


def stage_metrics(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, log_is_distinct: bool = False) -> DataFrame:
    """Per label as stored: stays (untimed ones included) and mean, min and max days, 2 decimals."""
    return (
        finished_stays(events, spec, log_is_distinct=log_is_distinct)
        .groupBy("stage_name")
        .agg(*_aging_aggregates())
        .select("stage_name", *_aging_columns())
        .transform(lambda df: order_small(df, "stage_name"))
    )


def stale_stays(
    events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, extra: tuple[str, ...] = (), log_is_distinct: bool = False
) -> DataFrame:
    """Distinct finished stays longer than the stale threshold, tested on exact seconds.

    The threshold is applied to the raw rows, so only stale rows are de-duplicated.
    """
    return finished_stays(events, spec, extra, only=stale_condition(spec), log_is_distinct=log_is_distinct)


def stage_aging_report(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, log_is_distinct: bool = False) -> DataFrame:
    """Every finished stay longer than seven days, longest first within each stage."""
    return (
        stale_stays(events, spec, log_is_distinct=log_is_distinct)
        .orderBy("stage_name", F.col("seconds").desc(), "candidate_id", "event_id")
        .select(
            "candidate_id",
            "stage_name",
            days_half_up(F.col("seconds")).alias("duration_days"),
            "entered_stage_at",
            "exited_stage_at",
        )
    )


def stage_aging_combined(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stage averages tagged STAGE_AVG stacked on stale stays tagged STALE.

    In a STALE row ``n_events`` holds the candidate id and ``avg_days_in_stage`` the rounded
    duration; ``min_days`` and ``max_days`` are NULL.
    """
    null = F.lit(None).cast("double")
    averages = stage_metrics(events, spec).select(F.lit("STAGE_AVG").alias("section"), "*")
    stale = stale_stays(events, spec).select(
        F.lit("STALE").alias("section"),
        "stage_name",
        F.col("candidate_id").alias("n_events"),
        days_half_up(F.col("seconds")).alias("avg_days_in_stage"),
        null.alias("min_days"),
        null.alias("max_days"),
    )
    return averages.unionByName(stale).orderBy("section", "stage_name")


def stage_metrics_by_role(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stage aging per (target role, label) for stays of known candidates.

    Stays are first summarised per (candidate, label), so the join with candidates moves a few
    rows per candidate instead of every stay.
    """
    per_candidate = finished_stays(events, spec).groupBy("candidate_id", "stage_name").agg(*_aging_aggregates())
    roles = candidates.select("candidate_id", "target_role")
    return (
        per_candidate.join(roles, "candidate_id", "inner")
        .groupBy("target_role", "stage_name")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("total_seconds").alias("total_seconds"),
            F.sum("n_timed").alias("n_timed"),
            F.min("min_seconds").alias("min_seconds"),
            F.max("max_seconds").alias("max_seconds"),
        )
        .select("target_role", "stage_name", *_aging_columns())
    )


def stale_stays_by_owner(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stale stays and distinct candidates per event owner, exactly as stored."""
    return (
        stale_stays(events, spec, extra=("owner",))
        .groupBy("owner")
        .agg(F.count(F.lit(1)).alias("n_stale_stays"), F.count_distinct("candidate_id").alias("n_candidates"))
    )


def open_stale_stays(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Active stays still open at ``as_of`` that have lasted more than seven days by then.

    A stay is open when its exit is NULL or ''; its entry must parse and not lie after
    ``as_of``. ``open_days`` is unrounded.
    """
    rows = distinct_events(events, "candidate_id", "stage_name", "entered_stage_at", "exited_stage_at")
    entered = parse_time(F.col("entered_stage_at"))
    seconds = (_moment(as_of) - entered).cast("long")
    return (
        rows.filter(F.col("stage_name").isin(*spec.active_stages) & ~is_present(F.col("exited_stage_at")))
        .withColumn("seconds", seconds)
        .filter(F.col("seconds").isNotNull() & (F.col("seconds") >= 0) & _stale(spec))
        .select(
            "event_id",
            "candidate_id",
            "stage_name",
            "entered_stage_at",
            seconds_to_days(F.col("seconds")).alias("open_days"),
        )
    )


def approx_stage_duration_quantiles(
    events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th-percentile days per label over timed finished stays.

    ``percentile_approx`` keeps a mergeable sketch per group, so the rank error stays within
    1/``accuracy`` of the group size however large a group grows.
    """
    days = seconds_to_days(F.col("seconds"))
    return (
        finished_stays(events, spec)
        .filter(F.col("seconds").isNotNull())
        .groupBy("stage_name")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"),
        )
        .select("stage_name", "n_events", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
    )


def stage_survival(events: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of stays still in their stage after each number of whole days (the Kaplan-Meier estimate).

    Averages over finished stays leave out those still open, which are often the longest. Here a
    stay without an exit by ``as_of`` counts as staying for as long as it has been seen. Stays that
    enter after ``as_of``, or whose times do not parse or are reversed, are left out. One row per
    active stage and number of days at which some stay ended: ``n_at_risk`` stays lasted at least
    that long, ``n_ended`` of them ended then.

    Stays are counted per stage and day first; the windows only see those counts.
    """
    active = events.filter(F.col("stage_name").isin(*spec.active_stages))
    rows = distinct_events(active, "stage_name", "entered_stage_at", "exited_stage_at")
    entered, exited, moment = parse_time(F.col("entered_stage_at")), parse_time(F.col("exited_stage_at")), _moment(as_of)
    is_open = ~is_present(F.col("exited_stage_at")) | F.coalesce(exited > moment, F.lit(False))
    lasted = (F.when(is_open, moment).otherwise(exited) - entered).cast("long")
    by_days = (
        rows.filter(entered <= moment)
        .select("stage_name", is_open.alias("is_open"), lasted.alias("seconds"))
        .filter(F.col("seconds") >= 0)
        .groupBy("stage_name", F.floor(F.col("seconds") / SECONDS_PER_DAY).alias("days"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_open")).alias("n_ended"))
    )
    stage = Window.partitionBy("stage_name")
    return (
        by_days.withColumn("n_at_risk", F.sum("n").over(stage.orderBy(F.desc("days"))))
        .withColumn("share_staying", F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(stage.orderBy("days")))
        .filter(F.col("n_ended") > 0)
        .select("stage_name", "days", "n_at_risk", "n_ended", "share_staying")
    )
