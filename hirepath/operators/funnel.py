"""Reach-based funnels.

A candidate reaches a step when some stay carries one of the step's labels, whatever the order
or times; later steps do not imply earlier ones, so a conversion ratio may exceed 1. Each funnel
first rolls the log up to one row of flags per candidate, then joins that row to the candidate's
attributes: the log is never joined row by row, so a candidate holding a large share of the log
adds no skew to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import is_missing, parse_time, ratio_half_up, strip_text, year_week
from hirepath.operators.events import step_flags
from hirepath.spec import DEFAULT_SPEC, FunnelSpec
from hirepath.operators.ordering import order_small


def stage_reach(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, stage: F.Column | None = None) -> DataFrame:
    """One row per candidate with a 0/1 ``reached_<step>`` flag per funnel step."""
    if stage is not None:
        events = events.withColumn("stage_name", stage)
    return events.groupBy("candidate_id").agg(*step_flags(spec))


def funnel_columns(spec: FunnelSpec = DEFAULT_SPEC, exits: bool = True) -> list[F.Column]:
    """Counts and conversion ratios from summed ``n_<step>`` columns, in report order."""
    ratios = {num: (name, den) for name, num, den in spec.ratio_columns()}
    out = []
    for step in spec.conversion_steps:
        out.append(F.col(f"n_{step}"))
        if step in ratios:
            name, den = ratios[step]
            out.append(ratio_half_up(F.col(f"n_{step}"), F.col(f"n_{den}")).alias(name))
    if exits:
        out += [F.col(f"n_{s}") for s in spec.step_names if s not in spec.conversion_steps]
    return out


def _step_sums(spec: FunnelSpec, steps=None) -> list[F.Column]:
    return [F.sum(f"reached_{s}").alias(f"n_{s}") for s in (steps or spec.step_names)]


def funnel_metrics(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: candidates reaching each step and the ratio of each step to the one before.

    Ratios are rounded to 3 decimals with halves away from zero and are NULL on a zero divisor.
    With no events every column is NULL.
    """
    return stage_reach(events, spec).agg(*_step_sums(spec)).select(*funnel_columns(spec))


def funnel_by(
    events: DataFrame,
    candidates: DataFrame,
    column: str,
    spec: FunnelSpec = DEFAULT_SPEC,
    drop_missing: bool = False,
    reach: DataFrame | None = None,
) -> DataFrame:
    """The funnel per value of a candidate attribute, without the exit columns.

    Events of unknown candidates drop out; the attribute is grouped exactly as stored, NULL
    forming its own group unless ``drop_missing`` removes NULL and space-only values. ``reach`` holds
    the columns of ``stage_reach`` where other reports share them.
    """
    people = candidates.select("candidate_id", column)
    if drop_missing:
        people = people.filter(~is_missing(F.col(column)))
    steps = spec.conversion_steps
    known = (reach or stage_reach(events, spec)).join(people, "candidate_id", "inner")
    return (
        known.groupBy(column)
        .agg(*_step_sums(spec, steps))
        .select(F.col(column), *funnel_columns(spec, exits=False))
        .orderBy(F.col("n_sourced").desc(), F.col(column).asc_nulls_first())
    )


def role_funnel_metrics(
    events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, reach: DataFrame | None = None
) -> DataFrame:
    """The funnel per target role, leaving out candidates whose role is NULL or only spaces."""
    return funnel_by(events, candidates, "target_role", spec, drop_missing=True, reach=reach)


def owner_funnel(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The funnel per candidate owner (recruiter), every owner value including NULL and ''."""
    return funnel_by(events, candidates, "owner", spec)


def source_channel_funnel(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The funnel per source channel, NULL forming its own group."""
    return funnel_by(events, candidates, "source_channel", spec)


def clean_funnel_metrics(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The overall funnel over cleaned events of known candidates.

    Labels count after stripping surrounding white space, and quarantined events not at all: with
    no valid event of a known candidate every column is NULL.
    """
    label = strip_text(F.col("stage_name"))
    reach = stage_reach(events.filter(label.isin(*spec.valid_labels)), spec, stage=label)
    known = reach.join(candidates.select("candidate_id"), "candidate_id", "left_semi")
    return known.agg(*_step_sums(spec)).select(*funnel_columns(spec))


def weekly_cohort_funnel(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Reach counts per application-week cohort of candidates with at least one event.

    The cohort is the Monday week of ``applied_at``; an unknown application time gives the NULL
    cohort.
    """
    applied = candidates.select("candidate_id", F.to_date(parse_time(F.col("applied_at"))).alias("applied_date"))
    cohort = applied.select("candidate_id", year_week(F.col("applied_date")).alias("cohort_week"))
    reach = stage_reach(events, spec).join(cohort, "candidate_id", "inner")
    return (
        reach.groupBy("cohort_week")
        .agg(F.count(F.lit(1)).alias("n_candidates"), *_step_sums(spec))
        .transform(lambda df: order_small(df, F.col("cohort_week").asc_nulls_first()))
    )
