"""Headline KPIs as (metric, value DOUBLE) rows.

The event-based KPIs come from one per-candidate rollup of the log joined to the candidates
that have a scorecard, so a single pass answers the stage counts, the stale count and both
rates; only the marker-label count needs a second, shuffle-light pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import ratio_half_even
from hirepath.operators.events import stale_condition
from hirepath.operators.hygiene import candidate_rollup, distinct_event_count
from hirepath.spec import DEFAULT_SPEC, FunnelSpec
from hirepath.operators.ordering import order_small

SUMMARY_ORDER = (
    "open_roles",
    "total_candidates",
    "offers",
    "hired",
    "rejected",
    "withdrawn",
    "offer_acceptance_rate",
    "stale_candidates_gt_7d",
    "invalid_stage_events",
    "panel_candidates",
    "scorecard_completion_rate",
)


def metric_rows(row: DataFrame, names) -> DataFrame:
    """Turn one row of named values into (metric, value) rows, NULL values kept, in order."""
    stack = ", ".join(f"'{name}', {i}, CAST(`{name}` AS DOUBLE)" for i, name in enumerate(names))
    return row.select(F.expr(f"stack({len(names)}, {stack}) as (metric, ord, value)")).select(
        "metric", "value", "ord"
    )


def _open_roles(roles: DataFrame) -> DataFrame:
    return roles.agg(F.count_if(F.col("status") == "Open").alias("open_roles"))


def _total_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.agg(F.count(F.lit(1)).alias("total_candidates"))


def _stage_counts(
    events: DataFrame, scorecards: DataFrame | None, spec: FunnelSpec, rollup: DataFrame | None = None
) -> DataFrame:
    rollup = rollup or candidate_rollup(events, scorecards, spec)
    counts = rollup.agg(
        F.count_if("has_offer").alias("offers"),
        F.count_if("has_hired").alias("hired"),
        F.count_if("has_rejected").alias("rejected"),
        F.count_if("has_withdrawn").alias("withdrawn"),
        F.count_if("has_panel").alias("panel_candidates"),
        F.count_if("has_stale").alias("stale_candidates_gt_7d"),
        *(
            [F.count_if(F.col("has_panel") & F.col("has_scorecard")).alias("panel_with_scorecards")]
            if scorecards is not None
            else []
        ),
    )
    rates = {"offer_acceptance_rate": ratio_half_even(F.col("hired"), F.col("offers"))}
    if scorecards is not None:
        rates["scorecard_completion_rate"] = ratio_half_even(
            F.col("panel_with_scorecards"), F.col("panel_candidates")
        )
    return counts.withColumns(rates)


def _stale_candidates(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    stale = events.filter(stale_condition(spec))
    return stale.agg(F.count_distinct("candidate_id").alias("stale_candidates_gt_7d"))


def _invalid_marker(events: DataFrame, spec: FunnelSpec, rollup: DataFrame | None = None) -> DataFrame:
    if rollup is not None and "marker_events" in rollup.columns:
        return rollup.agg(F.coalesce(F.sum("marker_events"), F.lit(0)).alias("invalid_stage_events"))
    return events.agg(distinct_event_count(F.col("stage_name") == spec.invalid_marker).alias("invalid_stage_events"))


def _one(row: DataFrame, name: str) -> DataFrame:
    return metric_rows(row, [name]).drop("ord")


def kpi_open_roles(roles: DataFrame) -> DataFrame:
    """Job openings whose status is exactly 'Open'."""
    return _one(_open_roles(roles), "open_roles")


def kpi_total_candidates(candidates: DataFrame) -> DataFrame:
    """Candidate rows, repeated people included."""
    return _one(_total_candidates(candidates), "total_candidates")


def kpi_stage_candidates(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct candidates with an Offer, Hired, Rejected, Withdrawn and Panel stay."""
    names = ["offers", "hired", "rejected", "withdrawn", "panel_candidates"]
    return order_small(metric_rows(_stage_counts(events, None, spec), names), "ord").drop("ord")


def kpi_offer_acceptance_rate(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Hired over offered candidates, 3 decimals with exact halves to even; NULL without offers."""
    return _one(_stage_counts(events, None, spec), "offer_acceptance_rate")


def kpi_invalid_stage_events(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct events labelled exactly with the marker label."""
    return _one(_invalid_marker(events, spec), "invalid_stage_events")


def kpi_stale_candidates(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct candidates with a finished stay longer than seven days."""
    return _one(_stale_candidates(events, spec), "stale_candidates_gt_7d")


def kpi_panel_with_scorecards(events: DataFrame, scorecards: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Panel candidates with at least one scorecard."""
    return _one(_stage_counts(events, scorecards, spec), "panel_with_scorecards")


def kpi_scorecard_completion_rate(events: DataFrame, scorecards: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of panel candidates with a scorecard, 3 decimals with halves to even."""
    return _one(_stage_counts(events, scorecards, spec), "scorecard_completion_rate")


def kpi_summary(
    roles: DataFrame,
    candidates: DataFrame,
    events: DataFrame,
    scorecards: DataFrame,
    spec: FunnelSpec = DEFAULT_SPEC,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """The eleven headline KPIs in their fixed order; a NULL rate stays as a row.

    ``rollup`` is the ``candidate_rollup`` where other reports share it.
    """
    rows = [
        metric_rows(_open_roles(roles), ["open_roles"]),
        metric_rows(_total_candidates(candidates), ["total_candidates"]),
        metric_rows(
            _stage_counts(events, scorecards, spec, rollup),
            [
                "offers",
                "hired",
                "rejected",
                "withdrawn",
                "offer_acceptance_rate",
                "stale_candidates_gt_7d",
                "panel_candidates",
                "scorecard_completion_rate",
            ],
        ),
        metric_rows(_invalid_marker(events, spec, rollup), ["invalid_stage_events"]),
    ]
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    order = F.create_map(*[x for i, name in enumerate(SUMMARY_ORDER) for x in (F.lit(name), F.lit(i))])
    return order_small(out, order[F.col("metric")]).drop("ord")
