"""Data-quality checks. Each check returns one row (check_name, n), also when n is 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import is_missing, is_present, parse_time
from hirepath.operators.events import stale_condition, step_flags
from hirepath.spec import DEFAULT_SPEC, FunnelSpec
from hirepath.operators.ordering import order_small

CHECK_ORDER = (
    "missing_owner",
    "missing_target_role",
    "missing_current_stage",
    "duplicate_candidates",
    "invalid_stage_labels",
    "stage_date_issues_exited_le_entered",
    "hired_without_offer",
    "panel_without_scorecard",
)


def _check_rows(row: DataFrame, names) -> DataFrame:
    """Turn one row of named counts into (check_name, n) rows in the given order."""
    stack = ", ".join(f"'{name}', {i}, `{name}`" for i, name in enumerate(names))
    return row.select(F.expr(f"stack({len(names)}, {stack}) as (check_name, ord, n)")).select(
        "check_name", F.col("n").cast("long").alias("n"), "ord"
    )


def _missing_counts(candidates: DataFrame) -> DataFrame:
    return candidates.agg(
        F.count_if(is_missing(F.col("owner"))).alias("missing_owner"),
        F.count_if(is_missing(F.col("target_role"))).alias("missing_target_role"),
        F.count_if(is_missing(F.col("current_stage"))).alias("missing_current_stage"),
    )


def duplicate_candidate_groups(candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Groups of candidate rows with equal raw (name, company, role), NULL matching NULL."""
    return (
        candidates.groupBy(*spec.duplicate_key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("candidate_id").alias("min_candidate_id"))
        .filter(F.col("n_rows") > 1)
    )


def _duplicate_count(candidates: DataFrame, spec: FunnelSpec) -> DataFrame:
    groups = candidates.groupBy(*spec.duplicate_key).count()
    return groups.agg(F.count_if(F.col("count") > 1).alias("duplicate_candidates"))


def distinct_event_count(condition: F.Column) -> F.Column:
    """Distinct events meeting ``condition``.

    Rows failing the condition map to NULL, which the map-side partial aggregate collapses, so
    only matching rows reach the shuffle.
    """
    return F.count_distinct(F.when(condition, F.col("event_id")))


def _candidate_counts(candidates: DataFrame, spec: FunnelSpec) -> DataFrame:
    """The three missing-field counts and the duplicate-group count in one grouped pass."""
    groups = candidates.groupBy(*spec.duplicate_key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing(F.col("owner"))).alias("owner"),
        F.count_if(is_missing(F.col("target_role"))).alias("role"),
        F.count_if(is_missing(F.col("current_stage"))).alias("stage"),
    )
    return groups.agg(
        F.coalesce(F.sum("owner"), F.lit(0)).alias("missing_owner"),
        F.coalesce(F.sum("role"), F.lit(0)).alias("missing_target_role"),
        F.coalesce(F.sum("stage"), F.lit(0)).alias("missing_current_stage"),
        F.count_if(F.col("rows") > 1).alias("duplicate_candidates"),
    )


def _row_checks(spec: FunnelSpec) -> dict[str, F.Column]:
    """The two checks of single events, by name."""
    entered = parse_time(F.col("entered_stage_at"))
    exited = parse_time(F.col("exited_stage_at"))
    date_issue = (
        is_present(F.col("entered_stage_at"))
        & is_present(F.col("exited_stage_at"))
        & ~F.col("stage_name").isin(*spec.terminal_stages)
        & (exited <= entered)
    )
    checks = {"invalid_stage_labels": ~F.col("stage_name").isin(*spec.valid_labels), "stage_date_issues_exited_le_entered": date_issue}
    return {name: F.coalesce(check, F.lit(False)) for name, check in checks.items()}


def _event_row_counts(events: DataFrame, spec: FunnelSpec, rollup: DataFrame | None = None) -> DataFrame:
    checks = _row_checks(spec)
    if rollup is not None and set(checks) <= set(rollup.columns):
        return rollup.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in checks])
    # Rows that meet either check are few; copies of an event collapse before both are counted.
    flagged = events.select("event_id", *[check.alias(name) for name, check in checks.items()])
    found = flagged.filter(" or ".join(checks)).groupBy("event_id").agg(*[F.max(name).alias(name) for name in checks])
    return found.agg(*[F.count_if(name).alias(name) for name in checks])


def candidate_rollup(
    events: DataFrame, scorecards: DataFrame | None, spec: FunnelSpec = DEFAULT_SPEC, log_is_distinct: bool = False
) -> DataFrame:
    """One row per candidate of the log: funnel steps, exact-label flags, a stale-stay flag, and a scorecard flag.

    Repeated deliveries cannot change a flag, so the log is rolled up without de-duplication;
    both sides are reduced to one row per candidate before they meet, so the join is one-to-one.
    Where ``log_is_distinct``, events can be counted in the same pass, so the rollup also has each
    candidate's number of events that fail a check or carry the marker label.
    """
    counted = {**_row_checks(spec), "marker_events": F.col("stage_name") == spec.invalid_marker} if log_is_distinct else {}
    flags = events.groupBy("candidate_id").agg(
        *step_flags(spec),
        *[
            F.max(F.col("stage_name").isin(*labels)).alias(f"has_{name}")
            for name, labels in {
                "offer": (spec.offer_label,),
                "hired": (spec.hired_label,),
                "rejected": spec.step_labels("rejected"),
                "withdrawn": spec.step_labels("withdrawn"),
                "panel": (spec.panel_label,),
            }.items()
        ],
        F.max(F.coalesce(stale_condition(spec), F.lit(False))).alias("has_stale"),
        *[F.count_if(condition).alias(name) for name, condition in counted.items()],
    )
    if scorecards is None:
        return flags
    scored = scorecards.select("candidate_id").distinct().withColumn("has_scorecard", F.lit(True))
    return flags.join(scored, "candidate_id", "left").fillna(False, ["has_scorecard"])


def _rollup_counts(rollup: DataFrame) -> DataFrame:
    counts = [F.count_if(F.col("has_hired") & ~F.col("has_offer")).alias("hired_without_offer")]
    if "has_scorecard" in rollup.columns:
        counts.append(F.count_if(F.col("has_panel") & ~F.col("has_scorecard")).alias("panel_without_scorecard"))
    return rollup.agg(*counts)


def missing_owner(candidates: DataFrame) -> DataFrame:
    """Candidates whose owner is NULL or only spaces."""
    return _check_rows(_missing_counts(candidates), ["missing_owner"]).drop("ord")


def missing_target_role(candidates: DataFrame) -> DataFrame:
    """Candidates whose target role is NULL or only spaces."""
    return _check_rows(_missing_counts(candidates), ["missing_target_role"]).drop("ord")


def missing_current_stage(candidates: DataFrame) -> DataFrame:
    """Candidates whose current stage is NULL or only spaces."""
    return _check_rows(_missing_counts(candidates), ["missing_current_stage"]).drop("ord")


def duplicate_candidates(candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Groups of candidate rows sharing raw (name, company, role) with more than one row."""
    return _check_rows(_duplicate_count(candidates, spec), ["duplicate_candidates"]).drop("ord")


def invalid_stage_labels(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct events whose label, as stored, is none of the nine valid labels."""
    return _check_rows(_event_row_counts(events, spec), ["invalid_stage_labels"]).drop("ord")


def stage_date_issues_exited_le_entered(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct non-terminal events with both times parsing and exit at or before entry."""
    return _check_rows(_event_row_counts(events, spec), ["stage_date_issues_exited_le_entered"]).drop("ord")


def hired_without_offer(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Candidates with a Hired stay and no Offer stay, in any order."""
    return _check_rows(_rollup_counts(candidate_rollup(events, None, spec)), ["hired_without_offer"]).drop("ord")


def panel_without_scorecard(events: DataFrame, scorecards: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Candidates with a Panel stay and no scorecard of any kind."""
    panel = events.filter(F.col("stage_name") == spec.panel_label).select("candidate_id").distinct()
    missing = panel.join(scorecards.select("candidate_id").distinct(), "candidate_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("panel_without_scorecard")).transform(
        lambda row: _check_rows(row, ["panel_without_scorecard"]).drop("ord")
    )


def data_hygiene_report(
    candidates: DataFrame,
    events: DataFrame,
    scorecards: DataFrame,
    spec: FunnelSpec = DEFAULT_SPEC,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """The eight checks stacked in their fixed order.

    The four candidate checks share one grouped pass, the two row checks one pass over the log,
    and the two candidate-level checks one per-candidate rollup joined to the scored candidates,
    which is ``rollup`` where other reports share it.
    """
    parts = [
        _check_rows(_candidate_counts(candidates, spec), CHECK_ORDER[:4]),
        _check_rows(_event_row_counts(events, spec, rollup), CHECK_ORDER[4:6]),
        _check_rows(_rollup_counts(rollup or candidate_rollup(events, scorecards, spec)), CHECK_ORDER[6:8]),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    offset = {name: i for i, name in enumerate(CHECK_ORDER)}
    order = F.create_map(*[x for name, i in offset.items() for x in (F.lit(name), F.lit(i))])
    return order_small(report, order[F.col("check_name")]).drop("ord")


def orphan_stage_events(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct events whose candidate_id names no candidate.

    The orphan ids are found on per-candidate rows first; only events of those ids are then
    selected, so the log is never joined against the full candidate table row by row.
    """
    ids = events.select("candidate_id").distinct()
    orphan_ids = ids.join(candidates.select("candidate_id"), "candidate_id", "left_anti")
    # Dealt out by another key, the ids are counted before they meet the log, and few ids are then sent to
    # its rows. Left where they were compared, they would draw all events of a candidate into one task.
    return dedupe_orphans(events, orphan_ids.repartition(F.xxhash64("candidate_id")))


def dedupe_orphans(events: DataFrame, orphan_ids: DataFrame) -> DataFrame:
    return events.join(orphan_ids, "candidate_id", "left_semi").distinct().select(events.columns)


MARKET_CHECKS = ("repeated_rows", "inverted_bands", "missing_band", "missing_role_family", "missing_location")


def market_map_issues(market: DataFrame) -> DataFrame:
    """(check_name, n) data-quality counts of the market pay map, in a fixed order.

    repeated_rows: rows that exactly repeat an earlier row (a pair adds 1); inverted_bands: the
    low end above the high end; missing_band: either end NULL; missing_role_family and
    missing_location: NULL or only spaces.
    """
    groups = market.groupBy(*market.columns).agg(F.count(F.lit(1)).alias("rows"))
    row = groups.agg(
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("est_comp_low") > F.col("est_comp_high"), F.col("rows"))), F.lit(0)).alias("inverted_bands"),
        F.coalesce(
            F.sum(F.when(F.col("est_comp_low").isNull() | F.col("est_comp_high").isNull(), F.col("rows"))), F.lit(0)
        ).alias("missing_band"),
        F.coalesce(F.sum(F.when(is_missing(F.col("role_family")), F.col("rows"))), F.lit(0)).alias("missing_role_family"),
        F.coalesce(F.sum(F.when(is_missing(F.col("location")), F.col("rows"))), F.lit(0)).alias("missing_location"),
    )
    return order_small(_check_rows(row, MARKET_CHECKS), "ord").drop("ord")
