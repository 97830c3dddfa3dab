"""Job openings against the candidates who target them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import strip_text
from hirepath.operators.events import latest_stage
from hirepath.operators.journeys import stage_to_hire_probability
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

COVERAGE_STEPS = ("sourced", "contacted", "screen", "interview", "offer", "hired", "rejected", "withdrawn")


def _openings(roles: DataFrame) -> DataFrame:
    """Openings, open ones and their headcount per stripped role name."""
    is_open = F.col("status") == "Open"
    return roles.groupBy(strip_text(F.col("role_name")).alias("role_name")).agg(
        F.count(F.lit(1)).alias("openings"),
        F.count_if(is_open).alias("open_openings"),
        F.coalesce(F.sum(F.when(is_open, F.coalesce(F.col("headcount"), F.lit(0)))), F.lit(0)).alias("open_headcount"),
    )


def open_role_coverage(roles: DataFrame, candidates: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per role name with at least one opening: openings, open headcount and where candidates are.

    Role names are compared after stripping white space, on both sides. ``open_openings`` counts
    openings whose status is exactly 'Open' and ``open_headcount`` sums their headcount (NULL as
    0). ``n_candidates`` counts candidates targeting the role; ``at_<step>`` counts those whose
    latest stay (by the rule of ``sync_current_stage``) carries a label of that step, ``at_other``
    those where it carries any other label, and ``no_stays`` those without any stay, so these add up. Candidates are counted per (role, step) before they
    meet the openings, so the join moves a few rows per role.
    """
    step = F.lit(None).cast("string")
    for name, labels in spec.steps:
        if name in COVERAGE_STEPS:
            step = F.when(F.col("latest_stage").isin(*labels), F.lit(name)).otherwise(step)
    people = candidates.select("candidate_id", strip_text(F.col("target_role")).alias("role_name"))
    placed = people.join(latest_stage(events), "candidate_id", "left").withColumn("step", step)
    per_role = placed.groupBy("role_name").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        *[F.count_if(F.col("step") == s).alias(f"at_{s}") for s in COVERAGE_STEPS],
        F.count_if(F.col("latest_stage").isNotNull() & F.col("step").isNull()).alias("at_other"),
        F.count_if(F.col("latest_stage").isNull()).alias("no_stays"),
    )
    counts = ["n_candidates", *[f"at_{s}" for s in COVERAGE_STEPS], "at_other", "no_stays"]
    joined = _openings(roles).join(per_role, "role_name", "left").fillna(0, counts)
    return joined.select("role_name", "openings", "open_openings", "open_headcount", *counts).orderBy("role_name")


def hiring_forecast(roles: DataFrame, candidates: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per role, the open headcount and the hires to expect from candidates now in progress.

    A candidate is in progress when their latest stay (by the rule of ``sync_current_stage``) is in an
    active stage, and counts with that stage's ``stage_to_hire_probability``. Role names are compared
    without surrounding white space; blank ones are left out. Candidates are counted per role and
    stage before they meet the probabilities and the openings.
    """
    people = candidates.select("candidate_id", strip_text(F.col("target_role")).alias("role_name"))
    in_progress = latest_stage(events).filter(F.col("latest_stage").isin(*spec.active_stages))
    counted = people.join(in_progress, "candidate_id").groupBy("role_name", F.col("latest_stage").alias("stage_name")).agg(F.count(F.lit(1)).alias("n"))
    expected = counted.join(stage_to_hire_probability(events, spec), "stage_name", "left").groupBy("role_name").agg(
        F.sum("n").alias("n_in_progress"), F.sum(F.col("n") * F.col("hire_probability")).alias("expected_hires")
    )
    joined = _openings(roles).filter(F.col("role_name") != "").join(expected, "role_name", "left")
    return joined.fillna(0, ["n_in_progress", "expected_hires"]).select("role_name", "open_headcount", "n_in_progress", "expected_hires")
