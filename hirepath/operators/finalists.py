"""Earlier finalists to approach again for open roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import parse_time, strip_text
from hirepath.operators.events import entry_order_key
from hirepath.operators.ordered import ordered_positions
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

IDS = 100_000  # candidate ids that are ranked together


def past_finalists(roles: DataFrame, candidates: DataFrame, events: DataFrame, scorecards: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per open role, candidates who reached the panel or an offer but were not hired.

    Takes clean tables in which repeated people are merged. A finalist's latest stay is a rejection or a
    withdrawal. ``mean_score`` is the mean of their scores from 1 to 5, null without any.
    """
    open_roles = roles.filter("status = 'Open'").select(strip_text(F.col("role_name")).alias("role_name")).filter("role_name != ''").distinct()
    stage = F.col("stage_name")
    ended = events.withColumn("entered", parse_time(F.col("entered_stage_at"))).groupBy("candidate_id").agg(
        F.max(stage == spec.offer_label).alias("offered"),
        F.max(stage == spec.panel_label).alias("interviewed"),
        F.max(stage == spec.hired_label).alias("hired"),
        F.max_by(stage, entry_order_key()).alias("ended_as"),
    )
    lost = [label for label in spec.terminal_stages if label != spec.hired_label]
    ended = ended.filter((F.col("offered") | F.col("interviewed")) & ~F.col("hired") & F.col("ended_as").isin(*lost))
    scores = scorecards.filter(F.col("score").between(1, 5)).select("scorecard_id", "candidate_id", "score").distinct()
    scores = scores.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("n_scores"), F.avg("score").alias("mean_score"))
    people = candidates.select("candidate_id", F.col("target_role").alias("role_name")).join(open_roles, "role_name")
    found = people.join(ended, "candidate_id").join(scores, "candidate_id", "left")
    return found.select(
        "role_name",
        "candidate_id",
        F.when(F.col("offered"), spec.offer_label).otherwise(spec.panel_label).alias("best_stage"),
        "ended_as",
        F.coalesce("n_scores", F.lit(0)).alias("n_scores"),
        "mean_score",
    )


def ranked_finalists(found: DataFrame) -> DataFrame:
    """``past_finalists`` with their ``position`` in each role: best mean score first, ties by the lower id.

    A role with very many finalists is ranked in parts. ``found`` is read twice, so it should be stored.
    """
    # People without scores come last.
    rank = F.coalesce(-F.col("mean_score"), F.lit(0.0))
    parted = found.withColumn("rank", rank).withColumn("part", F.struct("rank", F.floor(F.col("candidate_id") / IDS).alias("ids")))
    placed = ordered_positions(parted, "role_name", "part", ["rank", "candidate_id"])
    return placed.select("role_name", "position", "candidate_id", "best_stage", "ended_as", "n_scores", "mean_score")


def past_finalists_for_openings(roles: DataFrame, candidates: DataFrame, events: DataFrame, scorecards: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """``past_finalists``, ranked; for tables so small that finding them twice costs little."""
    return ranked_finalists(past_finalists(roles, candidates, events, scorecards, spec))
