"""Candidate histories: stage transitions, ordered journeys, time to hire and hire odds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepath.functions import duration_seconds, parse_time, seconds_to_days
from hirepath.operators.events import distinct_events, entry_order_key
from hirepath.operators.ordered import consecutive_pairs, ordered_positions
from hirepath.spec import DEFAULT_SPEC, FunnelSpec


def _history_bucket(entered: str) -> Column:
    """The hour of a stay's entry; stays with an unknown entry follow, a million event ids to a bucket."""
    hour = F.floor(duration_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), F.col(entered)) / 3600)
    return F.struct(F.col(entered).isNull(), F.coalesce(hour, F.floor(F.col("event_id") / 1_000_000)))


def stage_transition_counts(events: DataFrame) -> DataFrame:
    """Moves between consecutive dated stays of each candidate, labels as stored.

    Stays whose entry does not parse are left out; the rest are ordered by entry time, then
    event_id. One row per (from_stage, to_stage) with the number of moves and of candidates
    making it.
    """
    rows = distinct_events(events, "candidate_id", "stage_name", "entered_stage_at").withColumn(
        "entered", parse_time(F.col("entered_stage_at"))
    )
    dated = rows.filter(F.col("entered").isNotNull())
    bucketed = dated.withColumn("bucket", _history_bucket("entered"))
    pairs = consecutive_pairs(bucketed, "candidate_id", "bucket", ["entered", "event_id"], "stage_name")
    per_candidate = pairs.groupBy("from_value", "to_value", "candidate_id").agg(F.count(F.lit(1)).alias("n"))
    return per_candidate.groupBy(
        F.col("from_value").alias("from_stage"), F.col("to_value").alias("to_stage")
    ).agg(F.sum("n").alias("n_transitions"), F.count(F.lit(1)).alias("n_candidates"))


def candidate_journey(events: DataFrame) -> DataFrame:
    """One ordered list of labels per candidate, with its length and first and last entry.

    Stays are ordered by entry time, then event_id; stays with an unknown entry come last. The
    list of a candidate is assembled by a mergeable aggregate, so partial lists are built
    map-side; a candidate's list is one value and so is as long as that candidate's history.
    """
    rows = distinct_events(events, "candidate_id", "stage_name", "entered_stage_at").withColumn(
        "entered", parse_time(F.col("entered_stage_at"))
    )
    item = F.struct(entry_order_key().alias("key"), F.col("stage_name").alias("stage"))
    entered = F.col("entered")
    return rows.groupBy("candidate_id").agg(
        F.transform(F.sort_array(F.collect_list(item)), lambda x: x["stage"]).alias("stages"),
        F.count(F.lit(1)).alias("n_events"),
        F.min(entered).alias("first_entered_at"),
        F.max(entered).alias("last_entered_at"),
    )


def time_to_hire(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Days from a candidate's first dated Sourced entry to their first dated Hired entry."""
    entered = F.col("entered")
    stage = F.col("stage_name")
    parsed = events.withColumn("entered", parse_time(F.col("entered_stage_at")))
    firsts = parsed.groupBy("candidate_id").agg(
        F.min(F.when(stage == spec.sourced_label, entered)).alias("sourced_at"),
        F.min(F.when(stage == spec.hired_label, entered)).alias("hired_at"),
    )
    return firsts.filter(F.col("sourced_at").isNotNull() & F.col("hired_at").isNotNull()).withColumn(
        "days_to_hire", seconds_to_days((F.col("hired_at") - F.col("sourced_at")).cast("long"))
    )


def _absorption(active: list[str], hired: str):
    # Captures plain values only, so the function ships to Python workers on its own.

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = {s: None for s in active}
        pdf = pdf[pdf["from_stage"].notna()]
        if not pdf.empty:
            totals = pdf.groupby("from_stage")["n_transitions"].sum()
            moving = [s for s in active if totals.get(s, 0) > 0]
            idx = {s: i for i, s in enumerate(moving)}
            q = np.zeros((len(moving), len(moving)))
            b = np.zeros(len(moving))
            for row in pdf.itertuples(index=False):
                if row.from_stage not in idx:
                    continue
                p = row.n_transitions / totals[row.from_stage]
                if row.to_stage == hired:
                    b[idx[row.from_stage]] += p
                elif row.to_stage in idx:
                    q[idx[row.from_stage], idx[row.to_stage]] += p
            # The least non-negative solution is 0 on stages that cannot reach Hired; on the
            # others the restricted system is non-singular.
            reach = b > 0
            changed = True
            while changed:
                grown = reach | ((q > 0) & reach[None, :]).any(axis=1)
                changed = bool((grown != reach).any())
                reach = grown
            h = np.zeros(len(moving))
            live = np.flatnonzero(reach)
            if live.size:
                sub = np.eye(live.size) - q[np.ix_(live, live)]
                h[live] = np.linalg.solve(sub, b[live])
            for s, i in idx.items():
                out[s] = float(min(max(h[i], 0.0), 1.0))
        return pd.DataFrame({"stage_name": active, "hire_probability": [out[s] for s in active]})

    return solve


def stage_to_hire_probability(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Chance that a candidate in each active stage ends Hired, as an absorbing Markov chain.

    Transition probabilities come from the observed moves between valid labels; terminal stages
    absorb. The chain has at most nine states, so it is solved as one small group.
    """
    moves = stage_transition_counts(events).filter(
        F.col("from_stage").isin(*spec.active_stages) & F.col("to_stage").isin(*spec.valid_labels)
    )
    return _solve_chain(moves, spec)


def _solve_chain(moves: DataFrame, spec: FunnelSpec) -> DataFrame:
    solve = _absorption(list(spec.active_stages), spec.hired_label)
    # One placeholder row, which the solver ignores, keeps the group present on an empty log so
    # that every active stage still gets its row.
    placeholder = moves.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("from_stage"),
        F.lit(None).cast("string").alias("to_stage"),
        F.lit(0).cast("long").alias("n_transitions"),
    )
    matrix = moves.select("from_stage", "to_stage", "n_transitions").unionByName(placeholder).withColumn("chain", F.lit(0))
    return matrix.groupBy("chain").applyInPandas(
        lambda pdf: solve(pdf.drop(columns=["chain"])), "stage_name string, hire_probability double"
    )


def panel_scorecard_coverage(events: DataFrame, scorecards: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per Panel candidate: distinct scorecards, interviewers, competencies and in-range scores.

    Competencies are a short vocabulary and are counted as a set; counting two columns' distinct values
    would repeat every row.
    """
    panel = events.filter(F.col("stage_name") == spec.panel_label).select("candidate_id").distinct()
    cards = scorecards.select("scorecard_id", "candidate_id", "interviewer_name", "competency", "score").join(panel, "candidate_id", "left_semi").distinct()
    coverage = cards.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("n_scorecards"),
        F.count_distinct("interviewer_name").alias("n_interviewers"),
        F.size(F.collect_set("competency")).cast("long").alias("n_competencies"),
        F.count_if(F.col("score").between(1, 5)).alias("n_scores"),
    )
    counts = ["n_scorecards", "n_interviewers", "n_competencies", "n_scores"]
    return panel.join(coverage, "candidate_id", "left").fillna(0, counts).select("candidate_id", *counts)


def candidate_journey_steps(events: DataFrame) -> DataFrame:
    """Each candidate's history as rows: (candidate_id, position, event_id, stage_name, entered_at).

    The order of ``candidate_journey`` (entry time, then event_id, unknown entries last), but one
    row per stay, so a candidate with a very long history is spread over many tasks instead of
    forming a single value.
    """
    rows = distinct_events(events, "candidate_id", "stage_name", "entered_stage_at").withColumn(
        "entered_at", parse_time(F.col("entered_stage_at"))
    )
    bucketed = rows.withColumn("bucket", _history_bucket("entered_at"))
    placed = ordered_positions(bucketed, "candidate_id", "bucket", ["entered_at", "event_id"])
    return placed.select("candidate_id", F.col("position").cast("long").alias("position"), "event_id", "stage_name", "entered_at")
