"""Counts by stage label and by target role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.operators.events import distinct_events
from hirepath.spec import DEFAULT_SPEC, FunnelSpec
from hirepath.operators.ordering import order_small


def events_by_stage(events: DataFrame) -> DataFrame:
    """Distinct events per label as stored, bad labels included, most frequent first."""
    return (
        distinct_events(events, "stage_name")
        .groupBy("stage_name")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .transform(lambda df: order_small(df, F.col("n_events").desc(), "stage_name"))
    )


def candidates_by_role(candidates: DataFrame) -> DataFrame:
    """Candidate rows per target role as stored, NULL included, most frequent first."""
    return (
        candidates.groupBy("target_role")
        .agg(F.count(F.lit(1)).alias("n_candidates"))
        .orderBy(F.col("n_candidates").desc(), F.col("target_role").asc_nulls_first())
    )


def hired_by_role(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct Hired events per target role of known candidates; events, not people, count.

    Hired events are counted per candidate before the join, so each candidate contributes one
    row to it.
    """
    hires = (
        distinct_events(events, "candidate_id", "stage_name")
        .filter(F.col("stage_name") == spec.hired_label)
        .groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        hires.join(candidates.select("candidate_id", "target_role"), "candidate_id", "inner")
        .groupBy("target_role")
        .agg(F.sum("n").alias("hired_count"))
        .orderBy(F.col("hired_count").desc(), F.col("target_role").asc_nulls_first())
    )
