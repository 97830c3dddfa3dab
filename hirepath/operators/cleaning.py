"""Cleaning: normalised text, one row per person, numeric fields, valid stage labels.

Cleaning is always explicit: the reports read the raw tables, and these operators produce the
cleaned copies that are exported beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import plain_number, strip_text
from hirepath.operators.events import latest_stage
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

CANDIDATE_TEXT = (
    "full_name",
    "target_role",
    "current_company",
    "location",
    "source_channel",
    "skills_text",
    "current_stage",
    "owner",
)
EVENT_TEXT = ("stage_name", "outcome", "owner")
CANDIDATE_NUMBERS = ("years_experience", "compensation_expectation")


def normalize_text(df: DataFrame, columns=CANDIDATE_TEXT) -> DataFrame:
    """NULL becomes '' and surrounding white space is stripped in ``columns``; nothing else changes."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: strip_text(F.col(c)) for c in present})


def dedupe_candidates(candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Normalised candidates, keeping the lowest candidate_id per normalised (name, company, role).

    The kept ids come from a plain aggregate and are then semi-joined back on the unique
    candidate_id, so even a very large group of repeats is reduced map-side and never sorted in
    one task.
    """
    clean = normalize_text(candidates)
    kept = clean.groupBy(*spec.duplicate_key).agg(F.min("candidate_id").alias("candidate_id"))
    return clean.join(kept.select("candidate_id"), "candidate_id", "left_semi").select(candidates.columns)


def coerce_numeric(df: DataFrame, columns=CANDIDATE_NUMBERS) -> DataFrame:
    """The numeric text columns as DOUBLE; anything that is not a plain number becomes NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: plain_number(F.col(c)) for c in present})


def coerced_numbers(candidates: DataFrame) -> DataFrame:
    """(candidate_id, years_experience, compensation_expectation) converted to DOUBLE."""
    return coerce_numeric(candidates.select("candidate_id", *CANDIDATE_NUMBERS))


def clean_candidates(candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """normalize_text, then dedupe_candidates, then coerce_numeric on the kept rows."""
    return coerce_numeric(dedupe_candidates(candidates, spec))


def _stripped_events(events: DataFrame) -> DataFrame:
    return normalize_text(events, EVENT_TEXT)


def clean_events(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Events with stripped text whose stripped label is one of the nine valid labels."""
    return _stripped_events(events).filter(F.col("stage_name").isin(*spec.valid_labels))


def invalid_stage_events(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The quarantine: events whose stripped label is not valid, blank labels included."""
    return _stripped_events(events).filter(~F.col("stage_name").isin(*spec.valid_labels))


def cleaning_report(candidates: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(metric, n): candidate rows removed as repeats and events quarantined.

    Removed rows are all rows minus the distinct normalised triples, since the cleaner keeps one
    row per triple.
    """
    triple = F.struct(*[strip_text(F.col(c)) for c in spec.duplicate_key])
    removed = candidates.agg((F.count(F.lit(1)) - F.count_distinct(triple)).alias("n"))
    quarantined = events.agg(
        F.count_if(~strip_text(F.col("stage_name")).isin(*spec.valid_labels)).alias("n")
    )
    return removed.select(F.lit("candidates_duplicates_removed").alias("metric"), "n").unionByName(
        quarantined.select(F.lit("invalid_stage_events").alias("metric"), "n")
    )


def sync_current_stage(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Candidates with current_stage set to the label of their latest-entered stay.

    Candidates without stays keep their stored value, NULL included; labels are not checked.
    Events of unknown candidates fall away in the left join.
    """
    latest = latest_stage(events).withColumn("matched", F.lit(True))
    joined = candidates.join(latest, "candidate_id", "left")
    synced = F.when(F.col("matched"), F.col("latest_stage")).otherwise(F.col("current_stage"))
    return joined.withColumn("current_stage", synced).select(candidates.columns)


def current_stage_mismatch(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Candidates with events whose stored current_stage differs from their latest stay's label."""
    latest = latest_stage(events)
    return (
        candidates.select("candidate_id", "current_stage")
        .join(latest, "candidate_id", "inner")
        .filter(~F.col("current_stage").eqNullSafe(F.col("latest_stage")))
        .select("candidate_id", "current_stage", "latest_stage")
    )
