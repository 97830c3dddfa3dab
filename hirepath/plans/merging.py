"""Clean tables in which repeated people are one candidate, with all their events and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepath.functions import strip_text
from hirepath.operators.cleaning import clean_events, coerce_numeric, normalize_text
from hirepath.plans.loading import NewRun
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

SPREAD = 16  # tasks over which the rows of one person are spread
TOGETHER = 500_000  # rows of one candidate in a log that one task may read


def merged_ids(candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(candidate_id, merged_id): the lowest id among the candidate rows of the same person.

    A person may fill very many rows. Only people with several rows are repeated for the join, once
    for each of the tasks over which their rows are spread.
    """
    people = normalize_text(candidates.select("candidate_id", *spec.duplicate_key), spec.duplicate_key)
    repeated = people.groupBy(*spec.duplicate_key).agg(F.min("candidate_id").alias("lowest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = repeated.drop("n").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = people.withColumn("part", F.pmod(F.xxhash64("candidate_id"), F.lit(SPREAD)).cast("int"))
    found = spread.join(repeated, [*spec.duplicate_key, "part"], "left")
    return found.select("candidate_id", F.coalesce("lowest", "candidate_id").alias("merged_id"))


def moved_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct ``rows`` of known candidates, under their ``merged_id``.

    Rows are shuffled once, for the join and for finding repeats. Only candidates with very many rows
    are spread over several tasks.
    """
    per_id = rows.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > TOGETHER)
    crowded = F.broadcast(per_id.select("candidate_id", F.ceil(F.col("n") / TOGETHER).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    spread = rows.join(crowded, "candidate_id", "left").withColumn("part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("parts")
    targets = ids.join(crowded, "candidate_id", "left").select("candidate_id", "merged_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    once = spread.join(targets, ["candidate_id", "part"]).distinct()
    return once.withColumn("candidate_id", F.col("merged_id")).select(rows.columns)


def merge_repeated_people(
    spark: SparkSession, candidates: DataFrame, events: DataFrame, scorecards: DataFrame, warehouse: str, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Store the merged tables as one new version in ``warehouse`` and return the stored events.

    ``candidates`` holds the clean candidates, ``stage_events`` the distinct clean events and
    ``scorecards`` the distinct scorecards, the latter two under the kept candidate's id.
    ``merged_ids`` tells where each candidate went. Events with an invalid label, and events and
    scorecards of unknown candidates, go unchanged to ``rejected_stage_events`` and
    ``rejected_scorecards`` with the ``reason``.
    """
    run = NewRun(spark, warehouse)
    # Stored, as several joins below read it.
    ids = run.store("merged_ids", merged_ids(candidates, spec))
    # The same rows as ``clean_candidates``, without grouping the people again.
    kept = ids.filter("candidate_id = merged_id")
    run.store("candidates", coerce_numeric(normalize_text(candidates).join(kept, "candidate_id", "left_semi").select(candidates.columns)))

    def unknown(name: str, rows: DataFrame) -> DataFrame:
        # Only distinct ids are compared. The unknown ones are stored, so that Spark knows how few they are.
        missing = run.store(f"unknown_in_{name}", rows.select("candidate_id").distinct().join(ids, "candidate_id", "left_anti"))
        found = rows.join(missing, "candidate_id", "left_semi").select(rows.columns).unionByName(rows.filter("candidate_id IS NULL"))
        return found.withColumn("reason", F.lit("unknown candidate"))

    valid = strip_text(F.col("stage_name")).isin(*spec.valid_labels)
    stored = run.store("stage_events", moved_rows(clean_events(events, spec), ids))
    run.store("scorecards", moved_rows(scorecards, ids))
    invalid = events.filter(~valid).withColumn("reason", F.lit("invalid label"))
    run.store("rejected_stage_events", unknown("stage_events", events.filter(valid)).unionByName(invalid).distinct())
    run.store("rejected_scorecards", unknown("scorecards", scorecards).distinct())
    run.publish()
    return stored
