"""Erasing the personal data of people without recent contact from the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepath.functions import parse_time
from hirepath.plans.loading import NewRun
from hirepath.plans.merging import merged_ids
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

KEEP_FROM = "2024-03-31T00:00:00"
PERSONAL = ("current_company", "location", "years_experience", "skills_text", "compensation_expectation")


def expired_people(
    candidates: DataFrame, events: DataFrame, scorecards: DataFrame, keep_from: str = KEEP_FROM, spec: FunnelSpec = DEFAULT_SPEC, ids: DataFrame | None = None
) -> DataFrame:
    """(candidate_id, person_id) of all candidate rows of people whose last contact was before ``keep_from``.

    A person is all rows that ``dedupe_candidates`` puts together, under the lowest id. The last contact is
    the latest known time in their applications, stays and scorecards; people without any are not expired.
    ``ids`` is the result of ``merged_ids`` where it is stored, as it is read twice.
    """
    ids = ids or merged_ids(candidates, spec)
    times = [(candidates, ["applied_at"]), (events, ["entered_stage_at", "exited_stage_at"]), (scorecards, ["submitted_at"])]
    latest = None
    for rows, columns in times:
        found = [parse_time(F.col(column)) for column in columns]
        own = rows.groupBy("candidate_id").agg(F.max(F.greatest(*found) if len(found) > 1 else found[0]).alias("contact"))
        latest = own if latest is None else latest.unionByName(own)
    contacts = latest.groupBy("candidate_id").agg(F.max("contact").alias("contact"))
    expired = ids.join(contacts, "candidate_id").groupBy(F.col("merged_id").alias("person_id")).agg(F.max("contact").alias("contact"))
    expired = expired.filter(F.col("contact") < F.lit(keep_from).cast("timestamp_ntz")).select("person_id")
    return ids.withColumnRenamed("merged_id", "person_id").join(expired, "person_id").select("candidate_id", "person_id")


def with_person(rows: DataFrame, expired: DataFrame, time: str, keep_from: str) -> DataFrame:
    """``rows`` with the ``person_id`` of expired people, null for all others.

    A row whose ``time`` is recent shows by itself that its person is not expired, so only older rows are
    shuffled to meet the expired ids.
    """
    recent = F.coalesce(parse_time(F.col(time)) >= F.lit(keep_from).cast("timestamp_ntz"), F.lit(False))
    older = rows.filter(~recent).join(expired, "candidate_id", "left").select(*rows.columns, "person_id")
    return older.unionByName(rows.filter(recent).withColumn("person_id", F.lit(None).cast("long")))


def erase_expired_people(
    spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, keep_from: dt.datetime | str = KEEP_FROM, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replace the tables in ``warehouse`` by the given ones without expired people's data; return the candidates.

    Their name becomes 'Removed' with the person's lowest id; employer, place, experience, skills and pay
    become null, and so do the notes of their scorecards. Everything else stays, so funnel reports and
    the grouping of repeated rows don't change. The previous copy is emptied once all tables are written;
    a failed run leaves it as it was. ``tables`` may be those of the same warehouse.
    """
    if isinstance(keep_from, dt.datetime):
        keep_from = keep_from.strftime("%Y-%m-%dT%H:%M:%S")
    run, candidates, scorecards = NewRun(spark, warehouse), tables["candidates"], tables["scorecards"]
    ids = run.store("merged_ids", merged_ids(candidates, spec))
    # Stored, so that the join with the scorecards reads two plain shuffles and can split a candidate with very many.
    expired = run.store("expired_people", expired_people(candidates, tables["stage_events"], scorecards, keep_from, spec, ids))
    gone = F.col("person_id").isNotNull()
    people = with_person(candidates, expired, "applied_at", keep_from).withColumns(
        {"full_name": F.when(gone, F.concat(F.lit("Removed "), F.col("person_id"))).otherwise(F.col("full_name")), **{c: F.when(~gone, F.col(c)) for c in PERSONAL}}
    )
    stored = run.store("candidates", people.select(candidates.columns))
    cards = with_person(scorecards, expired, "submitted_at", keep_from).withColumn("notes", F.when(~gone, F.col("notes")))
    run.store("scorecards", cards.select(scorecards.columns))
    for name in set(tables) - {"candidates", "scorecards"}:
        run.store(name, tables[name])
    run.publish()
    return stored
