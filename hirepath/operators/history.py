"""What each candidate's current stage was known to be at every moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirepath.functions import duration_seconds, parse_time
from hirepath.operators.events import distinct_events, entry_order_key

START = "2000-01-01T00:00:00"


def current_stage_history(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """(candidate_id, current_stage, valid_from, valid_to): periods with one known stage.

    At any moment the known stage is the label of the latest stay, by the rule of ``sync_current_stage``,
    among the events recorded until then. ``valid_to`` is null in a candidate's last period. Candidates
    without events have no row, and events of unknown candidates are ignored.

    A history is cut into the hours at which events were recorded. The latest stay before each hour comes
    from a table of one row per candidate and hour, so a candidate with very many events is spread over
    tasks.
    """
    hour = F.floor(duration_seconds(F.lit(START).cast("timestamp_ntz"), F.col("recorded_at")) / 3600)
    rows = distinct_events(events, "candidate_id", "stage_name", "entered_stage_at", "recorded_at")
    rows = rows.withColumn("entered", parse_time(F.col("entered_stage_at")))
    stay = F.struct(entry_order_key().alias("order"), F.col("stage_name"))
    moments = rows.groupBy("candidate_id", "recorded_at").agg(F.max(stay).alias("stay")).withColumn("hour", hour)

    before = Window.partitionBy("candidate_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("candidate_id", "hour").agg(F.max("stay").alias("stay")).select("candidate_id", "hour", F.max("stay").over(before).alias("earlier"))
    inside = Window.partitionBy("candidate_id", "hour").orderBy("recorded_at")
    known = moments.join(hours, ["candidate_id", "hour"]).withColumn("latest", F.greatest(F.max("stay").over(inside), "earlier"))
    last = F.coalesce(F.lag("latest").over(inside), "earlier")
    changes = known.withColumn("last", last).filter(F.col("last").isNull() | ~F.col("latest.stage_name").eqNullSafe(F.col("last.stage_name")))
    changes = changes.select("candidate_id", "hour", F.col("latest.stage_name").alias("current_stage"), F.col("recorded_at").alias("valid_from"))

    following = Window.partitionBy("candidate_id").orderBy("hour")
    firsts = changes.groupBy("candidate_id", "hour").agg(F.min("valid_from").alias("first")).select("candidate_id", "hour", F.lead("first").over(following).alias("next_hour"))
    period = Window.partitionBy("candidate_id", "hour").orderBy("valid_from")
    ended = changes.join(firsts, ["candidate_id", "hour"]).withColumn("valid_to", F.coalesce(F.lead("valid_from").over(period), "next_hour"))
    # Compared last: the steps above would keep all events of a candidate in the task that joined them.
    ended = ended.join(candidates.select("candidate_id"), "candidate_id", "left_semi")
    return ended.select("candidate_id", "current_stage", "valid_from", "valid_to")
