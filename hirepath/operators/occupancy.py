"""How many candidates stood in each stage, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirepath.functions import parse_time
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

FIRST_DAY, LAST_DAY = dt.date(2023, 9, 4), dt.date(2026, 3, 31)


def daily_stage_occupancy(
    events: DataFrame, first_day: dt.date | str = FIRST_DAY, last_day: dt.date | str = LAST_DAY, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Candidates standing in each active stage at the end of each day; every day and stage has a row.

    A candidate stands in the stage of their latest event entered by then, ties going to the higher
    ``event_id``; exits play no part, and events without a known entry are left out. Candidates whose
    latest event has another label count nowhere.

    Only a candidate's last event of a day matters, so the log is first reduced to those. Each becomes
    one arrival and one departure, and the counts are running sums over days.
    """
    first, last = F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")
    entered = events.select("candidate_id", "event_id", "stage_name", parse_time(F.col("entered_stage_at")).alias("entered")).filter(
        F.col("entered").isNotNull()
    )
    daily = entered.groupBy("candidate_id", F.to_date("entered").alias("day")).agg(
        F.max_by("stage_name", F.struct("entered", "event_id")).alias("stage_name")
    )
    until = F.lead("day").over(Window.partitionBy("candidate_id").orderBy("day"))
    # Where a candidate stood when the first day began counts from that day on.
    stands = (
        daily.withColumn("until", until)
        .filter(F.col("stage_name").isin(*spec.active_stages))
        .withColumn("day", F.greatest("day", first))
        .filter((F.col("day") <= last) & (F.col("until").isNull() | (F.col("until") > F.col("day"))))
    )
    arrival = F.struct(F.col("day").alias("day"), F.lit(1).alias("change"))
    departure = F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"))
    changes = stands.select("stage_name", F.inline(F.array(arrival, departure))).groupBy("day", "stage_name").agg(F.sum("change").alias("change"))
    days = events.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    grid = days.select("day", F.explode(F.array(*[F.lit(s) for s in spec.active_stages])).alias("stage_name"))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("stage_name").orderBy("day"))
    return grid.join(changes, ["day", "stage_name"], "left").select("day", "stage_name", running.cast("long").alias("n_candidates"))
