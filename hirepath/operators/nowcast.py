"""How many entries the latest weeks will show once late events have reached the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirepath.functions import duration_seconds, parse_time
from hirepath.operators.events import distinct_events
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

AS_OF = "2026-02-02T00:00:00"
WEEK = 7 * 86_400


def weekly_entries_nowcast(events: DataFrame, as_of: dt.datetime | str = AS_OF, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per label and entry week: entries recorded by ``as_of``, a Monday, and entries to expect in the end.

    Earlier weeks tell how entries grow from each age of a week to the next (chain ladder): the factor
    of an age is the sum over all older weeks at the next age over their sum at this one. A week's
    recorded entries are multiplied with the factors of all ages still ahead of it. Only distinct events
    with a valid label and a known entry time before ``as_of`` count; what was recorded later is unknown.

    The log is first reduced to one row for each label, week and delay, so everything after that depends
    on the number of weeks alone.
    """
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%dT%H:%M:%S")
    now = F.lit(as_of).cast("timestamp_ntz")
    entered = parse_time(F.col("entered_stage_at"))
    known = distinct_events(events.filter(F.col("stage_name").isin(*spec.valid_labels)), "stage_name", "entered_stage_at", "recorded_at")
    known = known.select("stage_name", entered.alias("entered"), "recorded_at").filter((F.col("entered") < now) & (F.col("recorded_at") < now))
    day = F.to_date("entered")
    monday = F.date_sub(day, F.weekday(day))
    # An entry shows from the first age on whose end lies after the time it was recorded.
    delay = F.floor(duration_seconds(F.col("week_start").cast("timestamp_ntz"), F.col("recorded_at")) / WEEK) + 1
    delayed = known.withColumn("week_start", monday).withColumn("age", F.greatest(delay, F.lit(1)))
    counts = delayed.groupBy("stage_name", "week_start", "age").agg(F.count(F.lit(1)).alias("n"))

    age = (duration_seconds(F.col("week_start").cast("timestamp_ntz"), now) / WEEK).cast("long")
    weeks = counts.select("stage_name", "week_start").distinct().withColumn("last_age", age)
    grid = weeks.withColumn("age", F.explode(F.sequence(F.lit(1).cast("long"), "last_age")))
    week = Window.partitionBy("stage_name", "week_start").orderBy("age")
    shown = grid.join(counts, ["stage_name", "week_start", "age"], "left").withColumn("n", F.sum(F.coalesce("n", F.lit(0))).over(week))
    older = shown.withColumn("next_n", F.lead("n").over(week))
    growth = older.filter("next_n IS NOT NULL").groupBy("stage_name", "age").agg((F.try_divide(F.sum("next_n"), F.sum("n"))).alias("factor"))
    factors = growth.groupBy("stage_name").agg(F.sort_array(F.collect_list(F.struct("age", F.coalesce("factor", F.lit(1.0)).alias("factor")))).alias("factors"))
    ahead = F.filter(F.coalesce("factors", F.array()), lambda f: f["age"] >= F.col("last_age"))
    expected = F.aggregate(ahead, F.col("n").cast("double"), lambda n, f: n * f["factor"])
    latest = shown.filter("age = last_age").join(factors, "stage_name", "left")
    return latest.select("stage_name", "week_start", F.col("n").alias("n_recorded"), expected.alias("n_expected"))
