"""Running funnel and weekly counts, kept up to date as events arrive.

A candidate reaches a step the first time a row with one of the step's labels arrives. The
streams therefore keep the first occurrence of each (candidate, step), or (week, step,
candidate), in their state and count those occurrences; repeated and late rows find their key
already present and change nothing, however late they come. The counts are small (steps, or
weeks times steps) and are rewritten whole after every batch, beside the ones in use, so readers
always find a complete copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepath.functions import is_present, parse_time, year_week
from hirepath.operators.funnel import funnel_columns
from hirepath.sources.storage import read_text, write_text
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

POINTER = "_LATEST"
COPIES = ("counts-a", "counts-b")


def step_of(spec: FunnelSpec = DEFAULT_SPEC, stage: str = "stage_name") -> F.Column:
    """The funnel step a label reaches, compared exactly, or NULL."""
    out = None
    for name, labels in spec.steps:
        cond = F.col(stage).isin(*labels)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _start_counts(counts: DataFrame, path: str, checkpoint: str, available_now: bool, processing_time: str | None):
    def store(batch: DataFrame, batch_id: int) -> None:
        pointer = os.path.join(path, POINTER)
        unused = COPIES[read_text(batch.sparkSession, pointer) == COPIES[0]]
        batch.write.mode("overwrite").parquet(os.path.join(path, unused))
        write_text(batch.sparkSession, pointer, unused)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, read_text(spark, os.path.join(path, POINTER)) or COPIES[0]))


def start_funnel_counts(
    events: DataFrame, path: str, checkpoint: str, spec: FunnelSpec = DEFAULT_SPEC,
    available_now: bool = True, processing_time: str | None = None,
):
    """Keep (step, n): candidates that reached each step, stored at ``path``."""
    # Rows reaching no step keep a NULL step, which records that the candidate exists.
    firsts = events.select("candidate_id", step_of(spec).alias("step")).dropDuplicates(["candidate_id", "step"])
    return _start_counts(firsts.groupBy("step").count(), path, checkpoint, available_now, processing_time)


def funnel_from_counts(spark: SparkSession, path: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The funnel row from stored step counts; NULL everywhere before any event arrived."""
    counts = _read_counts(spark, path)
    seen = F.sum("count").isNotNull()
    sums = [
        F.when(seen, F.coalesce(F.sum(F.when(F.col("step") == s, F.col("count"))), F.lit(0))).alias(f"n_{s}")
        for s in spec.step_names
    ]
    return counts.agg(*sums).select(*funnel_columns(spec))


def start_weekly_counts(
    events: DataFrame, path: str, checkpoint: str, spec: FunnelSpec = DEFAULT_SPEC,
    available_now: bool = True, processing_time: str | None = None,
):
    """Keep (year_week, step, n): distinct candidates entering each step per week, at ``path``.

    A dated row reaching no step keeps a NULL step, so its week is listed with zero counts.
    """
    dated = events.filter(is_present(F.col("entered_stage_at")) & (F.col("stage_name") != spec.invalid_marker))
    days = dated.select(F.to_date(parse_time(F.col("entered_stage_at"))).alias("day"), step_of(spec).alias("step"), "candidate_id")
    firsts = days.select(year_week(F.col("day")).alias("year_week"), "step", "candidate_id").dropDuplicates(
        ["year_week", "step", "candidate_id"]
    )
    return _start_counts(firsts.groupBy("year_week", "step").count(), path, checkpoint, available_now, processing_time)


def weekly_from_counts(spark: SparkSession, path: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per week from stored counts, a zero for steps nobody entered that week."""
    counts = _read_counts(spark, path)
    sums = [F.coalesce(F.sum(F.when(F.col("step") == s, F.col("count"))), F.lit(0)).cast("long").alias(s) for s in spec.step_names]
    return counts.groupBy("year_week").agg(*sums).orderBy(F.col("year_week").asc_nulls_first())
