"""Stale stays emitted as soon as their row arrives.

A row qualifies on its own (both times parse, the label is not terminal or the marker, and the
stay lasted more than seven days), so the filter needs no state; only the ids of qualifying
rows are remembered, to drop repeated deliveries. The file sink commits each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import days_half_up, is_present, parse_time
from hirepath.functions.times import SECONDS_PER_DAY
from hirepath.spec import DEFAULT_SPEC, FunnelSpec


def stale_rows(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    seconds = (parse_time(F.col("exited_stage_at")) - parse_time(F.col("entered_stage_at"))).cast("long")
    qualifies = (
        is_present(F.col("entered_stage_at"))
        & is_present(F.col("exited_stage_at"))
        & ~F.col("stage_name").isin(*spec.terminal_stages, spec.invalid_marker)
        & (F.col("seconds") > spec.stale_after_days * SECONDS_PER_DAY)
    )
    return events.withColumn("seconds", seconds).filter(qualifies)


def start_stale_stays(
    events: DataFrame, path: str, checkpoint: str, spec: FunnelSpec = DEFAULT_SPEC,
    available_now: bool = True, processing_time: str | None = None,
):
    """Append each distinct stale stay of the ``events`` stream to the Parquet dataset at ``path``."""
    out = stale_rows(events, spec).dropDuplicates(["event_id"]).select(
        "candidate_id",
        "stage_name",
        days_half_up(F.col("seconds")).alias("duration_days"),
        "entered_stage_at",
        "exited_stage_at",
    )
    writer = out.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
