"""Keeping the stored candidates' current stage in line with their latest stay.

The stream's state holds, per candidate, the latest stay seen so far (by the rule of
``sync_current_stage``), and each micro-batch emits the candidates whose latest stay changed.
The stored table is a base version plus a change log: a batch writes only its changed
candidates into its own ``batch_id`` partition of the log (replacing that partition when a
failed batch is replayed), so a batch costs as much as it changes, not as much as the table.
Readers take each candidate's most recent change over the base; ``compact`` folds the log into
a new base version and moves the ``_LATEST`` pointer, so a reader always sees a whole version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepath.operators.events import latest_stage
from hirepath.sources.storage import exists, read_text, write_text
from hirepath.streaming.ingest import write_batch_partition

POINTER = "_LATEST"
CHANGES = "changes"


def _pointer(spark: SparkSession, table: str) -> tuple[str, int] | None:
    text = read_text(spark, os.path.join(table, POINTER))
    if not text:
        return None
    base, first_batch = text.split()
    return os.path.join(table, base), int(first_batch)


def store_initial(spark: SparkSession, candidates: DataFrame, table: str) -> None:
    """Store the candidates table as the first base version, if the table has none yet."""
    if _pointer(spark, table) is None:
        candidates.write.mode("overwrite").parquet(os.path.join(table, "base-initial"))
        write_text(spark, os.path.join(table, POINTER), "base-initial 0")


def _changes(spark: SparkSession, table: str, first_batch: int) -> DataFrame | None:
    path = os.path.join(table, CHANGES)
    # Partitions appear only when a batch's write commits, so an existing log is complete.
    if not exists(spark, path):
        return None
    log = spark.read.parquet(path).filter(F.col("batch_id") >= first_batch)
    return log.groupBy("candidate_id").agg(F.max_by("latest_stage", "batch_id").alias("latest_stage"))


def read_candidates(spark: SparkSession, table: str) -> DataFrame:
    """The stored candidates table: the base version with each candidate's latest change applied."""
    base_path, first_batch = _pointer(spark, table)
    base = spark.read.parquet(base_path)
    changes = _changes(spark, table, first_batch)
    if changes is None:
        return base
    merged = base.join(changes.withColumn("matched", F.lit(True)), "candidate_id", "left")
    synced = F.when(F.col("matched"), F.col("latest_stage")).otherwise(F.col("current_stage"))
    return merged.withColumn("current_stage", synced).select(base.columns)


def compact(spark: SparkSession, table: str) -> None:
    """Fold the change log into a new base version and point readers at it."""
    _, first_batch = _pointer(spark, table)
    path = os.path.join(table, CHANGES)
    if not exists(spark, path):
        return
    last = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if last is None or last < first_batch:
        return
    name = f"base-{last}"
    read_candidates(spark, table).write.mode("overwrite").parquet(os.path.join(table, name))
    write_text(spark, os.path.join(table, POINTER), f"{name} {last + 1}")


def start_current_stage(spark: SparkSession, events: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None):
    """Upsert current_stage of the stored candidates at ``table`` from the ``events`` stream.

    Changes of unknown candidates are logged too but never match a stored row, so they are
    ignored when the table is read or compacted.
    """
    changes = latest_stage(events)

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, os.path.join(table, CHANGES), batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
