"""Continuous ingest of the stage-event log into a stored events table and a quarantine.

Each event is stored once however often it is delivered: the stream keeps the ids it has seen
in its state store (no watermark, because a delivery may come months late and must never be
dropped). Every micro-batch goes to its own ``batch_id`` partition with dynamic overwrite, so a
batch replayed after a failure replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepath.operators.cleaning import invalid_stage_events
from hirepath.sources.schemas import STAGE_EVENTS
from hirepath.spec import DEFAULT_SPEC, FunnelSpec


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of the Parquet table at ``path`` with ``df``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_event_ingest(
    events: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    spec: FunnelSpec = DEFAULT_SPEC,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start storing each distinct event of the ``events`` stream in ``table``.

    Events whose stripped label is not valid are also written, stripped, to ``quarantine``.
    Returns the running ``StreamingQuery``.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_partition(batch, table, batch_id)
        write_batch_partition(invalid_stage_events(batch, spec), quarantine, batch_id)
        batch.unpersist()

    writer = events.dropDuplicates(["event_id"]).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def stored_events(spark: SparkSession, table: str) -> DataFrame:
    """The events table written by the ingest, without its batch column."""
    schema = T.StructType([*STAGE_EVENTS.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(table).drop("batch_id")
