"""The stage-event log as a stream of Parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirepath.sources.schemas import STAGE_EVENTS


def read_event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage events from the Parquet files under ``landing`` (a folder or glob), fixed schema."""
    reader = spark.readStream.schema(STAGE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_to_end(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
