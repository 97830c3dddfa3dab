"""Spark session settings the jobs are tuned for, and the shared folder jobs write into."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts at run
# time and splits skewed join partitions; stream state (which for the ingest holds every event
# id seen) lives in RocksDB on local disk instead of executor memory; the UI is off for batch
# runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "hirepath", conf: dict | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder shared by the cluster where jobs keep what they write, with its scheme.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a session that runs
    in one process may do without one and then uses the SQL warehouse folder: on a cluster that
    default is a local folder of each machine, where parts of a table would be lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def output_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps its results unless told otherwise: ``<shared root>/hirepath/<job>``."""
    return os.path.join(shared_root(spark), "hirepath", job)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder ``<shared root>/hirepath-runs/<job>-<random>`` for one run of a job."""
    return os.path.join(shared_root(spark), "hirepath-runs", f"{job}-{uuid.uuid4().hex[:12]}")
