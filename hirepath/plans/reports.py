"""Report exports: the six report datasets, the cleaned tables, and ad hoc SQL."""

from __future__ import annotations

import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirepath.operators import aging, cleaning, funnel, hygiene, kpis, weekly
from hirepath.sources.csv import write_csv
from hirepath.sources.schemas import TABLE_NAMES

log = logging.getLogger(__name__)

WRITTEN_SCHEMA = "report string, n_rows long"
DATASET_SCHEMA = "dataset string, n_rows long"


def write_report(df: DataFrame, path: str, small: bool = False) -> None:
    """Write one report as a headed CSV dataset at ``path``, replacing the previous copy.

    NULL is written as an empty field and '' as a quoted empty string; text is never trimmed.
    ``small`` reports (bounded aggregates) go to a single file; row-level reports keep their
    partitions.
    """
    write_csv(df, path, single_file=small)


def report_plans(
    tables: dict[str, DataFrame], rollup: DataFrame, log_is_distinct: bool = False
) -> list[tuple[str, DataFrame, bool]]:
    """(name, plan, small) of the six reports in export order; ``small`` reports fit one file.

    ``rollup`` is the ``candidate_rollup`` that three of them share. ``log_is_distinct`` states that the
    event log holds no repeated rows, as a loaded table does, so the aging reports skip their
    de-duplicating shuffle.
    """
    events, candidates = tables["stage_events"], tables["candidates"]
    return [
        ("stage_metrics", aging.stage_metrics(events, log_is_distinct=log_is_distinct), True),
        ("stage_aging_report", aging.stage_aging_report(events, log_is_distinct=log_is_distinct), False),
        ("data_hygiene_report", hygiene.data_hygiene_report(candidates, events, tables["scorecards"], rollup=rollup), True),
        ("kpi_summary", kpis.kpi_summary(tables["job_roles"], candidates, events, tables["scorecards"], rollup=rollup), True),
        ("role_funnel_metrics", funnel.role_funnel_metrics(events, candidates, reach=rollup), False),
        ("weekly_metrics", weekly.weekly_metrics(events), True),
    ]


def export_reports(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    raise_on_failure: bool = False,
    parallel: int = 6,
    log_is_distinct: bool = False,
) -> DataFrame:
    """Write the six reports as headed CSV datasets under ``out_dir``, in order.

    ``tables`` are the loaded, uncleaned tables. The reports are computed concurrently (up to
    ``parallel`` at a time, each persisted once computed) and then written strictly in order:
    each replaces its previous copy, and the first report that fails stops the run, so it and the
    reports after it are not written. Returns (report, n_rows) for every report written.
    """
    rollup = hygiene.candidate_rollup(tables["stage_events"], tables["scorecards"], log_is_distinct=log_is_distinct)
    rollup.persist(StorageLevel.MEMORY_AND_DISK)
    plans = report_plans(tables, rollup, log_is_distinct)
    group = f"export-reports-{uuid.uuid4().hex[:8]}"

    def materialize(name: str, plan: DataFrame) -> tuple[DataFrame, int]:
        spark.sparkContext.setJobGroup(f"{group}-{name}", f"report {name}", interruptOnCancel=True)
        cached = plan.persist(StorageLevel.MEMORY_AND_DISK)
        return cached, cached.count()

    written = []
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [(name, small, pool.submit(materialize, name, plan)) for name, plan, small in plans]
        failed = False
        for i, (name, small, future) in enumerate(futures):
            if failed:
                spark.sparkContext.cancelJobGroup(f"{group}-{name}")
                continue
            path = os.path.join(out_dir, name)
            try:
                cached, n_rows = future.result()
                write_report(cached, path, small)
            except Exception:
                log.exception("report %s failed; later reports are not written", name)
                failed = True
                if raise_on_failure:
                    for later, _, _ in futures[i + 1 :]:
                        spark.sparkContext.cancelJobGroup(f"{group}-{later}")
                    raise
                continue
            cached.unpersist()
            written.append((name, n_rows))
        for name, _, future in futures:
            if future.done() and future.exception() is None:
                future.result()[0].unpersist()
    rollup.unpersist()
    return spark.createDataFrame(written, WRITTEN_SCHEMA)


def export_clean(spark: SparkSession, candidates: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Write clean candidates, clean events and quarantined events as headed CSV datasets.

    The cleaning counts are written beside them as ``cleaning_report``. Returns
    (dataset, n_rows) of the three datasets, counted as they are written.
    """
    datasets = [
        ("candidates_clean", cleaning.clean_candidates(candidates).orderBy("candidate_id")),
        ("stage_events_clean", cleaning.clean_events(events)),
        ("invalid_stage_events", cleaning.invalid_stage_events(events)),
    ]
    rows = []
    for name, df in datasets:
        path = os.path.join(out_dir, name)
        written = Observation(name)
        write_report(df.observe(written, F.count(F.lit(1)).alias("n")), path)
        rows.append((name, written.get["n"]))
    report = cleaning.cleaning_report(candidates, events)
    write_report(report, os.path.join(out_dir, "cleaning_report"), small=True)
    for r in spark.read.option("header", True).csv(os.path.join(out_dir, "cleaning_report")).collect():
        log.info("cleaning %s: %s", r["metric"], r["n"])
    return spark.createDataFrame(rows, DATASET_SCHEMA)


def run_sql(spark: SparkSession, statement: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run one Spark SQL statement, or the statement in a ``.sql`` file, over the tables.

    The tables are registered as temporary views under their names first.
    """
    for name in TABLE_NAMES:
        if name in tables:
            tables[name].createOrReplaceTempView(name)
    text = statement
    if statement.strip().endswith(".sql") and "\n" not in statement.strip():
        text = "\n".join(r.value for r in spark.read.text(statement.strip()).collect())
    return spark.sql(text.strip().rstrip(";"))

