"""Run one batch job on a cluster and store its result.

    spark-submit --py-files hirepath.zip hirepath/plans/run.py JOB TABLES_DIR OUTPUT [--format csv] [--set NAME=VALUE ...]

JOB is a function name of ``hirepath.plans.jobs`` (for example ``kpi_summary``); TABLES_DIR holds
the input tables as ``<name>.parquet``; the result replaces OUTPUT as Parquet (default) or
headed CSV. ``--set`` passes options of the job: ``--set statement=my.sql`` for ``run_sql``,
``--set strict=false`` or ``--set fmt=csv`` for ``load_tables``, ``--set as_of=2026-01-01T00:00:00`` for
``open_stale_stays``. A job that fails ends with an error.
"""

from __future__ import annotations

import argparse
import inspect

from hirepath.plans import jobs
from hirepath.session import build_session
from hirepath.sources.csv import write_csv


def run_job(spark, name: str, tables_dir: str, output: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Run the job ``name`` over ``tables_dir`` and store its result at ``output``."""
    job = getattr(jobs, name, None)
    if job is None or name.startswith("_") or not callable(job):
        raise ValueError(f"unknown job {name!r}")
    known = inspect.signature(job).parameters
    if unknown := set(options or {}) - set(known):
        raise ValueError(f"{name} has no option {sorted(unknown)}")
    values = {k: v.lower() == "true" if isinstance(known[k].default, bool) else v for k, v in (options or {}).items()}
    if "raise_on_failure" in known:
        values.setdefault("raise_on_failure", True)
    result = job(spark, tables_dir, **values)
    if fmt == "csv":
        write_csv(result, output)
    else:
        result.write.mode("overwrite").parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one hirepath job and store its result.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"hirepath-{args.job}")
    run_job(spark, args.job, args.tables_dir, args.output, args.format, dict(option.split("=", 1) for option in args.set))
    spark.stop()


if __name__ == "__main__":
    main()
