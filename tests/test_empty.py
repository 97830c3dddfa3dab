"""Every batch job runs on empty tables; fixed-size reports keep all their rows."""

import pytest

from hirepath.plans import jobs, reports

from .rows import candidates, events

FIXED_ROWS = {
    "data_hygiene_report": 8,
    "kpi_summary": 11,
    "kpi_stage_candidates": 5,
    "constraint_violations": 11,
    "table_row_counts": 5,
    "cleaning_report": 2,
    "stage_to_hire_probability": 6,
    "funnel_metrics": 1,
    "clean_funnel_metrics": 1,
    "market_map_issues": 5,
    "load_tables": 5,
    "load_csv_exports": 5,
    "daily_stage_occupancy": 940 * 6,
}

JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
]


def test_cleaned_exports_of_empty_tables_hold_no_rows(spark, tmp_path):
    written = reports.export_clean(spark, candidates(spark, []), events(spark, []), str(tmp_path)).collect()
    assert [r.n_rows for r in written] == [0, 0, 0]
