"""One job per report: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``. Each job reads only
the tables it needs, with their fixed schemas, and returns the lazy result of the operator.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from hirepath.operators import (
    aging,
    cleaning,
    distributions,
    events as ev,
    fairness,
    finalists,
    funnel,
    hazards,
    history,
    hygiene,
    interviews,
    journeys,
    kpis,
    linkage,
    nowcast,
    occupancy,
    openings,
    pay,
    propensity,
    weekly,
)
from hirepath.plans import erasure, loading, merging, reports
from hirepath.session import new_run_folder, output_folder
from hirepath.sources import validation
from hirepath.sources.csv import read_report_csv, write_csv
from hirepath.sources.schemas import TABLE_NAMES
from hirepath.sources.tables import read_table


def _events(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "stage_events")


def _candidates(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "candidates")


def _scorecards(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "scorecards")


def _roles(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "job_roles")


# Stage aging
def stage_durations(spark: SparkSession, d: str) -> DataFrame:
    return aging.stage_durations(_events(spark, d))


def stage_metrics(spark: SparkSession, d: str) -> DataFrame:
    return aging.stage_metrics(_events(spark, d))


def stage_aging_report(spark: SparkSession, d: str) -> DataFrame:
    return aging.stage_aging_report(_events(spark, d))


def stage_aging_combined(spark: SparkSession, d: str) -> DataFrame:
    return aging.stage_aging_combined(_events(spark, d))


def stage_metrics_by_role(spark: SparkSession, d: str) -> DataFrame:
    return aging.stage_metrics_by_role(_events(spark, d), _candidates(spark, d))


def stale_stays_by_owner(spark: SparkSession, d: str) -> DataFrame:
    return aging.stale_stays_by_owner(_events(spark, d))


def open_stale_stays(spark: SparkSession, d: str, as_of: str | None = None) -> DataFrame:
    return aging.open_stale_stays(_events(spark, d), **({"as_of": dt.datetime.fromisoformat(as_of)} if as_of else {}))


def approx_stage_duration_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return aging.approx_stage_duration_quantiles(_events(spark, d))


# Weekly trends
def event_weeks(spark: SparkSession, d: str) -> DataFrame:
    return weekly.event_weeks(_events(spark, d))


def weekly_metrics(spark: SparkSession, d: str) -> DataFrame:
    return weekly.weekly_metrics(_events(spark, d))


def weekly_metrics_by_role(spark: SparkSession, d: str) -> DataFrame:
    return weekly.weekly_metrics_by_role(_events(spark, d), _candidates(spark, d))


def approx_weekly_distinct_candidates(spark: SparkSession, d: str) -> DataFrame:
    return weekly.approx_weekly_distinct_candidates(_events(spark, d))


# Cleaning
def normalize_text(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.normalize_text(_candidates(spark, d))


def dedupe_candidates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.dedupe_candidates(_candidates(spark, d))


def coerce_numeric(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.coerced_numbers(_candidates(spark, d))


def clean_candidates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_candidates(_candidates(spark, d))


def clean_events(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_events(_events(spark, d))


def invalid_stage_events(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.invalid_stage_events(_events(spark, d))


def cleaning_report(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.cleaning_report(_candidates(spark, d), _events(spark, d))


def dedupe_stage_events(spark: SparkSession, d: str) -> DataFrame:
    return ev.dedupe_stage_events(_events(spark, d))


def current_stage_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.current_stage_mismatch(_candidates(spark, d), _events(spark, d))


# Funnels
def stage_reach(spark: SparkSession, d: str) -> DataFrame:
    return funnel.stage_reach(_events(spark, d))


def funnel_metrics(spark: SparkSession, d: str) -> DataFrame:
    return funnel.funnel_metrics(_events(spark, d))


def role_funnel_metrics(spark: SparkSession, d: str) -> DataFrame:
    return funnel.role_funnel_metrics(_events(spark, d), _candidates(spark, d))


def clean_funnel_metrics(spark: SparkSession, d: str) -> DataFrame:
    return funnel.clean_funnel_metrics(_events(spark, d), _candidates(spark, d))


def source_channel_funnel(spark: SparkSession, d: str) -> DataFrame:
    return funnel.source_channel_funnel(_events(spark, d), _candidates(spark, d))


def owner_funnel(spark: SparkSession, d: str) -> DataFrame:
    return funnel.owner_funnel(_events(spark, d), _candidates(spark, d))


def weekly_cohort_funnel(spark: SparkSession, d: str) -> DataFrame:
    return funnel.weekly_cohort_funnel(_events(spark, d), _candidates(spark, d))


# Candidate histories
def stage_transition_counts(spark: SparkSession, d: str) -> DataFrame:
    return journeys.stage_transition_counts(_events(spark, d))


def candidate_journey(spark: SparkSession, d: str) -> DataFrame:
    return journeys.candidate_journey(_events(spark, d))


def time_to_hire(spark: SparkSession, d: str) -> DataFrame:
    return journeys.time_to_hire(_events(spark, d))


def stage_to_hire_probability(spark: SparkSession, d: str) -> DataFrame:
    return journeys.stage_to_hire_probability(_events(spark, d))


def panel_scorecard_coverage(spark: SparkSession, d: str) -> DataFrame:
    return journeys.panel_scorecard_coverage(_events(spark, d), _scorecards(spark, d))


# Data-quality checks
def missing_owner(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.missing_owner(_candidates(spark, d))


def missing_target_role(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.missing_target_role(_candidates(spark, d))


def missing_current_stage(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.missing_current_stage(_candidates(spark, d))


def duplicate_candidates(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.duplicate_candidates(_candidates(spark, d))


def duplicate_candidate_groups(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.duplicate_candidate_groups(_candidates(spark, d))


def invalid_stage_labels(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.invalid_stage_labels(_events(spark, d))


def stage_date_issues_exited_le_entered(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.stage_date_issues_exited_le_entered(_events(spark, d))


def hired_without_offer(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.hired_without_offer(_events(spark, d))


def panel_without_scorecard(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.panel_without_scorecard(_events(spark, d), _scorecards(spark, d))


def data_hygiene_report(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.data_hygiene_report(_candidates(spark, d), _events(spark, d), _scorecards(spark, d))


def orphan_stage_events(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.orphan_stage_events(_events(spark, d), _candidates(spark, d))


# KPIs
def kpi_open_roles(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_open_roles(_roles(spark, d))


def kpi_total_candidates(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_total_candidates(_candidates(spark, d))


def kpi_stage_candidates(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_stage_candidates(_events(spark, d))


def kpi_offer_acceptance_rate(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_offer_acceptance_rate(_events(spark, d))


def kpi_invalid_stage_events(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_invalid_stage_events(_events(spark, d))


def kpi_stale_candidates(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_stale_candidates(_events(spark, d))


def kpi_panel_with_scorecards(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_panel_with_scorecards(_events(spark, d), _scorecards(spark, d))


def kpi_scorecard_completion_rate(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_scorecard_completion_rate(_events(spark, d), _scorecards(spark, d))


def kpi_summary(spark: SparkSession, d: str) -> DataFrame:
    return kpis.kpi_summary(_roles(spark, d), _candidates(spark, d), _events(spark, d), _scorecards(spark, d))


# Distributions
def events_by_stage(spark: SparkSession, d: str) -> DataFrame:
    return distributions.events_by_stage(_events(spark, d))


def candidates_by_role(spark: SparkSession, d: str) -> DataFrame:
    return distributions.candidates_by_role(_candidates(spark, d))


def hired_by_role(spark: SparkSession, d: str) -> DataFrame:
    return distributions.hired_by_role(_events(spark, d), _candidates(spark, d))


# Loading, validation and exports
def table_row_counts(spark: SparkSession, d: str) -> DataFrame:
    return validation.table_row_counts(loading.read_inputs(spark, d))


def constraint_violations(spark: SparkSession, d: str) -> DataFrame:
    return validation.constraint_violations(loading.read_inputs(spark, d))


def load_tables(
    spark: SparkSession, d: str, warehouse: str | None = None, strict: bool = True, fmt: str = "parquet", raise_on_failure: bool = False
) -> DataFrame:
    """Load the tables of a folder of Parquet or CSV files; the stored tables replace the previous ones.

    The warehouse is ``output_folder(spark, "warehouse")`` by default. Inputs breaking a constraint
    load nothing when ``strict``; otherwise exact repeats of logged rows are stored once.
    """
    warehouse = warehouse or output_folder(spark, "warehouse")
    return loading.load_tables(spark, loading.read_inputs(spark, d, fmt), warehouse, strict, raise_on_violation=raise_on_failure)


def load_tables_lenient(spark: SparkSession, d: str) -> DataFrame:
    """A load that is not strict."""
    return load_tables(spark, d, strict=False)


def load_csv_exports(spark: SparkSession, d: str, warehouse: str | None = None, strict: bool = False) -> DataFrame:
    """Load the CSV exports ``<table>.csv`` of a folder, setting aside rows that break a constraint.

    They replace the tables in ``warehouse``, by default ``output_folder(spark, "warehouse")``.
    """
    return loading.load_csv_exports(spark, loading.read_inputs(spark, d, "csv"), warehouse or output_folder(spark, "warehouse"), strict)


def merge_repeated_people(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """Store clean candidates, events and scorecards with repeated people merged; return the events.

    They replace the previous ones in ``warehouse``, by default ``output_folder(spark, "merged")``.
    """
    return merging.merge_repeated_people(spark, _candidates(spark, d), _events(spark, d), _scorecards(spark, d), warehouse or output_folder(spark, "merged"))


def export_reports(spark: SparkSession, d: str, output: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Load the tables (non-strict), then write the six report datasets from the stored copies.

    They replace the previous ones in ``output``, by default ``output_folder(spark, "reports")``.
    """
    warehouse = os.path.join(new_run_folder(spark, "export_reports"), "warehouse")
    loading.load_tables(spark, loading.read_inputs(spark, d), warehouse, strict=False)
    tables = {name: loading.read_loaded(spark, warehouse, name) for name in TABLE_NAMES}
    # A load stores each event once, so the reports need not de-duplicate the log again.
    return reports.export_reports(spark, tables, output or output_folder(spark, "reports"), raise_on_failure, log_is_distinct=True)


def export_clean(spark: SparkSession, d: str, output: str | None = None) -> DataFrame:
    """Write the cleaned tables to ``output``, by default ``output_folder(spark, "clean")``, replacing the previous ones."""
    return reports.export_clean(spark, _candidates(spark, d), _events(spark, d), output or output_folder(spark, "clean"))


# An example statement for ad hoc SQL over the input tables: hires per source channel.
EXAMPLE_STATEMENT = """
SELECT c.source_channel, COUNT(DISTINCT e.candidate_id) AS hired_candidates
FROM stage_events e JOIN candidates c ON c.candidate_id = e.candidate_id
WHERE e.stage_name = 'Hired'
GROUP BY c.source_channel
"""


def run_sql(spark: SparkSession, d: str, statement: str = EXAMPLE_STATEMENT, warehouse: str | None = None) -> DataFrame:
    """Run a statement, or a ``.sql`` file, over the tables of the last complete load in ``warehouse``.

    Without a warehouse, the tables in ``d`` are loaded into a new one first, repeated events once.
    """
    if warehouse is None:
        warehouse = os.path.join(new_run_folder(spark, "run_sql"), "warehouse")
        loading.load_tables(spark, loading.read_inputs(spark, d), warehouse, strict=False)
    return reports.run_sql(spark, statement, {name: loading.read_loaded(spark, warehouse, name) for name in TABLE_NAMES})


def sync_current_stage(spark: SparkSession, d: str) -> DataFrame:
    """Store candidates with current_stage synced from the log; return (candidate_id, current_stage)."""
    path = os.path.join(new_run_folder(spark, "sync_current_stage"), "candidates")
    cleaning.sync_current_stage(_candidates(spark, d), _events(spark, d)).write.parquet(path)
    return spark.read.parquet(path).select("candidate_id", "current_stage")


def write_report_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write role_funnel_metrics as CSV twice to one folder and read the folder back."""
    report = funnel.role_funnel_metrics(_events(spark, d), _candidates(spark, d))
    path = os.path.join(new_run_folder(spark, "write_report_csv"), "role_funnel_metrics")
    write_csv(report, path)
    write_csv(report, path)
    return read_report_csv(spark, path, report.schema)


def hire_propensity_model(spark: SparkSession, d: str) -> DataFrame:
    return propensity.hire_propensity_model(_events(spark, d), _candidates(spark, d))


def scorecard_competency_summary(spark: SparkSession, d: str) -> DataFrame:
    return interviews.scorecard_competency_summary(_scorecards(spark, d))


def market_map_issues(spark: SparkSession, d: str) -> DataFrame:
    return hygiene.market_map_issues(read_table(spark, d, "talent_market_map"))


def open_role_coverage(spark: SparkSession, d: str) -> DataFrame:
    return openings.open_role_coverage(_roles(spark, d), _candidates(spark, d), _events(spark, d))


def candidate_journey_steps(spark: SparkSession, d: str) -> DataFrame:
    return journeys.candidate_journey_steps(_events(spark, d))


def candidate_pay_vs_market(spark: SparkSession, d: str) -> DataFrame:
    return pay.candidate_pay_vs_market(_candidates(spark, d), read_table(spark, d, "role_families"), read_table(spark, d, "talent_market_map"))


def daily_stage_occupancy(
    spark: SparkSession, d: str, first_day: dt.date | str = occupancy.FIRST_DAY, last_day: dt.date | str = occupancy.LAST_DAY
) -> DataFrame:
    return occupancy.daily_stage_occupancy(_events(spark, d), first_day, last_day)


def hiring_forecast(spark: SparkSession, d: str) -> DataFrame:
    return openings.hiring_forecast(_roles(spark, d), _candidates(spark, d), _events(spark, d))


def interviewer_calibration(spark: SparkSession, d: str) -> DataFrame:
    return interviews.interviewer_calibration(_scorecards(spark, d))


def stage_survival(spark: SparkSession, d: str, as_of: dt.datetime | str = aging.DEFAULT_AS_OF) -> DataFrame:
    return aging.stage_survival(_events(spark, d), as_of)


def weekly_entries_nowcast(spark: SparkSession, d: str, as_of: dt.datetime | str = nowcast.AS_OF) -> DataFrame:
    return nowcast.weekly_entries_nowcast(_events(spark, d), as_of)


def current_stage_history(spark: SparkSession, d: str) -> DataFrame:
    return history.current_stage_history(_candidates(spark, d), _events(spark, d))


def past_finalists_for_openings(spark: SparkSession, d: str) -> DataFrame:
    """Earlier finalists for open roles, from clean tables in which repeated people are merged."""
    run = new_run_folder(spark, "past_finalists")
    warehouse = os.path.join(run, "merged")
    merge_repeated_people(spark, d, warehouse)
    people, log, cards = (loading.read_loaded(spark, warehouse, name) for name in ("candidates", "stage_events", "scorecards"))
    found, path = finalists.past_finalists(_roles(spark, d), people, log, cards), os.path.join(run, "finalists")
    found.write.parquet(path)
    return finalists.ranked_finalists(spark.read.schema(found.schema).parquet(path))


def adjusted_candidate_scores(spark: SparkSession, d: str) -> DataFrame:
    return fairness.adjusted_candidate_scores(_scorecards(spark, d))


def hiring_speed_factors(spark: SparkSession, d: str) -> DataFrame:
    return hazards.hiring_speed_factors(_candidates(spark, d), _events(spark, d))


def erase_expired_people(spark: SparkSession, d: str, keep_from: dt.datetime | str = erasure.KEEP_FROM, warehouse: str | None = None) -> DataFrame:
    """Erase the data of people without contact since ``keep_from`` from the tables of the last load in ``warehouse``.

    Without a warehouse, the tables in ``d`` are stored in ``output_folder(spark, "warehouse")`` that way.
    """
    if warehouse is None:
        return erasure.erase_expired_people(spark, loading.read_inputs(spark, d), output_folder(spark, "warehouse"), keep_from)
    tables = {name: loading.read_loaded(spark, warehouse, name) for name in TABLE_NAMES}
    return erasure.erase_expired_people(spark, tables, warehouse, keep_from)


def probable_same_person(spark: SparkSession, d: str) -> DataFrame:
    return linkage.probable_same_person(_candidates(spark, d))
