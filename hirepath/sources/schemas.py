"""Fixed schemas of the input tables, with their declared constraints.

Times and dates are kept as the exported text and parsed on use; the two numeric candidate
fields are text as entered and are converted by the cleaner.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L = T.StringType(), T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


JOB_ROLES = _schema(
    ("role_id", L),
    ("role_name", S),
    ("hiring_manager", S),
    ("priority", S),
    ("open_date", S),
    ("target_close_date", S),
    ("headcount", L),
    ("status", S),
)

CANDIDATES = _schema(
    ("candidate_id", L),
    ("full_name", S),
    ("target_role", S),
    ("current_company", S),
    ("location", S),
    ("years_experience", S),
    ("source_channel", S),
    ("skills_text", S),
    ("compensation_expectation", S),
    ("current_stage", S),
    ("owner", S),
    ("applied_at", S),
)

STAGE_EVENTS = _schema(
    ("event_id", L),
    ("candidate_id", L),
    ("stage_name", S),
    ("entered_stage_at", S),
    ("exited_stage_at", S),
    ("outcome", S),
    ("owner", S),
    ("recorded_at", T.TimestampNTZType()),
)

SCORECARDS = _schema(
    ("scorecard_id", L),
    ("candidate_id", L),
    ("interviewer_name", S),
    ("interview_stage", S),
    ("competency", S),
    ("score", L),
    ("notes", S),
    ("submitted_at", S),
)

TALENT_MARKET_MAP = _schema(
    ("company", S),
    ("role_family", S),
    ("location", S),
    ("est_comp_low", L),
    ("est_comp_high", L),
    ("hiring_signal", S),
    ("notes", S),
)

# The market map's role family of each role; a lookup table that is read where it is, not loaded.
ROLE_FAMILIES = _schema(("role_name", S), ("role_family", S))

SCHEMAS: dict[str, T.StructType] = {
    "job_roles": JOB_ROLES,
    "candidates": CANDIDATES,
    "stage_events": STAGE_EVENTS,
    "scorecards": SCORECARDS,
    "talent_market_map": TALENT_MARKET_MAP,
    "role_families": ROLE_FAMILIES,
}

# Load order: parents before children.
TABLE_NAMES: tuple[str, ...] = ("job_roles", "candidates", "stage_events", "scorecards", "talent_market_map")

# Declared constraints, checked by ``constraint_violations``.
PRIMARY_KEYS: dict[str, str] = {
    "job_roles": "role_id",
    "candidates": "candidate_id",
    "stage_events": "event_id",
    "scorecards": "scorecard_id",
}
NOT_NULL: tuple[tuple[str, str], ...] = (
    ("job_roles", "role_name"),
    ("candidates", "full_name"),
    ("stage_events", "candidate_id"),
    ("stage_events", "stage_name"),
    ("scorecards", "candidate_id"),
)
# Child tables whose candidate_id must name a candidate.
CANDIDATE_REFERENCES: tuple[str, ...] = ("stage_events", "scorecards")
# Tables whose exact repeated rows a non-strict load stores once.
REPEATABLE: tuple[str, ...] = ("stage_events", "scorecards")
