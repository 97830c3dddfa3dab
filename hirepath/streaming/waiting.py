"""Alerts for candidates nobody has moved for more than seven days, given while they still wait.

Time is the time at which events are recorded. A wait begins with the last event recorded for a
candidate and ends with the next one. For each candidate the state holds the beginning of the current
wait, the latest stay and whether the alert was given; a timer fires once the log has moved on by more
than seven days.

Only the first and last moment of a candidate's day and its latest stay matter to waits that long. So
events are reduced to days before they are shuffled, and a candidate with a large share of the log
sends few rows to its state. Candidates are kept in ``BUCKETS`` groups, each with one state and one timer,
so a batch costs a few operations on whole columns for each group instead of a call for each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import duration_seconds, parse_time
from hirepath.functions.times import SECONDS_PER_DAY
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

DAY = SECONDS_PER_DAY * 1_000_000
# How late a row may come. Spark drops later ones, but state is kept for good, so none has to be dropped.
LATE_DAYS = 36_500
# A checkpoint keeps its groups, so another number needs a new checkpoint.
BUCKETS = 256
BEFORE = np.iinfo("int64").min  # the day of what is known from earlier batches
STAY = ["unknown", "entered", "event_id", "stage_name"]
STAY_TYPES = "unknown boolean, entered long, event_id long, stage_name string"


def _candidate_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first and last moment (in microseconds) and the latest stay of each candidate's day."""
    for rows in batches:
        rows["moment"] = rows["recorded_at"].astype("datetime64[us]").astype("int64")
        rows["day"] = rows["moment"] // DAY
        days = rows.sort_values(STAY[:3]).groupby(["candidate_id", "day"], as_index=False)
        yield days.agg(first=("moment", "min"), last=("moment", "max"), **{name: (name, "last") for name in STAY})


def _packed(rows: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(held: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(held).read_pandas()


def _waits(rows: pd.DataFrame, now: int, limit: int, active: tuple[str, ...]) -> pd.DataFrame:
    """Every wait of some candidates: its beginning, its stay, whether it is ``due`` for an alert or was ``alerted``.

    ``rows`` are candidates' days and what was known before. A candidate's ``current`` wait lasts until ``now``.
    """
    stays = rows.sort_values(STAY, ignore_index=True)
    stays["stay"] = np.arange(len(stays))
    days = stays.groupby(["candidate_id", "day"], as_index=False).agg(first=("first", "min"), last=("last", "max"), stay=("stay", "max"), alerted=("alerted", "max"))
    own = days.groupby("candidate_id")
    waits = pd.DataFrame({"candidate_id": days["candidate_id"], "since": own["last"].cummax()})
    waits = waits.join(stays[STAY].take(own["stay"].cummax()).reset_index(drop=True))
    begun = waits.groupby("candidate_id")["since"].transform("first")
    waits["alerted"] = own["alerted"].transform("first") & (waits["since"] == begun)
    waits["current"] = ~waits["candidate_id"].duplicated(keep="last")
    until = np.where(waits["current"], now, np.roll(days["first"], -1))
    waits["active"] = waits["stage_name"].isin(active)
    waits["due"] = waits["active"] & ~waits["alerted"] & (until - waits["since"] > limit)
    return waits


def waiting_candidates(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(candidate_id, waiting_since, stage_name): one row per wait, once it has lasted too long.

    ``events`` is a stream. Only candidates whose latest stay, by the rule of ``sync_current_stage``, is in
    an active stage get an alert. Repeated rows change nothing. A row that arrives after later ones of
    its candidate can change the latest stay, but takes no alert back. Rows without a recording time are
    left out.
    """
    limit, active = spec.stale_after_days * DAY, spec.active_stages

    def alerts(_key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        now, parts = state.getCurrentWatermarkMs(), [batch[["candidate_id", "day", "first", "last", *STAY]].assign(alerted=False) for batch in batches]
        if state.exists:
            held = _unpacked(state.get[0])
            parts.append(held.assign(day=BEFORE, first=held["since"], last=held["since"]).drop(columns="since"))
        waits = _waits(pd.concat([part for part in parts if len(part)]), now * 1000, limit, active)
        current = waits[waits["current"]].assign(alerted=waits["alerted"] | waits["due"])
        state.update((_packed(current[["candidate_id", "since", "alerted", *STAY]]),))
        waiting = current.loc[current["active"] & ~current["alerted"], "since"]
        if len(waiting):
            state.setTimeoutTimestamp(max((int(waiting.min()) + limit) // 1000, now + 1))
        if waits["due"].any():
            found = waits[waits["due"]]
            yield pd.DataFrame({"candidate_id": found["candidate_id"], "waiting_since": pd.to_datetime(found["since"], unit="us"), "stage_name": found["stage_name"]})

    entered = parse_time(F.col("entered_stage_at"))
    rows = events.filter(F.col("recorded_at").isNotNull()).select(
        "candidate_id",
        "recorded_at",
        entered.isNull().alias("unknown"),
        F.coalesce(duration_seconds(F.lit("1970-01-01T00:00:00").cast("timestamp_ntz"), entered), F.lit(0)).alias("entered"),
        "event_id",
        F.coalesce("stage_name", F.lit("")).alias("stage_name"),
    )
    days = rows.mapInPandas(_candidate_days, f"candidate_id long, day long, first long, last long, {STAY_TYPES}")
    # The clock runs ahead by as much as rows may be late, so the watermark is the latest recording time.
    clock = F.timestamp_micros(F.col("last") + F.lit(LATE_DAYS * DAY))
    bucket = F.pmod(F.xxhash64("candidate_id"), F.lit(BUCKETS))
    return days.withColumns({"clock": clock, "bucket": bucket}).withWatermark("clock", f"{LATE_DAYS} days").groupBy("bucket").applyInPandasWithState(
        alerts,
        "candidate_id long, waiting_since timestamp_ntz, stage_name string",
        "candidates binary",
        "append",
        "EventTimeTimeout",
    )


def start_waiting_candidates(
    events: DataFrame, path: str, checkpoint: str, spec: FunnelSpec = DEFAULT_SPEC,
    available_now: bool = True, processing_time: str | None = None,
):
    """Append the alerts of the ``events`` stream to the Parquet dataset at ``path``, each exactly once."""
    writer = waiting_candidates(events, spec).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
