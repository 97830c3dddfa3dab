"""What makes hires come sooner, counting candidates who were not hired (yet)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import duration_seconds, parse_time, plain_number, strip_text
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

PART_ROWS = 100_000
MOST_STEPS = 50


def hiring_cases(candidates: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(seconds, channel, years, hired, n): how many cases lasted how long, hired or not.

    A case runs from the first dated Sourced entry to the first dated Hired entry, or else to the latest
    dated entry. Only candidates with a source channel and a numeric experience count.
    """
    stage, entered = F.col("stage_name"), F.col("entered")
    times = events.withColumn("entered", parse_time(F.col("entered_stage_at"))).groupBy("candidate_id").agg(
        F.min(F.when(stage == spec.sourced_label, entered)).alias("sourced_at"),
        F.min(F.when(stage == spec.hired_label, entered)).alias("hired_at"),
        F.max("entered").alias("last_at"),
    )
    people = candidates.select(
        "candidate_id", F.lower(strip_text(F.col("source_channel"))).alias("channel"), plain_number(F.col("years_experience")).alias("years")
    ).filter("channel != '' AND years IS NOT NULL")
    lasted = duration_seconds(F.col("sourced_at"), F.coalesce("hired_at", "last_at")).alias("seconds")
    cases = people.join(times, "candidate_id").select(lasted, "channel", "years", F.col("hired_at").isNotNull().alias("hired"))
    return cases.filter("seconds > 0").groupBy("seconds", "channel", "years", "hired").agg(F.count(F.lit(1)).alias("n"))


def hiring_speed_factors(candidates: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(factor, hazard_ratio) by Cox regression with Breslow's treatment of ties.

    There is a factor for each source channel, compared with the one that has most hires, and one for a
    year of experience. A ratio above 1 means that hires come sooner. Channels without hires are left out;
    without any hire there are no rows.

    Cases are sorted by length once and cut into parts. Each Newton step sums over the parts, hands every
    part the sums of all longer cases, and adds up the parts' gradients, so no part needs another's rows.
    """
    cases = hiring_cases(candidates, events, spec).persist(StorageLevel.MEMORY_AND_DISK)
    hires = cases.groupBy("channel").agg(F.sum(F.when(F.col("hired"), F.col("n"))).alias("hires")).filter("hires IS NOT NULL")
    channels = [row.channel for row in hires.orderBy(F.desc("hires"), "channel").collect()]
    schema = "factor string, hazard_ratio double"
    if not channels:
        return candidates.sparkSession.createDataFrame([], schema)
    kept = cases.filter(F.col("channel").isin(channels))
    size = kept.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("years")).alias("years"), F.sum(F.col("n") * F.col("years") ** 2).alias("squares")).first()
    middle = size.years / size.n
    spread = math.sqrt(max(size.squares / size.n - middle**2, 0)) or 1.0
    # Equal lengths stay in one part; there are no more rows of a length than channels and years.
    parts = kept.repartitionByRange(math.ceil(size.rows / PART_ROWS), "seconds").withColumn("part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    others, width = channels[1:], len(channels)

    def read(rows: pd.DataFrame, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The factors of a part's rows and, for each row, weight, weighted factors and their products."""
        x = np.column_stack([*[(rows["channel"] == other).to_numpy("float64") for other in others], (rows["years"].to_numpy("float64") - middle) / spread])
        weight = rows["n"].to_numpy("float64") * np.exp(x @ b)
        return x, np.column_stack([weight, weight[:, None] * x, (weight[:, None, None] * x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])

    def summed(b: np.ndarray) -> dict[int, np.ndarray]:
        def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"part": [key[0]], "sums": [read(rows, b)[1].sum(0)]})

        return {row.part: np.array(row.sums) for row in parts.groupBy("part").applyInPandas(total, "part int, sums array<double>").collect()}

    def slopes(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, gradient and curvature."""
        sums = summed(b)
        longer = {part: sum((own for other, own in sums.items() if other > part), np.zeros(1 + width + width**2)) for part in sums}

        def slope(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("seconds", ascending=False, kind="stable")
            x, own = read(rows, b)
            seconds, hired = rows["seconds"].to_numpy(), rows["n"].to_numpy() * rows["hired"].to_numpy()
            at_risk = (longer[key[0]] + np.cumsum(own, axis=0))[np.searchsorted(-seconds, -seconds, side="right") - 1]
            mean, square = at_risk[:, 1 : width + 1] / at_risk[:, :1], at_risk[:, width + 1 :] / at_risk[:, :1]
            bend = square - (mean[:, :, None] * mean[:, None, :]).reshape(len(x), -1)
            likely = x @ b - np.log(at_risk[:, 0])
            return pd.DataFrame({"sums": [np.r_[hired @ likely, hired @ (x - mean), hired @ bend]]})

        found = sum(np.array(row.sums) for row in parts.groupBy("part").applyInPandas(slope, "sums array<double>").collect())
        return float(found[0]), found[1 : width + 1], found[width + 1 :].reshape(width, width)

    b = np.zeros(width)
    likely, gradient, curvature = slopes(b)
    for _ in range(MOST_STEPS):
        step = np.linalg.lstsq(curvature, gradient, rcond=1e-10)[0]
        if np.abs(step).max() < 1e-10:
            break
        while (after := slopes(b + step))[0] < likely - 1e-9 * abs(likely):
            step = step / 2
        b, (likely, gradient, curvature) = b + step, after
    parts.unpersist()
    cases.unpersist()
    b[-1] /= spread
    names = [*others, "years_experience"]
    return candidates.sparkSession.createDataFrame([(name, float(np.exp(value))) for name, value in zip(names, b, strict=True)], schema)
