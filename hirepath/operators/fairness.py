"""Candidates' interview scores without the leniency of the interviewers they happened to meet."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-11
MOST_STEPS = 500


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every candidate and interviewer of a batch: candidate's row, interviewer, scores, their sum."""
    cells = batch.column("cells")
    owner = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    parts = cells.flatten()
    return owner, *(parts.field(name).to_numpy() for name in ("interviewer", "n", "total"))


def adjusted_candidate_scores(scorecards: DataFrame) -> DataFrame:
    """Per scored candidate the number and mean of their scores, and ``adjusted_score``.

    Each score from 1 to 5 is taken as the mean of all scores, plus the candidate's strength, plus the
    interviewer's leniency; strengths and leniencies minimise the squared errors plus their own squares,
    so little evidence moves them little. ``adjusted_score`` is the mean of all scores plus the strength.
    Over distinct scorecards with an interviewer.

    Strengths follow from leniencies, which are found by conjugate gradients. Each step is a pass over the
    candidates; only the leniencies, one number for each interviewer, pass through the driver.
    """
    used = scorecards.filter(F.col("score").between(1, 5) & F.col("interviewer_name").isNotNull())
    cards = used.select("scorecard_id", "candidate_id", "interviewer_name", "score").distinct()
    sums = cards.groupBy("candidate_id", "interviewer_name").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")).persist(StorageLevel.MEMORY_AND_DISK)
    staff = sorted(sums.groupBy("interviewer_name").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect(), key=lambda row: row.interviewer_name)
    schema = "candidate_id long, n_scores long, mean_score double, adjusted_score double"
    if not staff:
        return scorecards.sparkSession.createDataFrame([], schema)
    mean = sum(row.total for row in staff) / sum(row.n for row in staff)
    numbered = scorecards.sparkSession.createDataFrame([(row.interviewer_name, i) for i, row in enumerate(staff)], "interviewer_name string, interviewer int")
    cells = F.collect_list(F.struct("interviewer", F.col("n").cast("double").alias("n"), F.col("total").cast("double").alias("total"))).alias("cells")
    people = sums.join(numbered, "interviewer_name").groupBy("candidate_id").agg(cells).persist(StorageLevel.MEMORY_AND_DISK)

    def spread(strength: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """By interviewer, the sum of what ``strength`` gives each candidate, once for every score."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.zeros(len(staff))
            for batch in batches:
                owner, who, n, total = _flat(batch)
                shrunk = strength(owner, who, n, total) / (np.bincount(owner, n, batch.num_rows) + 1)
                held += np.bincount(who, n * shrunk[owner], len(staff))
            yield pa.RecordBatch.from_pydict({"interviewer": np.arange(len(staff)), "value": held})

        found = people.mapInArrow(add, "interviewer long, value double").groupBy("interviewer").agg(F.sum("value").alias("value"))
        return np.array([row.value for row in found.orderBy("interviewer").collect()])

    own = np.array([row.n + 1.0 for row in staff])
    left = np.array([row.total - mean * row.n for row in staff]) - spread(lambda owner, who, n, total: np.bincount(owner, total - mean * n))
    lenient, size = np.zeros(len(staff)), float(np.abs(left).max())
    step = left / own
    product = left @ step
    for _ in range(MOST_STEPS):
        if np.abs(left).max() <= TOLERANCE * max(size, 1):
            break
        moved = own * step - spread(lambda owner, who, n, total, step=step: np.bincount(owner, n * step[who]))
        length = product / (step @ moved)
        lenient, left = lenient + length * step, left - length * moved
        before, product = product, left @ (left / own)
        step = left / own + product / before * step
    sums.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, who, n, total = _flat(batch)
            scores, totals = np.bincount(owner, n, batch.num_rows), np.bincount(owner, total, batch.num_rows)
            strength = (totals - mean * scores - np.bincount(owner, n * lenient[who], batch.num_rows)) / (scores + 1)
            yield pa.RecordBatch.from_pydict({"candidate_id": batch.column("candidate_id"), "n_scores": scores.astype("int64"), "mean_score": totals / np.maximum(scores, 1), "adjusted_score": mean + strength})

    return people.mapInArrow(score, schema)
