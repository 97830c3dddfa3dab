"""Hard negatives for contrastive training: vectors of another label almost as near to an anchor as its positives.

Both the positives and the negatives come from joins with a threshold on the inner product. A block of
vectors is indexed by dimension. Vectors leave out their last dimensions as far as these alone are too
short to reach the threshold with any anchor. Scores add up list by list until the lengths that remain
rule out nearly all vectors; the others are multiplied out. Anchors that still lack vectors are joined
again with a lower threshold, the others with that of their worst vector so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirepath.llm.stored import stored
from hirepath.llm.vectors import Best, Block, against_all, padded, total, usable

DIMENSIONS = 16  # whose lists are added up at once
ANCHORS = 512  # joined with one block at a time
VECTORS = 4096  # in one index
HIGHEST = 0.5  # first threshold, as a share of the highest possible inner product
LOWEST = 0.05  # below this share, all vectors are compared


def remaining(rows: np.ndarray) -> np.ndarray:
    """The length of what is left of each row after every ``DIMENSIONS`` dimensions, from the whole to nothing."""
    squares = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], DIMENSIONS), axis=1) if rows.shape[1] else np.zeros((len(rows), 0))
    return np.sqrt(np.c_[np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros(len(rows))])


class Index:
    """The lists of a block's dimensions. A vector's entries end where the rest of it is shorter than ``least``."""

    def __init__(self, rows: np.ndarray, least: float):
        rest = remaining(rows)
        entries = np.minimum((rest >= least).sum(1), rest.shape[1] - 1) if least > 0 else np.full(len(rows), rest.shape[1] - 1)
        self.order = np.argsort(-entries, kind="stable")  # so every list is a run from the first vector on
        self.rows, self.rest, self.entries = rows[self.order], rest[self.order], entries[self.order]
        self.lists = np.ascontiguousarray(self.rows.T)

    def matches(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, vector and score of all pairs that score ``least`` or more, which is given for each anchor."""
        rest, every = remaining(anchors), np.arange(len(self.rows))
        scores, possible = np.zeros((len(anchors), len(self.rows))), None
        slack = 1e-9 * rest[:, :1] * self.rest[:, 0].max(initial=0)  # for rounding
        for step in range(rest.shape[1] - 1):
            listed = int((self.entries > step).sum())
            span = slice(step * DIMENSIONS, (step + 1) * DIMENSIONS)
            scores[:, :listed] += anchors[:, span] @ self.lists[span, :listed]
            read = np.minimum(self.entries, step + 1)
            possible = scores + rest[:, read] * self.rest[every, read] >= least[:, None] - slack
            if 16 * np.count_nonzero(possible) < possible.size or not listed:
                break
        left, right = np.nonzero(possible) if possible is not None else np.nonzero(scores >= least[:, None])
        if 16 * len(left) > scores.size:
            exact = (anchors @ self.lists)[left, right]
        else:
            exact = np.einsum("ij,ij->i", anchors[left], self.rows[right])
        enough = exact >= least[left]
        return left[enough], self.order[right[enough]], exact[enough]


class Positives:
    """The best vectors of each anchor's own label."""

    def __init__(self, anchors: Block, k: int):
        self.anchors, self.best = anchors, Best(len(anchors.ids), k)

    def needed(self) -> np.ndarray:
        """By anchor the lowest score that can still change the result; minus infinity while vectors are missing."""
        return self.best.scores[:, -1]

    def filled(self) -> np.ndarray:
        """By anchor whether no vectors are missing."""
        return self.needed() > -np.inf

    def add(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        fit = (labels == self.anchors.labels[anchors]) & (ids != self.anchors.ids[anchors])
        self.best.add(anchors[fit], scores[fit], ids[fit])


class Negatives:
    """For each positive of an anchor the best vectors of other labels within its window of scores."""

    def __init__(self, anchors: Block, k: int, low: int, high: int):
        self.anchors, self.low, self.high = anchors, low, high
        self.positives = np.where(anchors.extra >= 0, anchors.extra, np.nan)  # a negative score has an empty window
        self.best = Best(self.positives.size, k)

    def needed(self) -> np.ndarray:
        worst = np.maximum(self.best.scores[:, -1].reshape(self.positives.shape), self.low * self.positives / 100)
        return np.where(np.isnan(self.positives), np.inf, worst).min(1, initial=np.inf)

    def filled(self) -> np.ndarray:
        return ((self.best.scores[:, -1] > -np.inf).reshape(self.positives.shape) | np.isnan(self.positives)).all(1)

    def add(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        other = labels != self.anchors.labels[anchors]
        anchors, ids, scores = anchors[other], ids[other], scores[other]
        for place in range(self.positives.shape[1]):
            positive = self.positives[anchors, place]
            fit = (self.low * positive <= 100 * scores) & (100 * scores <= self.high * positive)
            self.best.add(anchors[fit] * self.positives.shape[1] + place, scores[fit], ids[fit])


def threshold_join(anchors: Block, vectors: Iterator[Block], wanted: Positives | Negatives, order: np.ndarray) -> None:
    """Offer ``wanted`` all vectors that can change it; ``order`` puts the dimensions with most length first."""
    own = anchors.rows[:, order]
    lengths = np.linalg.norm(own, axis=1)
    for block in vectors:
        for start in range(0, len(block.ids), VECTORS):
            ids, labels, rows = (part[start : start + VECTORS] for part in block[:3])
            rows = rows[:, order]
            highest = lengths * np.linalg.norm(rows, axis=1).max()
            share, above = HIGHEST, np.full(len(own), np.inf)  # pairs that score ``above`` or more are already known
            waiting = np.flatnonzero(wanted.needed() < np.inf)
            while len(waiting):
                needed = wanted.needed()[waiting]
                level = share * highest[waiting] if share >= LOWEST else np.full(len(waiting), -np.inf)
                least = np.where(wanted.filled()[waiting], needed, np.maximum(needed, level))
                index = Index(rows, (least / np.maximum(lengths[waiting], 1e-300)).min())
                for first in range(0, len(waiting), ANCHORS):
                    some = waiting[first : first + ANCHORS]
                    left, right, scores = index.matches(own[some], least[first : first + ANCHORS])
                    fresh = scores < above[some[left]]
                    left, right, scores = some[left[fresh]], right[fresh], scores[fresh]
                    wanted.add(left, ids[right], labels[right], scores)
                above[waiting] = least
                waiting = waiting[wanted.needed()[waiting] < least]
                share /= 2


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels
    that score from ``low`` to ``high`` percent of the positive's score.

    Scores are inner products; ties go to the smaller id. Returns (anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score). Whole-numbered components give exact scores up to 2^53.
    Rows without an id, a label or a vector of finite numbers take no part; shorter vectors are filled with
    zeros. Empty tables give no rows.
    """

    def prepared(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
        return rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))

    anchors, vectors = prepared(anchors), prepared(vectors)
    length = max(table.agg(F.max(F.size("vector"))).first()[0] or 0 for table in (anchors, vectors))
    doubles = padded(F.transform("vector", lambda c: c.cast("double")), length)
    energy = total(vectors.select(doubles), lambda rows: (rows**2).sum(0))
    order = np.argsort(-energy, kind="stable") if len(energy) else np.arange(length)

    def search_positives(group: Block, blocks: Iterator[Block]) -> pa.RecordBatch:
        wanted = Positives(group, positives)
        threshold_join(group, blocks, wanted, order)
        lists, scores, ids = wanted.best.found()
        return pa.RecordBatch.from_pydict({"anchor_id": group.ids[lists], "positive_id": ids, "positive_score": scores})

    def search_negatives(group: Block, blocks: Iterator[Block]) -> pa.RecordBatch:
        wanted = Negatives(group, negatives, low, high)
        threshold_join(group, blocks, wanted, order)
        lists, scores, ids = wanted.best.found()
        return pa.RecordBatch.from_pydict({"anchor_id": group.ids[lists // positives], "place": lists % positives + 1, "negative_id": ids, "negative_score": scores})

    near = against_all(anchors.withColumn("extra", F.array().cast("array<double>")), vectors, search_positives, "anchor_id long, positive_id long, positive_score double", length)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = stored(near.withColumn("place", place).filter(F.col("place") <= positives), "positives")

    scores = [F.coalesce(F.max(F.when(F.col("place") == i + 1, F.col("positive_score"))), F.lit(float("nan"))) for i in range(positives)]
    known = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array(*scores).alias("extra"))
    far = against_all(anchors.join(known, "id"), vectors, search_negatives, "anchor_id long, place long, negative_id long, negative_score double", length)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    best = far.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    return best.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
