"""Tables of embeddings: preparing vectors, summing over them, and comparing queries with every vector.

Vectors may differ in length; shorter ones are filled with zeros. Vectors that are null or hold null or
non-finite components, and rows without an id, take no part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_HELD = 1 << 18  # queries that one task keeps in memory


def usable(vector: Column) -> Column:
    """True for a vector whose components are all finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def steps(vector: Column, per_unit: int) -> Column:
    """A vector's components counted in whole steps of 1 / ``per_unit``, rounded down; null unless finite.

    Rounding alone would turn NaN into 0 and infinity into the largest long.
    """
    return F.transform(vector, lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.floor(c.cast("double") * per_unit)))


def padded(vector: Column, length: int) -> Column:
    """A vector filled with zeros up to ``length``."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("double"), F.lit(length) - F.size(vector)))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of an Arrow list column of equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(block)`` over blocks of rows of a table of equally long vectors, added up in Spark.

    Only this sum reaches the driver; its size depends on the vectors' length, not on their number.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0))).ravel()
                held = own if held is None else held + own
        if held is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(held)), "value": held})

    sums = vectors.mapInArrow(parts, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("place").collect()])


class Block(NamedTuple):
    """Some rows of a table of vectors; ``extra`` holds what a search was given about its queries."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    extra: np.ndarray


class Best:
    """The ``k`` highest scores of each of several lists, ties to the smaller id."""

    def __init__(self, lists: int, k: int):
        self.k = k
        self.scores, self.ids = np.full((lists, k), -np.inf), np.full((lists, k), np.iinfo("int64").max)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer scored ids, each to the list named beside it."""
        better = scores >= self.scores[lists, -1]
        lists, scores, ids = lists[better], scores[better], ids[better]
        touched = np.unique(lists)
        lists = np.concatenate([np.repeat(touched, self.k), lists])
        scores, ids = np.concatenate([self.scores[touched].ravel(), scores]), np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, lists))
        first = np.searchsorted(lists[order], touched)[:, None] + np.arange(self.k)
        self.scores[touched], self.ids[touched] = scores[order][first], ids[order][first]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, score and id of all that was kept."""
        lists, places = np.nonzero(self.scores > -np.inf)
        return lists, self.scores[lists, places], self.ids[lists, places]


def against_all(queries: DataFrame, vectors: DataFrame, search: Callable[[Block, Iterator[Block]], pa.RecordBatch], schema: str, length: int) -> DataFrame:
    """The rows that ``search`` returns for every group of queries and slice of the vectors.

    Both tables have ``id``, ``label`` and ``vector``, the queries ``extra`` (doubles) as well. A search
    gets a group of queries and the vectors of one slice in blocks, longest vectors first. The queries go
    to every slice and the vectors to every group, of which there are no more than memory asks for.
    """
    groups = max(1, math.ceil(queries.count() / QUERIES_HELD))
    slices = max(1, math.ceil(2 * vectors.sparkSession.sparkContext.defaultParallelism / groups))

    def dealt(table: DataFrame, is_vector: int, extra: Column) -> DataFrame:
        own = F.xxhash64("id", "vector", F.lit(is_vector))
        group, part = F.pmod(own, F.lit(groups)), F.pmod(own, F.lit(slices))
        others = F.explode(F.sequence(F.lit(0), F.lit((groups if is_vector else slices) - 1)))
        rows = table.select("*", others.alias("other"), extra.alias("given"))
        cell = F.col("other") * slices + part if is_vector else group * slices + F.col("other")
        vector = padded(F.transform("vector", lambda c: c.cast("double")), length)
        norm = F.aggregate(vector, F.lit(0.0), lambda s, c: s + c * c)
        return rows.select(cell.cast("int").alias("cell"), F.lit(is_vector).alias("is_vector"), norm.alias("norm"), "id", F.coalesce(F.col("label").cast("long"), F.lit(0)).alias("label"), vector.alias("vector"), "given")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            cells, kinds = batch.column("cell").to_numpy(), batch.column("is_vector").to_numpy()
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(cells)], strict=True):
                if stop > start:
                    yield (int(cells[start]), int(kinds[start])), batch.slice(start, stop - start)

    def block(batch: pa.RecordBatch) -> Block:
        given = batch.column("given")
        return Block(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector")), matrix(given) if len(given.flatten()) else np.zeros((len(given), 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_cell = None, None
        for (cell, is_vector), parts in groupby(pieces(batches), key=lambda piece: piece[0]):
            if not is_vector:
                held, held_cell = Block(*map(np.concatenate, zip(*(block(part) for _, part in parts), strict=True))), cell
            elif cell == held_cell:
                yield search(held, (block(part) for _, part in parts))

    cells = dealt(queries, 0, F.col("extra")).union(dealt(vectors, 1, F.array().cast("array<double>")))
    order = ["cell", "is_vector", F.desc("norm"), "id"]
    return cells.repartitionById(groups * slices, "cell").sortWithinPartitions(*order).mapInArrow(run, schema)
