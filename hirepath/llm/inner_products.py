"""The vectors with the highest inner products with each query, found exactly.

Vectors are looked at longest first and turned by the singular vectors of the whole table, so that a few
leading dimensions hold most of every vector. The sum over these, plus what the remaining lengths allow at
most (Cauchy-Schwarz), rules out nearly all vectors; only the others are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirepath.llm.vectors import Best, Block, against_all, padded, total, usable

LEADING = 0.8  # share of all squared length that the leading dimensions hold
QUERY_ROWS = 512  # queries compared with one block at a time


def rotation(second_moments: np.ndarray) -> tuple[np.ndarray, int]:
    """The right singular vectors of a table with these moments, largest first, and how many are leading."""
    values, directions = np.linalg.eigh(second_moments)
    held = np.cumsum(np.maximum(values[::-1], 0))
    return directions[:, ::-1], int(np.searchsorted(held, LEADING * held[-1])) + 1 if len(held) else 0


def search_longest_first(queries: Block, vectors: Iterator[Block], k: int, turn: np.ndarray, lead: int) -> Best:
    """Each query's ``k`` best among the vectors, which come by falling length."""
    best = Best(len(queries.ids), k)
    turned, norms = queries.rows @ turn[:, :lead], np.linalg.norm(queries.rows, axis=1)
    rest = np.sqrt(np.maximum(norms**2 - (turned**2).sum(1), 0))
    size, seen = 64, 0
    for block in vectors:
        start = 0
        while start < len(block.ids):
            ids, rows = block.ids[start : start + size], block.rows[start : start + size]
            start, seen = start + size, seen + size
            size = min(4096, max(size, seen))  # small at first, while the bounds are still low
            own_turned, own_norms = rows @ turn[:, :lead], np.linalg.norm(rows, axis=1)
            own_rest = np.sqrt(np.maximum(own_norms**2 - (own_turned**2).sum(1), 0))
            slack = 1e-6 * own_norms[0]  # for rounding
            going_on = np.flatnonzero(norms * (own_norms[0] + slack) >= best.scores[:, -1])
            for first in range(0, len(going_on), QUERY_ROWS):
                some = going_on[first : first + QUERY_ROWS]
                most = turned[some] @ own_turned.T
                most += rest[some, None] * own_rest + (norms[some] * slack)[:, None]
                left, right = np.nonzero(most >= best.scores[some, -1:])
                if 16 * len(left) > most.size:
                    scores = (queries.rows[some] @ rows.T)[left, right]
                else:
                    scores = np.einsum("ij,ij->i", queries.rows[some[left]], rows[right])
                other = queries.ids[some[left]] != ids[right]
                best.add(some[left[other]], scores[other], ids[right[other]])
    return best


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors (all, if fewer) of highest inner product, other than those with its own id.

    Returns (query_id, rank from 1, vec_id, score); ties go to the smaller id. Whole-numbered components
    give exact scores up to 2^53. Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part; shorter vectors are filled with zeros. Empty tables give no rows.
    """

    def prepared(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.lit(0).alias("label"), F.col(vector_col).alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))

    queries, vectors = prepared(queries), prepared(vectors)
    length = max(table.agg(F.max(F.size("vector"))).first()[0] or 0 for table in (queries, vectors))
    doubles = padded(F.transform("vector", lambda c: c.cast("double")), length)
    moments = total(vectors.select(doubles), lambda rows: rows.T @ rows)
    turn, lead = rotation(moments.reshape(length, length) if len(moments) else np.eye(length))

    def search(group: Block, blocks: Iterator[Block]) -> pa.RecordBatch:
        lists, scores, ids = search_longest_first(group, blocks, k, turn, lead).found()
        return pa.RecordBatch.from_pydict({"query_id": group.ids[lists], "vec_id": ids, "score": scores})

    found = against_all(queries.withColumn("extra", F.array().cast("array<double>")), vectors, search, "query_id long, vec_id long, score double", length)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
