"""Ordering of small report results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def order_small(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` in one partition sorted by ``keys``.

    For results whose size is bounded by a vocabulary (stage labels, weeks, checks), not
    by the data: one small exchange replaces the sampling job and range shuffle of a global sort,
    and the aggregate before it still runs in parallel. Row-level outputs and
    results keyed by free text, such as role names, use ``orderBy``.
    """
    return df.repartition(1).sortWithinPartitions(*keys)
