"""Consecutive rows and positions of a group's rows, without gathering a group in one task.

A window over a whole group sends all its rows to one task, which fails when one group holds a large
share of the data. Here each group is cut into buckets that follow its order, such as the hours of a
history. Windows run inside a bucket, and the buckets of a group are then linked through a table of
one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, group: str, bucket: str, order: list[str], value: str) -> DataFrame:
    """(group, from_value, to_value) for every row and the next row of its group.

    Rows are ordered by ``order`` within a group; the order columns must make every row's position
    unique. ``bucket`` is a non-null column that never falls along that order.
    """
    inside = Window.partitionBy(group, bucket).orderBy(*order)
    # In a struct, a missing value differs from a missing row.
    here = F.struct(F.col(value).alias("value"))
    rows = df.select(
        group, bucket, here.alias("here"), F.lead(here).over(inside).alias("next"), F.row_number().over(inside).alias("place")
    )
    ends = rows.groupBy(group, bucket).agg(
        F.max(F.when(F.col("next").isNull(), F.col("here"))).alias("here"),
        F.max(F.when(F.col("place") == 1, F.col("here"))).alias("first"),
    )
    across = ends.select(group, "here", F.lead("first").over(Window.partitionBy(group).orderBy(bucket)).alias("next"))
    pairs = rows.select(group, "here", "next").unionByName(across).filter(F.col("next").isNotNull())
    return pairs.select(group, F.col("here.value").alias("from_value"), F.col("next.value").alias("to_value"))


def ordered_positions(df: DataFrame, group: str, bucket: str, order: list[str]) -> DataFrame:
    """``df`` with ``position``: the 1-based rank of each row within its group in ``order``.

    ``group``, ``bucket`` and ``order`` are as in ``consecutive_pairs``.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, bucket)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col(group).alias("of_group"), F.col(bucket).alias("of_bucket"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
        )
    )
    place = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order))
    placed = df.withColumn("place", place).join(
        offsets, F.col(group).eqNullSafe(F.col("of_group")) & (F.col(bucket) == F.col("of_bucket"))
    )
    return placed.select(*df.columns, (F.col("place") + F.col("offset")).alias("position"))
