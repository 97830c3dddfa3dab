"""Declared constraints of the input tables, checked as counts of violating rows.

Spark does not enforce keys on files, so a load checks them before storing anything: primary
keys (NULL or repeated), NOT NULL columns and candidate references. Every check is an
aggregate: keys are counted per value and references are compared per distinct candidate id,
so a key or candidate holding many rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.sources.schemas import CANDIDATE_REFERENCES, NOT_NULL, PRIMARY_KEYS, TABLE_NAMES
from hirepath.operators.ordering import order_small

COUNT_SCHEMA = "table_name string, constraint_name string, n long"


def _fk_count(child: DataFrame, candidates: DataFrame) -> DataFrame:
    per_id = child.filter(F.col("candidate_id").isNotNull()).groupBy("candidate_id").agg(F.count(F.lit(1)).alias("rows"))
    missing = per_id.join(candidates.select("candidate_id").distinct(), "candidate_id", "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n"))


def _key_and_null_counts(df: DataFrame, key: str, not_null: list[str]) -> DataFrame:
    """Primary-key and NOT NULL violations of one table in a single aggregate pass."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null]
    )
    bad = F.when(F.col(key).isNull() | (F.col("rows") > 1), F.col("rows")).otherwise(0)
    return per_key.agg(
        F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias(f"pk_{key}"),
        *[F.coalesce(F.sum(f"nn_{c}"), F.lit(0)).cast("long").alias(f"nn_{c}") for c in not_null],
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, constraint_name, n) for the eleven declared constraints, 0 when none breaks.

    Each keyed table is grouped once by its key, which answers its key and NOT NULL checks;
    each child table is compared once with the candidates on distinct ids.
    """
    order = [(t, f"pk_{k}") for t, k in PRIMARY_KEYS.items()]
    order += [(t, f"nn_{c}") for t, c in NOT_NULL]
    order += [(t, "fk_candidate_id") for t in CANDIDATE_REFERENCES]
    position = {item: i for i, item in enumerate(order)}
    parts = []
    for table, key in PRIMARY_KEYS.items():
        columns = [c for t, c in NOT_NULL if t == table]
        counts = _key_and_null_counts(tables[table], key, columns)
        names = [f"pk_{key}", *[f"nn_{c}" for c in columns]]
        stack = ", ".join(f"'{n}', {position[(table, n)]}, `{n}`" for n in names)
        parts.append(
            counts.select(F.expr(f"stack({len(names)}, {stack}) as (constraint_name, ord, n)")).select(
                F.lit(table).alias("table_name"), "constraint_name", "n", "ord"
            )
        )
    for table in CANDIDATE_REFERENCES:
        parts.append(
            _fk_count(tables[table], tables["candidates"]).select(
                F.lit(table).alias("table_name"),
                F.lit("fk_candidate_id").alias("constraint_name"),
                "n",
                F.lit(position[(table, "fk_candidate_id")]).alias("ord"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return order_small(out, "ord").drop("ord")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n): rows of each of the five input tables as given, repeats counted."""
    out = None
    for i, name in enumerate(TABLE_NAMES):
        row = tables[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n", F.lit(i).alias("ord")
        )
        out = row if out is None else out.unionByName(row)
    return order_small(out, "ord").drop("ord")
