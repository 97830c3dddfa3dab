"""Reading the input tables by name with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepath.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """An input lacks a column of its fixed schema or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the table's columns by name, in schema order, failing on a missing or mistyped one."""
    schema = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType and not _widens(found[field.name], field.dataType):
            problems.append(f"{field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _widens(found: T.DataType, wanted: T.DataType) -> bool:
    # Narrower integers are read into the declared long columns.
    return isinstance(wanted, T.LongType) and isinstance(found, (T.IntegerType, T.ShortType, T.ByteType))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as Parquet in ``folder``, read with its fixed schema.

    A missing or mistyped column fails at once; it would otherwise read as NULL everywhere.
    """
    return conform(spark.read.parquet(table_path(folder, name)), name)


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in (names or SCHEMAS)}
