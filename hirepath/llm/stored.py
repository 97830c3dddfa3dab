"""Results that several later steps read are written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirepath.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    This cuts the lineage: a lost executor costs at most the step that was running. The folder
    stays, as the returned DataFrame reads it lazily.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
