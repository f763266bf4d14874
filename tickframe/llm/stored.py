"""Intermediate tables, written once to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet under the shared checkpoint folder, and read back.

    Cuts the lineage: a lost executor costs only the tasks it was running, and
    a table that several later steps read is computed once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
