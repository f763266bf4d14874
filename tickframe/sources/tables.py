"""Stored tables: one Parquet dataset per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import table_path


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads the stored table `name` under `base`; Parquet keeps scans pruned and pushed down."""
    return spark.read.parquet(table_path(base, name))
