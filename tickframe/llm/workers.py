"""Python workers that read whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickframe.session import ship_package

BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows sent to a Python worker at a time: texts are long, and both sides hold a whole batch.
BATCH_ROWS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Makes the package importable there and, unless the session says otherwise, keeps Arrow batches small."""
    ship_package(spark)
    if spark.conf.get(BATCH_KEY, None) in (None, "10000"):
        spark.conf.set(BATCH_KEY, BATCH_ROWS)
