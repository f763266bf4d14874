"""Pricing rate requests as they stream in, against the stored zero curves.

The curves are read whole once when the stream starts and turned into the
table of curve segments (see `tickframe.operators.curves`), which is written
to the stream's folder, so every micro-batch joins against a stored table
rather than recomputing it. Each micro-batch is priced with the same
interpolation join as the batch lookup.

Repeats of a request are exact copies (same request_id, same requested_at),
so the output is partitioned by the request day: a micro-batch drops its own
repeats and then, with an anti join against only the output partitions of its
request days, every request already priced. A batch replayed after a failure
therefore adds nothing twice, and nothing is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.curves import interpolate, segments
from tickframe.schemas import RATE_REQUEST_SCHEMA

PRICED_COLUMNS = ["request_id", "curve_id", "as_of", "maturity", "rate"]
PRICED_SCHEMA = T.StructType(
    [f for f in RATE_REQUEST_SCHEMA.fields if f.name in PRICED_COLUMNS]
    + [T.StructField("rate", T.DoubleType()), T.StructField("request_day", T.DateType())]
)


def read_request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 50) -> DataFrame:
    """A stream of rate requests from the Parquet files that appear under `folder`."""
    return (
        spark.readStream.schema(RATE_REQUEST_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


class RateTables:
    """Paths of the rate stream's stored tables under a root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.segments = f"{self.root}/segments"
        self.priced = f"{self.root}/priced"
        self.checkpoint = f"{self.root}/_checkpoints/priced"


def _priced_days(spark: SparkSession, tables: RateTables, days: list) -> DataFrame:
    """Request ids already priced on the given request days (partition-pruned)."""
    try:
        done = spark.read.schema(PRICED_SCHEMA).parquet(tables.priced)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], "request_id bigint")
        raise
    return done.where(F.col("request_day").isin(days)).select("request_id")


def price_batch(spark: SparkSession, tables: RateTables):
    """foreachBatch handler: price the batch's new requests and append them to the output."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"]).withColumn("request_day", F.to_date("requested_at"))
        # A micro-batch spans a bounded number of request days, so this list is small.
        days = [r["request_day"] for r in fresh.select("request_day").distinct().collect()]
        if not days:
            return
        new = fresh.join(_priced_days(spark, tables, days), "request_id", "left_anti")
        segs = spark.read.parquet(tables.segments)
        priced = interpolate(new.select(*PRICED_COLUMNS[:-1], "request_day"), segs)
        (
            priced.select(*PRICED_COLUMNS, "request_day")
            .write.mode("append")
            .partitionBy("request_day")
            .parquet(tables.priced)
        )

    return handle


def start_rate_lookup(
    spark: SparkSession,
    source: str,
    knots: DataFrame,
    root: str,
    max_files_per_trigger: int = 50,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts pricing the requests that arrive under `source` against the curves in `knots`."""
    tables = RateTables(root)
    segments(knots).write.mode("overwrite").parquet(tables.segments)
    writer = (
        read_request_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(price_batch(spark, tables))
        .option("checkpointLocation", tables.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def priced_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request priced so far: one row per request_id."""
    return spark.read.schema(PRICED_SCHEMA).parquet(RateTables(root).priced).select(*PRICED_COLUMNS)
