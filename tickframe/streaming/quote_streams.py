"""Streaming ingest of daily price files, and daily features kept current as files arrive.

Both streams read a folder of delivered price files with Structured
Streaming's file source and handle each micro-batch in `foreachBatch`.

Storage is merge-on-read, which needs no table format beyond Parquet:

* `deliveries/batch_id=N/` holds every row delivered in micro-batch N, typed,
  NaN as NULL, with its row date, file date and the reason it cannot be keyed
  (NULL when it can). The clean table is a view over it: exact repeats once,
  and per ticker and row date the row of the latest file (see
  `tickframe.operators.series`). That rule does not depend on the order in
  which files arrive, so a late file, a re-sent correction or a replayed batch
  all give the same table.
* `features/batch_id=N/` holds the feature rows micro-batch N recomputed: for
  each ticker in the batch, every row dated on or after its earliest delivered
  date, with the 60 rows before it as context. So a row is current unless a
  later batch recomputed its ticker from that date or an earlier one on, and
  the current feature table is a filter over the log that moves no rows.
* `first_dates/batch_id=N/` records each ticker's earliest row date and number
  of rows per batch, so deciding whether the context is complete never scans
  the history.

A batch costs about as much as the dates it spans, so a backlog is worked off
fastest when its files arrive in the order of their dates, as daily files do.

Each batch writes its own `batch_id` partition with dynamic partition
overwrite, so a batch replayed after a failure replaces its earlier attempt
and the stream restarts from its checkpoint without loss or repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions import file_date, row_date
from tickframe.operators.returns import ROLLING, add_return_features
from tickframe.operators.series import SERIES_CORE, latest_delivery, latest_rows, normalize_doubles
from tickframe.operators.sizing import broadcast_if_small
from tickframe.plans.quote_features import PANEL_EXTRAS, feature_table
from tickframe.plans.quote_ingest import CLEAN_COLUMNS, quarantine_reason
from tickframe.schemas import QUOTE_SCHEMA
from tickframe.sources.csv_options import CSV_READ
from tickframe.session import shared_dir

# Calendar days before a ticker's earliest changed row that are read as context.
# 60 rows are about 84 weekdays; a ticker with fewer rows in this span but an
# earlier history is read in full instead, so the horizon never changes results.
CONTEXT_DAYS = 120
# The longest rolling window, in rows: the context a recomputed row needs.
CONTEXT_ROWS = max(n for _, n in ROLLING.values())
# A ticker with more delivered rows than this can only have them from repeats, which are then collapsed before its windows.
CROWDED_ROWS = 1_000_000

DELIVERY_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]
DELIVERY_SCHEMA = T.StructType(
    QUOTE_SCHEMA.fields
    + [
        T.StructField("row_date", T.DateType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_quote_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 500) -> DataFrame:
    """A stream of quote rows from the CSV files (gzip by suffix) that appear under `folder`.

    Files carry a header with the declared quote columns, source_file
    included; a file whose header differs fails the batch.
    """
    return (
        spark.readStream.schema(QUOTE_SCHEMA)
        .options(**CSV_READ)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv*")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(folder)
        .select(*DELIVERY_COLUMNS)
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replaces partition batch_id=N of the log at `path` with `df`.

    Rows are written where they are: Spark reads many small delivery files in
    one task, so they do not become as many small log files.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The log at `path` under `schema`; empty while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def typed_deliveries(batch: DataFrame) -> DataFrame:
    """Delivered rows with NaN as NULL, row date, file date and the quarantine reason."""
    return normalize_doubles(batch).withColumns(
        {
            "row_date": row_date("date"),
            "file_date": file_date("source_file"),
            "reason": quarantine_reason(),
        }
    )


class QuoteTables:
    """Paths of one stream's stored tables under a root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.deliveries = f"{self.root}/deliveries"
        self.features = f"{self.root}/features"
        self.first_dates = f"{self.root}/first_dates"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def deliveries(spark: SparkSession, tables: QuoteTables) -> DataFrame:
    """Every row delivered so far, with the batch it came in."""
    return _read_log(spark, tables.deliveries, DELIVERY_SCHEMA)


def quarantine(spark: SparkSession, tables: QuoteTables) -> DataFrame:
    """Every delivered row that cannot be keyed, with its reason and batch."""
    return deliveries(spark, tables).where(F.col("reason").isNotNull())


def clean_quotes(spark: SparkSession, tables: QuoteTables) -> DataFrame:
    """The clean quote table: one row per ticker and row date, the latest delivery winning."""
    keyed = deliveries(spark, tables).where(F.col("reason").isNull()).drop("reason", "batch_id")
    series = latest_rows(keyed)
    renames = {"date": F.col("row_date"), "industry": F.col("industry_tag")}
    return series.select(*[renames.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def ingest_batch(tables: QuoteTables):
    """foreachBatch handler of the ingest stream: append the batch to the delivery log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(typed_deliveries(batch), tables.deliveries, batch_id)

    return handle


def start_quote_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int = 500,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the ingest stream from the files under `source` into the tables under `root`.

    With `available_now` the query processes the files present and stops;
    otherwise it keeps polling the folder.
    """
    tables = QuoteTables(root)
    writer = (
        read_quote_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch(tables))
        .option("checkpointLocation", tables.checkpoint("ingest"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_FIRST_DATES_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _series_rows(df: DataFrame) -> DataFrame:
    """Rows that belong to a feature series: a non-NULL ticker (compared exactly) and a parsable row date."""
    return df.where(F.col("ticker").isNotNull() & F.col("row_date").isNotNull())


def context_bounds(spark: SparkSession, tables: QuoteTables, batch_rows: DataFrame) -> DataFrame:
    """Per ticker of the batch: from_date (its earliest delivered row date), the first row date to read, and its rows so far.

    `read_from` is from_date - CONTEXT_DAYS when that span holds at least
    CONTEXT_ROWS series rows before from_date, or when the ticker has no row
    before the span; otherwise NULL, meaning the ticker's whole history.
    """
    changed = batch_rows.groupBy("ticker").agg(F.min("row_date").alias("from_date"), F.count("*").alias("batch_rows"))
    changed = broadcast_if_small(changed)
    horizon = F.date_sub(F.col("from_date"), CONTEXT_DAYS)
    # A literal lower bound reaches the Parquet scan, so row groups of older batches are skipped.
    earliest = batch_rows.agg(F.min("row_date")).first()[0]
    history = _series_rows(deliveries(spark, tables)).select("ticker", "row_date")
    if earliest is not None:
        history = history.where(F.col("row_date") >= F.lit(earliest - dt.timedelta(days=CONTEXT_DAYS)))
    in_span = (
        history.join(changed, "ticker")
        .where((F.col("row_date") >= horizon) & (F.col("row_date") < F.col("from_date")))
        .groupBy("ticker")
        .agg(F.countDistinct("row_date").alias("context_rows"))
    )
    first = (
        _read_log(spark, tables.first_dates, _FIRST_DATES_SCHEMA)
        .groupBy("ticker")
        .agg(F.min("first_date").alias("first_date"), F.sum("n_rows").alias("earlier_rows"))
    )
    bounds = changed.join(in_span, "ticker", "left").join(first, "ticker", "left")
    complete = (F.coalesce(F.col("context_rows"), F.lit(0)) >= CONTEXT_ROWS) | (
        F.col("first_date").isNull() | (F.col("first_date") >= horizon)
    )
    n_rows = F.col("batch_rows") + F.coalesce("earlier_rows", F.lit(0))
    return bounds.select("ticker", "from_date", F.when(complete, horizon).alias("read_from"), n_rows.alias("n_rows"))


def feature_batch(spark: SparkSession, tables: QuoteTables):
    """foreachBatch handler of the feature stream.

    Appends the batch to the delivery log, then recomputes every series row
    dated on or after each delivered ticker's earliest date in the batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(typed_deliveries(batch), tables.deliveries, batch_id)
        written = deliveries(spark, tables).where(F.col("batch_id") == batch_id)
        batch_rows = _series_rows(written)
        shared_dir(spark)
        # One row per ticker of the batch, used three times: computed once and checkpointed.
        bounds = broadcast_if_small(context_bounds(spark, tables, batch_rows).checkpoint())
        lo, whole, most = bounds.agg(
            F.min("read_from"), F.max(F.col("read_from").isNull().cast("int")), F.coalesce(F.max("n_rows"), F.lit(0))
        ).first()
        history = _series_rows(deliveries(spark, tables))
        if lo is not None and not whole:
            history = history.where(F.col("row_date") >= F.lit(lo))
        rows = (
            history.join(bounds, "ticker")
            .where(F.col("read_from").isNull() | (F.col("row_date") >= F.col("read_from")))
            .select(*SERIES_CORE, *PANEL_EXTRAS, "row_date", "file_date")
        )
        series = latest_delivery(rows, dedupe=most > CROWDED_ROWS).join(bounds.select("ticker", "from_date"), "ticker")
        featured = add_return_features(series)
        changed = feature_table(featured.where(F.col("row_date") >= F.col("from_date")))
        _write_batch(changed, tables.features, batch_id)
        first = batch_rows.groupBy("ticker").agg(F.min("row_date").alias("first_date"), F.count("*").alias("n_rows"))
        _write_batch(first, tables.first_dates, batch_id)

    return handle


def start_feature_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int = 500,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the feature stream from the files under `source` into the tables under `root`."""
    tables = QuoteTables(root)
    writer = (
        read_quote_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(feature_batch(spark, tables))
        .option("checkpointLocation", tables.checkpoint("features"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_features(spark: SparkSession, tables: QuoteTables) -> DataFrame:
    """The feature table: per ticker and date, the row from the latest batch that computed it.

    A batch recomputes a ticker from one date to its end, so all that a later batch replaced of an
    earlier one lies on or after one date per ticker; only those dates are joined to the log.
    """
    shared_dir(spark)
    log = spark.read.parquet(tables.features)
    spans = log.groupBy("ticker", "batch_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    later = Window.partitionBy("ticker").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    replaced = spans.withColumn("replaced_from", F.min("first").over(later)).where("replaced_from <= last")
    replaced = broadcast_if_small(replaced.select("ticker", "batch_id", "replaced_from").checkpoint())
    current = log.join(replaced, ["ticker", "batch_id"], "left").where("replaced_from IS NULL OR date < replaced_from")
    return current.select(*[c for c in log.columns if c != "batch_id"])


def run_until_idle(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Waits for an available-now query to finish; re-raises its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise err
