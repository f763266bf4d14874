"""Loading daily quote deliveries into a clean table, exporting them as daily CSV files, and stacking sources.

The clean table has one row per ticker and row date: the row from the
latest delivery (see `tickframe.operators.series`), NaN as NULL, industry_tag
renamed industry, with the row date as `date` and the file's date as
`file_date`. Rows that cannot be keyed go to a quarantine table with the
reason. The clean table is written partitioned by file_date and holds the newest
version of each row only; a later load merges into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions import row_date
from tickframe.operators.series import latest_delivery
from tickframe.schemas import HISTORY_SCHEMA, QUOTE_SCHEMA
from tickframe.session import path_exists, run_dir
from tickframe.sources.csv_options import CSV_READ, CSV_WRITE
from tickframe.sources.daily_files import read_daily_csv
from tickframe.sources.tables import read_stored
from tickframe.operators.series import dated_quotes

ALL_EXTRAS = ["stock_splits", "exchange_code", "industry_tag", "brand_name", "country"]

CLEAN_COLUMNS = [
    "date",
    "ticker",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
    "brand_name",
    "industry",
    "country",
    "exchange_code",
    "source_file",
    "file_date",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("exchange_code", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_date", T.DateType()),
    ]
)


def check_schema(df: DataFrame, schema: T.StructType = QUOTE_SCHEMA) -> DataFrame:
    """`df` unchanged if it has exactly the declared columns and types (in any order); else ValueError."""
    got = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        wrong = sorted(k for k in set(got) & set(want) if got[k] != want[k])
        raise ValueError(f"quote columns differ from the declared schema: missing {missing}, extra {extra}, types {wrong}")
    return df.select(*[f.name for f in schema.fields])


def quarantine_reason() -> F.Column:
    """Why a delivered row cannot enter the clean table, or NULL when it can."""
    t = F.col("ticker")
    return (
        F.when(t.isNull(), F.lit("missing_ticker"))
        .when(F.trim(t) == "", F.lit("blank_ticker"))
        .when(row_date("date").isNull(), F.lit("bad_date"))
    )


def split_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): the clean table and the rejected rows with their reason."""
    reason = quarantine_reason()
    quarantine = quotes.withColumn("reason", reason).where(F.col("reason").isNotNull())
    keyed = quotes.where(F.col("ticker").isNotNull() & (F.trim("ticker") != ""))
    series = latest_delivery(dated_quotes(keyed, ALL_EXTRAS))
    clean = series.select(
        *[
            F.col("row_date").alias("date")
            if c == "date"
            else F.col("industry_tag").alias("industry")
            if c == "industry"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )
    return clean, quarantine


def write_clean(clean: DataFrame, quarantine: DataFrame, folder: str) -> tuple[str, str]:
    """Writes `<folder>/clean` partitioned by file_date and `<folder>/quarantine`; returns both paths.

    An existing clean table keeps one row per ticker and date: of its row and the
    loaded one, the latest delivery stays, and only the partitions of such rows
    are written again. `quarantine` holds the rejects of the last load.
    """
    clean_path, quarantine_path = f"{folder}/clean", f"{folder}/quarantine"
    emptied = []
    if path_exists(clean.sparkSession, clean_path):
        clean, emptied = _merged(clean, clean_path)
    (
        clean.hint("rebalance", "file_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_date")
        .parquet(clean_path)
    )
    for day in emptied:
        no_rows = clean.sparkSession.createDataFrame([], CLEAN_SCHEMA).drop("file_date")
        no_rows.write.mode("overwrite").parquet(f"{clean_path}/file_date={day}")
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def _merged(loaded: DataFrame, clean_path: str) -> tuple[DataFrame, list[str]]:
    """The new content of every partition that `loaded` touches, and the partitions left without rows."""
    spark = loaded.sparkSession
    staged = run_dir(spark, "quote_merge")
    loaded.write.parquet(f"{staged}/loaded")
    loaded, old = spark.read.schema(CLEAN_SCHEMA).parquet(f"{staged}/loaded"), read_clean(spark, clean_path)
    met = old.join(loaded.select("ticker", "date"), ["ticker", "date"], "left_semi")
    touched = loaded.select("file_date").union(met.select("file_date")).distinct()
    both = old.unionByName(loaded).withColumn("row_date", F.col("date"))
    latest = latest_delivery(both).select(*CLEAN_COLUMNS).join(touched, "file_date", "left_semi")
    latest.select(*CLEAN_COLUMNS).write.parquet(f"{staged}/merged")
    merged = spark.read.schema(CLEAN_SCHEMA).parquet(f"{staged}/merged")
    emptied = touched.join(merged.select("file_date"), "file_date", "left_anti").collect()
    return merged, [str(r["file_date"]) for r in emptied]


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def ingest_daily_files(spark: SparkSession, folder: str, output: str) -> tuple[str, str]:
    """Reads a folder of daily price CSV files under the declared schema and writes the clean table.

    A file whose header differs from the declared columns fails the read.
    """
    quotes = read_daily_csv(spark, f"{folder.rstrip('/')}/*.prices.csv.gz")
    return write_clean(*split_quotes(quotes), output)


def daily_quote_ingest(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The stored quote deliveries checked against the declared schema, cleaned, written and read back."""
    quotes = check_schema(read_stored(spark, base, "quotes"))
    output = output or run_dir(spark, "daily_quote_ingest")
    clean_path, _ = write_clean(*split_quotes(quotes), output)
    return read_clean(spark, clean_path)


def export_daily_csv(quotes: DataFrame, folder: str) -> None:
    """Writes quote rows as one gzip CSV with header per row date, in `<folder>/file_date=YYYYMMDD/`.

    Rows whose row date does not parse are not written; repeats are kept; a
    rerun replaces only the dates it writes. Spaces at either end of a value
    are kept.
    """
    out = quotes.withColumn("file_date", F.date_format(row_date("date"), "yyyyMMdd")).where(
        F.col("file_date").isNotNull()
    )
    (
        out.repartition("file_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE)
        .partitionBy("file_date")
        .csv(folder)
    )


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reads an exported folder back under the quote schema plus the file_date partition text."""
    schema = T.StructType(QUOTE_SCHEMA.fields + [T.StructField("file_date", T.StringType())])
    return spark.read.schema(schema).options(**CSV_READ).csv(folder)


def daily_csv_export(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Exports every dated quote row to daily gzip CSV files and returns the folder read back."""
    output = output or run_dir(spark, "daily_csv_export")
    export_daily_csv(read_stored(spark, base, "quotes"), output)
    return read_exported_csv(spark, output)


UNION_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields] + ["source"]


def union_sources(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Daily quotes and the long history stacked by column name; a missing column is NULL."""
    a = quotes.withColumn("source", F.lit("quotes"))
    b = history.withColumn("source", F.lit("price_history"))
    return a.unionByName(b, allowMissingColumns=True).select(*UNION_COLUMNS)


def price_sources_union(spark: SparkSession, base: str) -> DataFrame:
    """Every quote row and every price-history row in one table, aligned by name."""
    quotes = read_stored(spark, base, "quotes")
    history = check_schema(read_stored(spark, base, "price_history"), HISTORY_SCHEMA)
    return union_sources(quotes, history)


def _clean_sql() -> str:
    from tickframe.plans.quote_sql import dated_quotes_sql, latest_delivery_sql

    dated = dated_quotes_sql(ALL_EXTRAS).replace("WHERE ticker IS NOT NULL", "WHERE ticker IS NOT NULL AND trim(ticker) <> ''")
    return f"""WITH dated AS ({dated}),
series AS ({latest_delivery_sql("dated", extras=ALL_EXTRAS)})
SELECT row_date AS date, ticker, open, high, low, close, volume, dividends, stock_splits, brand_name,
       industry_tag AS industry, country, exchange_code, source_file, file_date
FROM series"""


DAILY_QUOTE_INGEST_SQL = _clean_sql()

DAILY_CSV_EXPORT_SQL = """
SELECT *, strftime(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), '%Y%m%d') AS file_date
FROM quotes WHERE try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL"""

PRICE_SOURCES_UNION_SQL = """
SELECT *, 'quotes' AS source FROM quotes
UNION ALL
SELECT date, open, high, low, close, volume, brand_name, ticker, industry_tag, country, dividends, stock_splits,
       CAST(NULL AS BIGINT) AS exchange_code, CAST(NULL AS VARCHAR) AS source_file, 'price_history' AS source
FROM price_history"""
