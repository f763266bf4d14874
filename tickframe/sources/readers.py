"""Generic file readers: one file picked by suffix, folders of Feather files, and CSV folders whose headers drift.

* `read_table` reads one CSV, gzip CSV, Parquet or Feather file. The lower-cased
  suffix picks the format; CSV is read under a declared schema, so empty cells
  are NULL and nothing is inferred. A missing path raises FileNotFoundError and
  any other suffix raises ValueError before anything is read.
* `scan_feather` reads a folder of Feather (Arrow IPC) files. Spark has no
  Feather source, so the files are listed and loaded by Spark's binary-file
  source and decoded on the executors with Arrow, one file per row; the
  rows never pass through the Spark driver.
* `scan_drifting_csv` reads a folder of CSV files whose column order differs
  between files. Spark's CSV reader matches columns by position, so every
  file's header is found first (a distributed scan of each file's first line),
  then each distinct header layout is read under its own schema and the
  layouts are stacked by column name.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.session import ship_package
from tickframe.sources.csv_options import CSV_READ, typed_value

# Suffixes read_table understands, longest first, and the format each one picks.
SUFFIX_FORMATS = [(".csv.gz", "csv"), (".csv", "csv"), (".parquet", "parquet"), (".feather", "feather")]


def file_format(path: str) -> str:
    """The format named by a path's lower-cased suffix; ValueError for any other suffix."""
    lower = path.lower().rstrip("/")
    for suffix, fmt in SUFFIX_FORMATS:
        if lower.endswith(suffix):
            return fmt
    raise ValueError(f"unsupported file type: {path}")


def _missing(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """CSV with a header under a declared schema; the header must name the schema's columns in order.

    Spaces at either end of a text are kept, and a malformed row fails the read.
    Outside text columns, tokens for a missing value such as `NA` are NULL.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = spark.read.schema(texts).options(**CSV_READ).option("recursiveFileLookup", True).csv(path)
    return rows.select(*[typed_value(F.col(f"`{f.name}`"), f).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads one file by its suffix (.csv, .csv.gz, .parquet, .feather, any case).

    CSV needs `schema`; Parquet and Feather keep their stored types and are
    cast to `schema` when one is given. Raises FileNotFoundError('file does
    not exist: <path>') for a missing path and ValueError for an unsupported
    suffix.
    """
    fmt = file_format(path)
    try:
        if fmt == "csv":
            if schema is None:
                raise ValueError("reading CSV needs a declared schema")
            return read_csv(spark, path, schema)
        if fmt == "parquet":
            df = spark.read.parquet(path)
        else:
            df = scan_feather(spark, path, schema, glob="*").drop("path")
    except AnalysisException as err:
        if _missing(err):
            raise FileNotFoundError(f"file does not exist: {path}") from err
        raise
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def _feather_decoder(schema: T.StructType):
    """Turns batches of (path, content) rows into the rows of each Feather file, plus its path."""
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.feather as feather

        target = arrow_schema(schema)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                table = feather.read_table(pa.BufferReader(contents[i].as_buffer()))
                table = table.select(names).cast(target)
                table = table.append_column("path", pa.array([path] * table.num_rows, pa.string()))
                yield from table.to_batches()

    return decode


def arrow_schema(schema: T.StructType):
    """The Arrow schema of a Spark schema with the types the readers use."""
    import pyarrow as pa

    kinds = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.StringType: pa.string(),
        T.DateType: pa.date32(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
        T.BooleanType: pa.bool_(),
    }
    return pa.schema([pa.field(f.name, kinds[type(f.dataType)]) for f in schema.fields])


def _binary_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
    )


def _schema_reader(batches: Iterator) -> Iterator:
    import pyarrow as pa
    import pyarrow.feather as feather

    for batch in batches:
        for content in batch.column("content"):
            schema = feather.read_table(pa.BufferReader(content.as_buffer())).schema
            yield pa.RecordBatch.from_pylist([{"schema": schema.serialize().to_pybytes()}])
            return


def feather_schema(spark: SparkSession, path: str, glob: str = "*.feather") -> T.StructType:
    """The Spark schema of the first Feather file under `path`, read on an executor."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import from_arrow_schema

    ship_package(spark)
    found = (
        _binary_files(spark, path, glob)
        .select("content")
        .limit(1)
        .mapInArrow(_schema_reader, "schema binary")
        .collect()
    )
    if not found:
        raise ValueError(f"no Feather file under {path}")
    return from_arrow_schema(pa.ipc.read_schema(pa.py_buffer(found[0]["schema"])))


def scan_feather(
    spark: SparkSession, path: str, schema: T.StructType | None = None, glob: str = "*.feather"
) -> DataFrame:
    """Every row of every Feather file at `path` (a file or a folder), with the file's path.

    Files are spread over tasks by Spark's file listing; each task decodes
    whole files with Arrow, so a file is the unit of parallelism. With no
    `schema` the first file's schema is used for all of them.
    """
    schema = schema or feather_schema(spark, path, glob)
    ship_package(spark)
    files = _binary_files(spark, path, glob).select("path", "content")
    out = T.StructType(schema.fields + [T.StructField("path", T.StringType())])
    return files.mapInArrow(_feather_decoder(schema), out)


def file_headers(spark: SparkSession, folder: str, glob: str = "*.csv*") -> DataFrame:
    """(path, header): the first line of every non-empty file in `folder`.

    The first line is the earliest line of the split that starts at byte 0;
    Spark reads files in line order within a split.
    """
    lines = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .text(folder)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_start"),
        )
        .where(F.col("_start") == 0)
        .withColumn("_line", F.monotonically_increasing_id())
    )
    return lines.groupBy("path").agg(F.min_by("value", "_line").alias("header"))


def _readable(uri: str) -> str:
    """A file URI as Spark lists it (percent-encoded) turned back into a path Spark's readers accept."""
    from urllib.parse import unquote

    return unquote(uri)


def _header_names(header: str) -> list[str]:
    import csv

    return next(csv.reader([header.rstrip("\r")]))


def scan_drifting_csv(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    align_by_name: bool = False,
    glob: str = "*.csv*",
) -> DataFrame:
    """Every row of every CSV file in `folder` under `schema`, each file's columns matched by its header names.

    A column a file lacks is NULL in its rows. A header name outside `schema`
    is an error. When the headers do not all list the schema's columns in
    order, the scan fails unless `align_by_name` is set.
    """
    expected = [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    layouts = (
        file_headers(spark, folder, glob)
        .groupBy("header")
        .agg(F.collect_list("path").alias("paths"))
        .collect()
    )
    frames = []
    for row in layouts:
        names = _header_names(row["header"])
        unknown = [n for n in names if n not in types]
        if unknown:
            raise ValueError(f"header names outside the schema {unknown} in {row['paths'][:3]}")
        if names != expected and not align_by_name:
            raise ValueError(
                f"header {names} differs from the declared columns {expected} in {row['paths'][:3]};"
                " ask for alignment by name to read it"
            )
        layout = T.StructType([T.StructField(n, types[n]) for n in names])
        df = read_csv(spark, sorted(_readable(p) for p in row["paths"]), layout)
        frames.append(df.select(*[F.col(n) if n in names else F.lit(None).cast(types[n]).alias(n) for n in expected]))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
