"""Factor-return files as text lines: the monthly block and the trailing annual block.

A factor file holds note lines, a header such as `,Mkt-RF,SMB,HML,RF` (the
first name blank), monthly rows `196801,   -2.18, ...`, a blank line, an
annual title, the header again, annual rows keyed by year and a footer. The
input is one row per line: file_name, line_no (from 1) and the line text.

Each data line takes its column names from the nearest header above it in
its file. Headers are few per file, so they are broadcast behind a size check
and joined to the lines; no file is ever processed in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.sizing import broadcast_if_small

# Factor columns: name in the file's header, output column, whether percent becomes a decimal.
FACTOR_COLUMNS = [("Mkt-RF", "mkt_rf", True), ("SMB", "smb", True), ("HML", "hml", True), ("RF", "rf", False)]


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"\r$", ""), ",")


def _first_field(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.split(line, ",").getItem(0), r"\r", ""))


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields and trimmed first field; NULL lines ignored."""
    return lines.select(
        "file_name", "line_no", "line", _fields(F.col("line")).alias("fields"), _first_field(F.col("line")).alias("key")
    )


def headers(split: DataFrame) -> DataFrame:
    """Header lines: blank first field and at least one named column."""
    names = F.transform("fields", lambda f: F.trim(f))
    return split.where((F.col("key") == "") & (F.size("fields") > 1)).select(
        "file_name", F.col("line_no").alias("header_no"), names.alias("names")
    ).where(F.exists("names", lambda n: n != ""))


def with_header(rows: DataFrame, split: DataFrame) -> DataFrame:
    """Each row with the names of the nearest header above it in its file."""
    h = broadcast_if_small(headers(split).withColumnRenamed("file_name", "_hf"))
    joined = rows.join(h, (rows["file_name"] == h["_hf"]) & (h["header_no"] < rows["line_no"]), "inner")
    nearest = F.max("header_no").over(Window.partitionBy("file_name", "line_no"))
    return joined.withColumn("_nearest", nearest).where(F.col("header_no") == F.col("_nearest")).drop(
        "_hf", "_nearest"
    )


def _value(name: str) -> Column:
    idx = F.array_position("names", F.lit(name))
    raw = F.when(idx > 0, F.try_element_at("fields", idx.cast("int")))
    return F.trim(raw).try_cast("double")


def factor_values(rows: DataFrame, columns: Sequence[tuple[str, str, bool]] = FACTOR_COLUMNS) -> list[Column]:
    out = []
    for name, alias, scaled in columns:
        v = _value(name)
        out.append((v / 100 if scaled else v).alias(alias))
    return out


def monthly_rows(lines: DataFrame) -> DataFrame:
    """One row per file and month: the month's first day and its factors; the latest line wins a repeated month."""
    split = split_lines(lines)
    month = F.try_to_date(F.col("key"), "yyyyMM")
    monthly = split.where(F.col("key").rlike(r"^\d{6}$") & (F.substring("key", 5, 2).between("01", "12"))).withColumn(
        "month", month
    )
    named = with_header(monthly, split)
    latest = F.max("line_no").over(Window.partitionBy("file_name", "month"))
    return (
        named.withColumn("_latest", latest)
        .where(F.col("line_no") == F.col("_latest"))
        .select("file_name", "month", *factor_values(named))
    )


def annual_rows(lines: DataFrame) -> DataFrame:
    """One row per file and year from the annual block after the monthly block; the latest line wins."""
    split = split_lines(lines)
    is_month = F.col("key").rlike(r"^\d{6}$") & F.substring("key", 5, 2).between("01", "12")
    last_month = split.groupBy("file_name").agg(F.max(F.when(is_month, F.col("line_no"))).alias("_last_month"))
    marks = split.join(broadcast_if_small(last_month), "file_name").where(
        F.col("line").contains("Annual") & (F.col("line_no") > F.coalesce(F.col("_last_month"), F.lit(0)))
    )
    starts = marks.groupBy("file_name").agg(F.min("line_no").alias("_annual_start"))
    annual = split.join(broadcast_if_small(starts), "file_name").where(
        (F.col("line_no") > F.col("_annual_start")) & F.col("key").rlike(r"^\d{4}$")
    )
    named = with_header(annual.withColumn("year", F.col("key").cast("int")), split)
    latest = F.max("line_no").over(Window.partitionBy("file_name", "year"))
    return (
        named.withColumn("_latest", latest)
        .where(F.col("line_no") == F.col("_latest"))
        .select("file_name", "year", *factor_values(named))
    )


def lines_of_text(text_files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from spark.read.text(..., wholetext=True) rows with a file_name column.

    Each file is one value, so use it for files that fit in a task, as factor files do.
    """
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return text_files.select("file_name", F.posexplode(lines).alias("i", "line")).select(
        "file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line"
    )
