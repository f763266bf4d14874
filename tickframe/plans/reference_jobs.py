"""Jobs over reference data: the exchange grouping and the factor-return files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.factors import annual_rows, lines_of_text, monthly_rows
from tickframe.operators.grouping import group_map, ordered_lists
from tickframe.sources.tables import read_stored


def exchange_group_lists(spark: SparkSession, base: str) -> DataFrame:
    """Exchange codes per group in list order, duplicates kept, with the groups' first-seen order."""
    return ordered_lists(read_stored(spark, base, "exchanges"), "exchange_group", "exchange_code")


def exchange_group_map(spark: SparkSession, base: str) -> DataFrame:
    """The exchange grouping as one map from group name to its ordered code list."""
    return group_map(read_stored(spark, base, "exchanges"), "exchange_group", "exchange_code")


def factor_returns(spark: SparkSession, base: str) -> DataFrame:
    """Monthly factor returns: month dates, market, size and value as decimals, risk-free left in percent."""
    return monthly_rows(read_stored(spark, base, "factor_lines"))


def factor_annual_returns(spark: SparkSession, base: str) -> DataFrame:
    """Annual factor returns from each file's trailing annual block, scaled like the monthly ones."""
    return annual_rows(read_stored(spark, base, "factor_lines"))


def read_factor_files(spark: SparkSession, paths) -> DataFrame:
    """Raw factor CSV files as (file_name, line_no, line): each file read whole and numbered by line."""
    text = spark.read.text(paths, wholetext=True).withColumn("file_name", F.col("_metadata.file_path"))
    return lines_of_text(text)


def load_factor_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly factor returns, as in `factor_returns`, of the factor files below `folder`, such as factors/monthly.csv.

    file_name holds a file's folder and name.
    """
    lines = read_factor_files(spark, f"{folder.rstrip('/')}/*/*.csv")
    return monthly_rows(lines.withColumn("file_name", F.regexp_extract("file_name", "[^/]+/[^/]+$", 0)))


EXCHANGE_GROUP_LISTS_SQL = """
SELECT exchange_group, CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS group_order, codes, n_codes
FROM (SELECT exchange_group, list(exchange_code ORDER BY pos) AS codes, count(*) AS n_codes, min(pos) AS first_pos
      FROM exchanges GROUP BY exchange_group)"""

EXCHANGE_GROUP_MAP_SQL = """
SELECT map_from_entries(list(struct_pack(k := exchange_group, v := codes))) AS groups
FROM (SELECT exchange_group, list(exchange_code ORDER BY pos) AS codes FROM exchanges
      WHERE exchange_group IS NOT NULL GROUP BY exchange_group)"""

_SPLIT_SQL = r"""
split AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS fields,
         trim(replace(string_split(line, ',')[1], chr(13), '')) AS key
  FROM factor_lines
),
hdr AS (
  SELECT file_name, line_no AS header_no, list_transform(fields, lambda f: trim(f)) AS names FROM split
  WHERE key = '' AND len(fields) > 1 AND len(list_filter(list_transform(fields, lambda f: trim(f)), lambda n: n <> '')) > 0
)"""


def _factors_sql(key_col: str) -> str:
    cols = []
    for name, alias, scaled in [("Mkt-RF", "mkt_rf", True), ("SMB", "smb", True), ("HML", "hml", True), ("RF", "rf", False)]:
        v = f"TRY_CAST(trim(fields[list_position(names, '{name}')]) AS DOUBLE)"
        cols.append(f"{v} / 100 AS {alias}" if scaled else f"{v} AS {alias}")
    return f"""
SELECT file_name, {key_col}, {", ".join(cols)} FROM (
  SELECT r.*, h.names, row_number() OVER (PARTITION BY r.file_name, r.{key_col.split()[-1]}
                                           ORDER BY r.line_no DESC, h.header_no DESC) AS rn
  FROM rows_ r JOIN hdr h ON h.file_name = r.file_name AND h.header_no < r.line_no
  QUALIFY h.header_no = max(h.header_no) OVER (PARTITION BY r.file_name, r.line_no)
) WHERE rn = 1"""


FACTOR_RETURNS_SQL = "WITH " + _SPLIT_SQL + r""",
rows_ AS (
  SELECT *, CAST(strptime(key, '%Y%m') AS DATE) AS month FROM split
  WHERE regexp_full_match(key, '\d{6}') AND substr(key, 5, 2) BETWEEN '01' AND '12'
)""" + _factors_sql("month")

FACTOR_ANNUAL_RETURNS_SQL = "WITH " + _SPLIT_SQL + r""",
last_month AS (
  SELECT file_name, max(line_no) FILTER (WHERE regexp_full_match(key, '\d{6}') AND substr(key, 5, 2) BETWEEN '01' AND '12')
         AS lm FROM split GROUP BY file_name
),
starts AS (
  SELECT s.file_name, min(s.line_no) AS st FROM split s JOIN last_month l USING (file_name)
  WHERE contains(s.line, 'Annual') AND s.line_no > coalesce(l.lm, 0) GROUP BY s.file_name
),
rows_ AS (
  SELECT s.*, CAST(s.key AS INTEGER) AS year FROM split s JOIN starts t USING (file_name)
  WHERE s.line_no > t.st AND regexp_full_match(s.key, '\d{4}')
)""" + _factors_sql("year")
