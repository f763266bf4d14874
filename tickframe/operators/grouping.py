"""Ordered lists per group: codes in list order, duplicates kept, groups in first-seen order.

Order is taken from an explicit position column, never from physical row
order, so the result is the same under any partitioning. Each group's list
is one array value, so the whole group sits in one row: use it for reference
lists (exchanges and the like), not for fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_lists(pairs: DataFrame, group: str, value: str, pos: str = "pos") -> DataFrame:
    """One row per distinct group (NULL is one group): values by ascending pos, count, first-seen rank."""
    per_group = pairs.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))).alias("_items"),
        F.min(pos).alias("_first"),
    )
    ranked = per_group.withColumn("group_order", F.row_number().over(Window.orderBy("_first")).cast("bigint"))
    codes = F.transform("_items", lambda x: x["v"])
    return ranked.select(group, "group_order", codes.alias("codes"), F.size("_items").cast("bigint").alias("n_codes"))


def group_map(pairs: DataFrame, group: str, value: str, pos: str = "pos") -> DataFrame:
    """One row with a map from every non-NULL group to its ordered value list."""
    lists = ordered_lists(pairs.where(F.col(group).isNotNull()), group, value, pos)
    entries = F.collect_list(F.struct(F.col(group), F.col("codes")))
    return lists.agg(F.map_from_entries(entries).alias("groups"))


def zip_by_position(left: DataFrame, right: DataFrame, pos: str = "pos") -> DataFrame:
    """Pairs two positioned sequences, stopping at the shorter (an inner join on position)."""
    return left.join(right, pos, "inner")
