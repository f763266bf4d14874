"""Broadcasting only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Most rows and bytes a table may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: texts and nested values by their length, 8 for any other value."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        value = F.col(f"`{field.name.replace('`', '``')}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows and `max_bytes` bytes, else left to a shuffled join.

    Measuring reads the table once; use it for reference tables, not fact tables.
    """
    sizes = df.select(_row_bytes(df).alias("bytes")).limit(max_rows + 1)
    n, size = sizes.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df
