"""All pairs inside groups of any size, compared in blocks that fit one task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, keys: list[str], size: int, vectors: DataFrame) -> DataFrame:
    """(keys, i, j, block, id, values) with the rows of each pair of blocks together; groups of one are left out.

    `members` has the keys and id; `vectors` has id, any of the keys, and the values.
    """
    shared = [c for c in vectors.columns if c in members.columns]
    carried = ["block", "id", *(c for c in vectors.columns if c not in shared)]
    blocks = members.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    blocks = blocks.select(*keys, F.ceil(F.col("n") / size).cast("long").alias("blocks"))
    members = members.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).join(vectors, shared)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    parts = members.select(*keys, *carried, other.alias("other")).select(
        *keys, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), *carried
    )
    return parts.repartition(*keys, "i", "j").sortWithinPartitions(*keys, "i", "j", "block")


def together(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Runs of rows that agree in their first `keys` columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, run in groupby(rows, itemgetter(slice(keys))):
        yield list(run)


def merge(root: np.ndarray, at: int, begin: int, near: np.ndarray) -> None:
    """Joins what is near: near[i, j] links item `at` + i with item `begin` + j.

    `root` names, for each item, the first one that it hangs together with, and is changed in place.
    """
    rows = np.arange(at, at + len(near))
    while True:
        apart = near & (root[rows][:, None] != root[None, begin:])
        columns = np.flatnonzero(apart.any(axis=0))
        if not len(columns):
            return
        for a, b in zip(rows[apart[:, columns].argmax(axis=0)], columns + begin):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root[:] = root[root]
