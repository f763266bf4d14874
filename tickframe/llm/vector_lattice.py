"""Near-duplicate embeddings by lattice hashing.

Vectors with equal labels and directions form one class, whose smallest id
stands for it, so a group of exact copies never multiplies the later work and
never crowds other neighbours out.

Classes meet in lattice cells: each table projects the unit vectors at random
onto 8 dimensions and decodes them to their nearest point of the E8 lattice; the
label, the length and that point name the vector's cell. A vector also enters
the cells of the next nearest lattice points. All vectors of a cell are compared
with each other, so every reported link is exact. Two vectors at a cosine of
0.93 share a cell in at least one table with a probability of 99.9 %, closer
ones more often still.

Comparisons run in blocks: a group of n vectors becomes about (n / size)**2 / 2
block pairs, each a few matrix products in double precision. A block pair
returns which of its vectors hang together, at most one row per vector, never
the pairs. Links are then counted exactly inside each connected component, in
blocks too. A class counts as many times as it has members.

Vectors that are NULL, empty, all zero, or hold NULL or non-finite components,
and vectors with a NULL label or id, are linked with nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.blocks import block_pairs, merge, together
from tickframe.llm.components import connected_components
from tickframe.llm.stored import stored
from tickframe.llm.workers import prepare_workers

TABLES = 2
# Width of the lattice's cells, relative to the spread of one projected coordinate.
SCALE = 2.9
# Neighbouring cells that a vector enters beside its own.
PROBES = 2
# Vectors of a cell that one task compares with as many others at a time.
CELL_BLOCK = 4096
# Vectors of a component that one task compares with as many others at a time.
BLOCK = 1024
# Rows of one matrix product.
SLICE = 512

# The 240 shortest vectors of E8: two coordinates +-1, or all +-1/2 with an even number of minus signs.
_STEPS = np.array(
    [
        [a * (k == i) + b * (k == j) for k in range(8)]
        for i, j in itertools.combinations(range(8), 2)
        for a in (-1.0, 1.0)
        for b in (-1.0, 1.0)
    ]
    + [s for s in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
)


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even coordinate sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    gap = x[odd] - near[odd]
    worst = np.abs(gap).argmax(axis=1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] < 0, -1.0, 1.0)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 (integers, or all halves, with an even sum) to each row."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _cells(unit: np.ndarray, table: int) -> list[np.ndarray]:
    """Per vector, its own cell and PROBES neighbouring ones as hashes."""
    length = unit.shape[1]
    random = np.random.default_rng([table, length])
    axes = np.linalg.qr(random.normal(size=(max(length, 8), 8)))[0][:length]
    x = unit @ (axes * np.sqrt(length) / SCALE) + random.uniform(0, 1, 8)
    factors = random.integers(1, 1 << 62, 8, dtype=np.int64) | 1
    home = nearest_e8(x)
    nearest = np.argpartition((home - x) @ _STEPS.T, PROBES, axis=1)[:, :PROBES]
    points = [home, *(home + _STEPS[nearest[:, i]] for i in range(PROBES))]
    return [(2 * point).astype(np.int64) @ factors for point in points]


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1 in double precision; NULL for those that link with nothing."""
    for batch in batches:
        units = []
        for i, label, vector in zip(*(c.to_pylist() for c in batch.columns)):
            units.append(None)
            if i is None or label is None or not vector or None in vector:
                continue
            x = np.array(vector, np.float64)
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                x /= largest
                units[-1] = (x / np.sqrt(x @ x)).tobytes()
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector, table and cell."""
    for batch in batches:
        groups, ids = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        units = batch.column(2).to_pylist()
        lengths = np.array([len(u) for u in units])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit = np.frombuffer(b"".join(units[i] for i in rows)).reshape(len(rows), -1)
            for table in range(TABLES):
                for cell in _cells(unit, table):
                    yield pa.record_batch(
                        [pa.array(groups[rows]), pa.array(np.full(len(rows), table)), pa.array(cell), pa.array(ids[rows])],
                        ["label_group", "table", "cell", "id"],
                    )


def _linked(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that join what hangs together in each block pair; its rows (group, cell, i, j, block, id, unit) arrive together."""
    for rows in together(batches, 4):
        _, _, i, j, *_ = rows[0]
        ids = np.array([r[5] for r in rows])
        units = np.frombuffer(b"".join(r[6] for r in rows)).reshape(len(rows), -1)
        n = len(rows) if i == j else sum(r[4] == i for r in rows)
        if i != j and n == len(rows):
            continue
        root, begin = np.arange(len(rows)), 0 if i == j else n
        for at in range(0, n, SLICE):
            merge(root, at, begin, units[at : min(at + SLICE, n)] @ units[begin:].T >= least)
        moved = np.flatnonzero(root != np.arange(len(root)))
        if len(moved):
            yield pa.record_batch([pa.array(ids[root[moved]]), pa.array(ids[moved])], ["a", "b"])


def _counted(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Link counts for each block pair; its rows (component, i, j, block, id, copies, unit) arrive together."""
    for rows in together(batches, 3):
        _, i, j, *_ = rows[0]
        ids, copies = np.array([r[4] for r in rows]), np.array([r[5] for r in rows], np.float64)
        units = np.frombuffer(b"".join(r[6] for r in rows)).reshape(len(rows), -1)
        n = len(rows) if i == j else sum(r[3] == i for r in rows)
        if i == j:
            found = (units @ units.T >= least).astype(np.float64)
            np.fill_diagonal(found, 0)
            total = found @ copies
        else:
            found = (units[:n] @ units[n:].T >= least).astype(np.float64)
            total = np.concatenate([found @ copies[n:], copies[:n] @ found])
        yield pa.record_batch([pa.array(ids), pa.array(total.astype(np.int64))], ["vec_id", "n"])


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `embeddings` (vec_id, embedding, label).

    Vectors with equal labels are linked when their cosine is at least `least`.
    n_links counts the other vectors linked directly, component_id is the
    smallest vec_id reachable over links, and kept marks the vector that has it.
    Ids are unique; equal rows that repeat one count as vectors of their own.
    """
    prepare_workers(embeddings.sparkSession)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    units = rows.mapInArrow(_units, "vec_id long, label string, unit binary")
    # Two hashes name a class; rows without a unit vector get a key of their own that meets none.
    usable = F.col("unit").isNotNull()
    keys = {"h1": F.when(usable, F.xxhash64("label", "unit")).otherwise(F.xxhash64("vec_id")), "h2": F.when(usable, F.xxhash64("unit", "label"))}
    units = stored(units.withColumns(keys), "units")
    classes = units.where("unit IS NOT NULL").groupBy("h1", "h2").agg(F.min(F.struct("vec_id", "label", "unit")).alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.select("h1", "h2", "copies", "first.*"), "classes")

    vectors = classes.select(F.xxhash64("label", F.length("unit")).alias("label_group"), F.col("vec_id").alias("id"), "copies", "unit")
    placed = vectors.select("label_group", "id", "unit").mapInArrow(_placed, "label_group long, table long, cell long, id long")
    placed = placed.select("label_group", F.xxhash64("table", "cell").alias("cell"), "id")
    beside = block_pairs(placed, ["label_group", "cell"], CELL_BLOCK, vectors.select("label_group", "id", "unit"))
    found = connected_components(beside.mapInArrow(partial(_linked, least=least), "a long, b long"))

    parts = block_pairs(found, ["component"], BLOCK, vectors.select("id", "copies", "unit"))
    counts = parts.mapInArrow(partial(_counted, least=least), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))

    linked = (
        classes.select("h1", "h2", "copies", "vec_id")
        .join(counts, "vec_id", "left")
        .join(found.select(F.col("id").alias("vec_id"), "component"), "vec_id", "left")
        .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    )
    return (
        units.select("vec_id", "h1", "h2")
        .join(linked, ["h1", "h2"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
    )
