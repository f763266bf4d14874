"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Documents with equal shingle sets form one class, whose smallest id stands
   for it, so groups of copies never multiply the later work.
2. Each class enters several trees. A tree orders all classes by its own run
   of MinHash values; a class's candidates are the next ones in that order
   that share a prefix. In a crowded region the neighbours share long prefixes,
   in a sparse one short ones, so the depth adapts to the region. The order is
   range-partitioned with the id as last key, so a region of any size splits
   over tasks. Two neighbours that a partition border separates in one tree
   meet in the others.
3. Candidates whose signatures agree well below the bound are set aside (more
   than five standard errors below at 0.8). The others are confirmed on full
   sets: first each class with its most similar candidate, then every
   candidate pair that still lies in two components.
4. Where more classes than a tree's neighbours reach share the first SHARED
   values, and they lie in several components, all of them are compared by
   signature, in blocks. What agrees well enough across components forms a
   family, however many trees it shares; a family is compared on full sets
   once, in blocks too. So a pair at the bound is missed only if it shares
   such a run in no tree: about once in 10 million at 0.8.

NULL, empty and blank texts have an empty set and are linked with nothing. A
NULL id is kept as its own unlinked row. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.blocks import block_pairs, merge, together
from tickframe.llm.components import connected_components
from tickframe.llm.shingles import shingle_sets
from tickframe.llm.stored import stored
from tickframe.llm.workers import prepare_workers
from tickframe.operators.sizing import broadcast_if_small

TREES = 16
DEPTH = 6
# Following neighbours in a tree's order that become candidates.
NEIGHBOURS = 3
# First values of a tree that classes must share to be compared beyond their neighbours.
SHARED = 2
# Classes that one task compares with as many others at a time.
BLOCK = 512
# Most ids, of 8 bytes, that are sent to every task to pick texts, so that the other texts need not move.
PICKED = 8_000_000
# Shingles in one matrix product.
SLICE = 4096
# Candidates this far below the bound in estimated similarity are not confirmed.
SLACK = 0.21

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)
_SIGNED = "doc_id long, n_shingles long, sum long, mix long, signature binary"


def signature(members: np.ndarray) -> np.ndarray:
    """MinHash values (upper 32 bits of the smallest product) of a non-empty set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(members), 2048):
        least = np.minimum(least, (_FACTORS[:, None] * members[i : i + 2048]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def _signed(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "sum", "mix", "signature"]
    for batch in batches:
        n, sums, mixes, signatures = [], [], [], []
        for members in shingle_sets(batch.column(1), k):
            n.append(len(members))
            sums.append(members.sum(dtype=np.uint64))
            mixes.append(np.bitwise_xor.reduce(members * (members >> np.uint64(17) | np.uint64(1)), initial=0, dtype=np.uint64))
            signatures.append(signature(members).astype(">u4").tobytes() if len(members) else None)
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array(n, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(mixes, np.uint64).view(np.int64)),
                pa.array(signatures, pa.binary()),
            ],
            names,
        )


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and tree: the tree's run of the signature."""
    for batch in batches:
        signatures = b"".join(batch.column(1).to_pylist())
        labels = [signatures[i : i + 4 * DEPTH] for i in range(0, len(signatures), 4 * DEPTH)]
        yield pa.record_batch(
            [
                pa.array(np.tile(np.arange(TREES, dtype=np.int32), len(batch))),
                pa.array(labels, pa.binary()),
                pa.array(np.repeat(np.asarray(batch.column(0)), TREES)),
            ],
            ["tree", "label", "doc_id"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nearby rows of one tree's order that share at least its first value."""
    trees, firsts, ids = np.zeros(0, np.int32), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        labels = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(len(batch), DEPTH)
        trees = np.concatenate([trees, np.asarray(batch.column(0))])
        firsts = np.concatenate([firsts, labels[:, 0]])
        ids = np.concatenate([ids, np.asarray(batch.column(2))])
        kept = len(ids) - len(batch)
        for gap in range(1, NEIGHBOURS + 1):
            later = np.arange(max(kept, gap), len(ids))
            later = later[(trees[later] == trees[later - gap]) & (firsts[later] == firsts[later - gap])]
            x, y = ids[later], ids[later - gap]
            yield pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])
        trees, firsts, ids = trees[-NEIGHBOURS:], firsts[-NEIGHBOURS:], ids[-NEIGHBOURS:]


def _agreement(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Share of equal MinHash values per pair, for pairs at or above `least`."""
    for batch in batches:
        if len(batch):
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(len(batch), -1) for i in (2, 3))
            share = (x == y).mean(axis=1)
            good = pa.array(share >= least)
            yield pa.record_batch([batch.column(0).filter(good), batch.column(1).filter(good), pa.array(share[share >= least])], ["a", "b", "share"])


def _sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [s.tobytes() for s in shingle_sets(batch.column(1), k)]
        yield pa.record_batch([batch.column(0), pa.array(members, pa.binary())], ["doc_id", "members"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the bound: 100 * |intersection| >= percent * |union|."""
    for batch in batches:
        good = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            good.append(100 * both >= percent * (len(x) + len(y) - both))
        good = pa.array(good, pa.bool_())
        yield pa.record_batch([batch.column(0).filter(good), batch.column(1).filter(good)], ["a", "b"])


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that join what hangs together by signatures that agree well enough, between ids of different components.

    The rows (run, i, j, block, id, component, signature) of each block pair arrive together.
    """
    for rows in together(batches, 3):
        _, i, j, *_ = rows[0]
        n = len(rows) if i == j else sum(r[3] == i for r in rows)
        if i != j and n in (0, len(rows)):
            continue
        begin = 0 if i == j else n
        components = np.array([r[5] for r in rows])
        signatures = np.frombuffer(b"".join(r[6] for r in rows), np.uint32).reshape(len(rows), -1).T.copy()
        same = np.zeros((n, len(rows) - begin), np.uint8)
        for values in signatures:
            same += values[:n, None] == values[None, begin:]
        near = (same >= least * len(signatures)) & (components[:n, None] != components[None, begin:])
        yield from _joined([r[4] for r in rows], begin, near)


def _joined(ids: list[int], begin: int, near: np.ndarray) -> Iterator[pa.RecordBatch]:
    """As few links as join all that `near` links, see `merge`."""
    root = np.arange(len(ids))
    merge(root, 0, begin, near)
    moved = np.flatnonzero(root != np.arange(len(root)))
    if len(moved):
        ids = np.array(ids)
        yield pa.record_batch([pa.array(ids[root[moved]]), pa.array(ids[moved])], ["a", "b"])


def _common(sets: list[np.ndarray], n: int, begin: int) -> np.ndarray:
    """How many members each of the first `n` sets shares with each set from `begin` on."""
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, members, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    again = counts > 1
    owners, members = owners[again[members]], (np.cumsum(again) - 1)[members[again[members]]]
    order = np.argsort(members, kind="stable")
    owners, members = owners[order], members[order]
    common = np.zeros((n, len(sets) - begin), np.float32)
    for low in range(0, int(again.sum()), SLICE):
        a, b = np.searchsorted(members, [low, low + SLICE])
        holds = np.zeros((len(sets), SLICE), np.float32)
        holds[owners[a:b], members[a:b] - low] = 1
        common += holds[:n] @ holds[begin:].T
    return common.astype(np.int64)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join what hangs together in each block pair; its rows (family, i, j, block, id, members) arrive together."""
    for rows in together(batches, 3):
        _, i, j, *_ = rows[0]
        n = len(rows) if i == j else sum(r[3] == i for r in rows)
        if i != j and n in (0, len(rows)):
            continue
        begin = 0 if i == j else n
        sets = [np.frombuffer(r[5], np.uint64) for r in rows]
        sizes, both = np.array([len(x) for x in sets]), _common(sets, n, begin)
        yield from _joined([r[4] for r in rows], begin, 100 * both >= percent * (sizes[:n, None] + sizes[None, begin:] - both))


def _beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """(a, b, value of a, value of b) for every pair; `values` has one row per doc_id."""
    x = values.select(F.col("doc_id").alias("a"), F.col(column).alias("x"))
    y = values.select(F.col("doc_id").alias("b"), F.col(column).alias("y"))
    return pairs.select("a", "b").join(x, "a").join(y, "b").select("a", "b", "x", "y")


def _with_components(rows: DataFrame, found: DataFrame) -> DataFrame:
    """`rows` (with an id) and the component of each id, itself where `found` has none."""
    others = [c for c in rows.columns if c != "id"]
    return rows.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"), *others)


def _picked(texts: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """(doc_id, members) of the texts whose doc_id is in `ids`."""
    picked = texts.join(broadcast_if_small(ids, max_rows=PICKED), "doc_id", "left_semi").select("doc_id", "text")
    return picked.mapInArrow(partial(_sets, k=k), "doc_id long, members binary")


def near_duplicates(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets of `k`-word shingles have a Jaccard
    similarity of at least `percent` hundredths; component_id is the smallest
    doc_id reachable over links, and kept marks the document that has it.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(partial(_signed, k=k), _SIGNED), "signatures")
    members = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "sum", "mix")
    classes = stored(members.agg(F.min(F.struct("doc_id", "signature")).alias("first")).select("n_shingles", "sum", "mix", "first.*"), "classes")
    firsts = classes.select("doc_id", "signature")
    placed = firsts.mapInArrow(_placed, "tree int, label binary, doc_id long")
    ordered = placed.repartitionByRange("tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
    near = ordered.mapInArrow(_neighbours, "a long, b long").where("a <> b").distinct()
    pairs = _beside(near, firsts, "signature").mapInArrow(
        partial(_agreement, least=percent / 100 - SLACK), "a long, b long, share double"
    )
    pairs = stored(pairs, "candidates")

    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id"))).distinct()
    sets = stored(_picked(texts, involved, k), "sets")
    confirm = partial(_confirmed, percent=percent)
    best = pairs.groupBy("b").agg(F.max(F.struct("share", F.xxhash64("a", "b").alias("h"), "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    links = stored(_beside(best, sets, "members").mapInArrow(confirm, "a long, b long"), "first_links")
    found = connected_components(links)
    rest = (
        pairs.join(best, ["a", "b"], "left_anti")
        .join(found.select(F.col("id").alias("a"), F.col("component").alias("ca")), "a", "left")
        .join(found.select(F.col("id").alias("b"), F.col("component").alias("cb")), "b", "left")
        .where(F.coalesce("ca", "a") != F.coalesce("cb", "b"))
    )
    more = stored(_beside(rest, sets, "members").mapInArrow(confirm, "a long, b long"), "further_links")
    if not more.isEmpty():
        found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    runs = placed.select(F.xxhash64("tree", F.substring("label", 1, 4 * SHARED)).alias("run"), F.col("doc_id").alias("id"))
    runs = _with_components(runs, found)
    crowded = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    crowded = stored(runs.join(crowded.where(F.col("n") > NEIGHBOURS + 1).where("low < high"), "run").select("run", "id"), "crowded")
    if not crowded.isEmpty():
        beside = block_pairs(crowded, ["run"], BLOCK, _with_components(firsts.withColumnRenamed("doc_id", "id"), found))
        likely = beside.mapInArrow(partial(_likely, least=percent / 100 - SLACK), "a long, b long")
        crowded = connected_components(likely).withColumnRenamed("component", "family")
    if not crowded.isEmpty():
        sets = stored(_picked(texts, crowded.select(F.col("id").alias("doc_id")).distinct(), k), "crowded_sets")
        beside = block_pairs(crowded, ["family"], BLOCK, sets.withColumnRenamed("doc_id", "id"))
        more = beside.mapInArrow(partial(_linked, percent=percent), "a long, b long")
        found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    joined = classes.join(found, classes.doc_id == found.id, "left").select(
        "n_shingles", "sum", "mix", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.drop("signature")
        .join(joined, ["n_shingles", "sum", "mix"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
