"""Ranked lexical search for many items at once, with the sums they share worked out once.

1. Items come in blocks of bounded size. The driver mines each block for pairs
   of terms that stand in many items together and puts a joint sum in their
   place, again and again, also for pairs of joint sums. The outcome is a plan:
   a graph of additions in which items share all that they have in common.
2. One pass over the documents counts them, their terms, and how many hold each
   wanted term.
3. A second pass scores. For a slab of documents, each wanted term's share of
   the score fills one row of accumulators; the plan's additions then fill the
   joint rows, level by level, and the items' totals. All numbers are 64-bit
   integers, so the order of additions changes nothing.
4. Each task keeps the best documents per item; a window over these few rows
   ranks them.

Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with
A-Z lower-cased, and are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tickframe.llm.shingles import text_slabs, word_hashes
from tickframe.llm.stored import stored
from tickframe.llm.workers import prepare_workers

TOP = 50
# Item terms handled in one pass over the documents; items of more share the work in several passes.
BLOCK_TERMS = 20_000
# Sums that mining weighs against each other at a time, those of most items first.
MINED = 4096
# Accumulators held at a time: documents times rows of the plan.
CELLS = 4_000_000

_RANKED = [StructField("rank", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())]
_APART = np.zeros(256, bool)
_APART[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


@dataclass
class Plan:
    """Additions that turn term scores into item scores.

    Row i below len(terms) is the score of terms[i]. Each level adds two rows
    per new row, whose numbers follow on. Item k's total is the sum of the rows
    parts[starts[k]:starts[k + 1]].
    """

    terms: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.levels)

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """Item totals, one column per document, from term scores, one column per document."""
        rows = np.empty((self.rows, scores.shape[1]), np.int64)
        rows[: len(scores)] = scores
        end = len(scores)
        for left, right in self.levels:
            np.add(rows[left], rows[right], out=rows[end : end + len(left)])
            end += len(left)
        return np.add.reduceat(rows[self.parts], self.starts[:-1], axis=0)


def shared_sums(items: list[np.ndarray]) -> Plan:
    """The plan for items given as arrays of distinct terms, none empty.

    In each round, two sums that are each other's best partner, being together
    in at least two items, become a joint one there.
    """
    terms, places = np.unique(np.concatenate(items), return_inverse=True)
    holds = np.zeros((len(terms), len(items)), bool)
    holds[places, np.repeat(np.arange(len(items)), [len(item) for item in items])] = True
    names = np.arange(len(terms))
    done_rows, done_names, levels, end = [], [], [], len(terms)
    while True:
        uses = holds.sum(axis=1)
        order = np.argsort(-uses, kind="stable")
        order, rest = np.split(order, [int((uses > 1).sum())])
        done_rows.append(holds[rest])
        done_names.append(names[rest])
        holds, names = holds[order], names[order]
        if not len(order):
            break
        mined = holds[:MINED].astype(np.float32)
        together = mined @ mined.T
        np.fill_diagonal(together, 0)
        best = together.argmax(axis=1)
        row = np.arange(len(best))
        left = np.flatnonzero((best[best] == row) & (row < best) & (together[row, best] >= 2))
        if not len(left):
            break
        right = best[left]
        joint = holds[left] & holds[right]
        levels.append((names[left], names[right]))
        holds[left] &= ~joint
        holds[right] &= ~joint
        holds, names = np.concatenate([holds, joint]), np.concatenate([names, np.arange(end, end + len(left))])
        end += len(left)
    item, row = np.nonzero(np.concatenate([*done_rows, holds]).T)
    return Plan(terms, levels, np.concatenate([*done_names, names])[row], np.searchsorted(item, np.arange(len(items) + 1)))


def _occurrences(text: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, term count of each row, then row, term and occurrences for each wanted term in a row) by slabs."""
    for first, data, offsets in text_slabs(text):
        hashes, begins = word_hashes(data, offsets, _APART)
        sizes = np.diff(begins)
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        wanted = np.flatnonzero(terms[at] == hashes)
        row = np.repeat(np.arange(len(sizes)), sizes)[wanted]
        keys, times = np.unique(row * len(terms) + at[wanted], return_counts=True)
        yield first, sizes, keys // len(terms), keys % len(terms), times


def _counted(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(term, n): documents of this task that hold each wanted term; -1 stands for any term, -2 for all occurrences."""
    holding, documents, occurring = np.zeros(len(terms), np.int64), 0, 0
    for batch in batches:
        for _, sizes, _, term, _ in _occurrences(batch.column(1), terms):
            holding += np.bincount(term, minlength=len(terms))
            documents += int((sizes > 0).sum())
            occurring += int(sizes.sum())
    found = np.flatnonzero(holding)
    counts = [pa.array(np.append(found, [-1, -2])), pa.array(np.append(holding[found], [documents, occurring]))]
    yield pa.record_batch(counts, ["term", "n"])


def _best(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `top` rows of each item by falling score, then rising id."""
    order = np.lexsort((doc_id, -score, item))
    item, doc_id, score = item[order], doc_id[order], score[order]
    good = np.arange(len(item)) - np.searchsorted(item, item) < top
    return item[good], doc_id[good], score[good]


def _ranked(
    batches: Iterator[pa.RecordBatch], plan: Plan, weights: np.ndarray, documents: int, occurring: int, top: int
) -> Iterator[pa.RecordBatch]:
    """The task's best documents per item, as (item, doc_id, score)."""
    items = len(plan.starts) - 1
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = np.ones(items, np.int64)
    step = max(1, CELLS // (plan.rows + len(plan.parts)))
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for first, sizes, row, term, times in _occurrences(batch.column(1), plan.terms):
            length = 50 + 50 * sizes * documents // max(occurring, 1)
            shares = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
            for begin in range(0, len(sizes), step):
                end = min(begin + step, len(sizes))
                a, b = np.searchsorted(row, [begin, end])
                scores = np.zeros((len(plan.terms), end - begin), np.int64)
                scores[term[a:b], row[a:b] - begin] = shares[a:b]
                totals = plan.totals(scores)
                item, column = np.nonzero(totals >= least[:, None])
                found = (item, ids[first + begin + column], totals[item, column])
                best = _best(*(np.concatenate(pair) for pair in zip(best, found)), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=items) == top)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
    yield pa.record_batch([pa.array(c) for c in best], ["item", "doc_id", "score"])


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, distinct term hashes) of every row with a term."""
    for batch in batches:
        found = []
        for _, data, offsets in text_slabs(batch.column(1)):
            hashes, begins = word_hashes(data, offsets, _APART)
            found += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(begins[:-1], begins[1:])]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["item_id", "terms"])


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's `top` best documents with a score above 0.

    `documents` has doc_id and text, `items` has item_id and text. With N
    documents that hold a term, L terms in all, n in one document and df
    documents holding a term, the term weighs w = floor(1000 ln((2N + 2) /
    (2df + 1))). A document's length factor is m = 50 + 50nN div L, and its
    score the sum of w * (10**9 tf div (1000 tf + 20m)) over the item's terms.
    Equal scores rank by ascending doc_id.

    NULL and empty texts hold no term. Documents without an id count in N, L
    and df but are not ranked. Repeated documents rank side by side. Rows that
    share an item_id form one item; items without a term get no rows.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    one = items.select("item_id").schema
    terms = items.select("item_id", F.col("text").cast("string")).mapInArrow(_terms_of, StructType([*one, StructField("terms", ArrayType(LongType()))]))
    terms = terms.select("item_id", F.explode("terms").alias("term")).distinct()
    asked = stored(terms.groupBy("item_id").agg(F.collect_list("term").alias("terms")), "item_terms")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    result = spark.createDataFrame([], StructType([*one, *_RANKED]))
    for i in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).orderBy("item_id").collect()
        if rows:
            names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(rows)], StructType([StructField("item", LongType()), *one]))
            best = _rank_block(texts, [np.array(row.terms, np.int64).view(np.uint64) for row in rows], top)
            result = result.union(best.join(F.broadcast(names), "item").select(result.columns))
    return result


def _rank_block(texts: DataFrame, items: list[np.ndarray], top: int) -> DataFrame:
    """(item, rank, doc_id, score) for items given as arrays of distinct terms, named by their place."""
    plan = shared_sums(items)
    counts = texts.mapInArrow(partial(_counted, terms=plan.terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    known = {row.term: row.n for row in counts.collect()}
    documents, occurring = known.get(-1, 0), known.get(-2, 0)
    rarity = [(2 * documents + 2) / (2 * known.get(i, 0) + 1) for i in range(len(plan.terms))]
    weights = np.array([math.floor(1000 * math.log(x)) for x in rarity], np.int64)
    score = partial(_ranked, plan=plan, weights=weights, documents=documents, occurring=occurring, top=top)
    best = texts.where("doc_id IS NOT NULL").mapInArrow(score, "item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= top)
