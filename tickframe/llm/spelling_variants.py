"""Spelling variants: words one edit apart, each led to the most frequent spelling near it.

Near words are found by pivotal grams. Bigrams are ordered from rare to
frequent over the vocabulary. A word's gram prefix holds its three rarest
bigrams (and what ties with the third); its pivots are two disjoint ones of
them, chosen by dynamic programming for the least total frequency. One edit
spoils at most one of two disjoint bigrams, so of two near words the one whose
prefix reaches less far has a pivot that stands in the other's prefix.

Positions limit the meetings. Either all up to the left pivot's end is
untouched, or all from the right pivot's start on. So a pivot is indexed with
that whole untouched piece, and with the rest but for one part, as an edit
spoils one part only. That keeps the meeting words few, however large the
vocabulary grows. Every meeting is verified by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shingles import mixed
from tickframe.llm.stored import stored
from tickframe.llm.workers import prepare_workers

LEAST_LETTERS = 7
# A word is led to a near one that is at least so many times as frequent.
FREQUENT = 10
# One run in so many loses a letter, a stand-in for typing errors, chosen by the hash of document and run.
DAMAGE_ONE_IN = 31
# Distinct words a task counts before it hands them on.
COUNTED_WORDS = 200_000
# Parts into which the side of a word that holds the edit is cut.
PARTS = 3
# Words with more letters meet by their halves.
LONG = 40

_RUN = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word among the task's texts; a word may come in several parts."""
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for rows in batches:
        for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
            if not text.is_valid:
                continue
            # Lower-casing the bytes changes A-Z alone.
            runs = _RUN.findall(text.as_buffer().to_pybytes().lower().decode())
            counts.update(runs)
            begun = crc32(f"{'' if doc_id is None else doc_id}:".encode())
            chosen = {run: at for run in set(runs) if not (at := crc32(run.encode(), begun)) % DAMAGE_ONE_IN}
            for run, n in Counter(filter(chosen.__contains__, runs)).items():
                at = chosen[run] % len(run)
                counts[run] -= n
                counts[run[:at] + run[at + 1 :]] += n
            if len(counts) >= COUNTED_WORDS:
                yield batch()
                counts.clear()
    yield batch()


class Grams:
    """The bigrams of a batch of words, with their ranks from rare to frequent.

    Code points stand side by side, `starts` says where each word begins, and
    `ends[w]` is `starts[w + 1]`. `prefix` lists the starts of all bigrams in
    their words' gram prefixes.
    """

    def __init__(self, words: list[str], grams: np.ndarray):
        """`grams` holds all bigrams, as `_packed` code points, from rare to frequent."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.word = np.repeat(np.arange(len(words)), sizes)
        sorter = np.argsort(grams)
        pairs = _packed(codes[:-1], codes[1:])
        ranks = sorter[np.minimum(np.searchsorted(grams, pairs, sorter=sorter), len(grams) - 1)]
        # The last code point of a word starts no bigram: its rank is above all.
        self.rank = np.full(len(codes), len(grams), np.int64)
        self.rank[:-1] = ranks
        self.rank[self.ends - 1] = len(grams)
        self.last = self.rank[np.lexsort((self.rank, self.word))][self.starts + 2]
        self.prefix = np.flatnonzero(self.rank <= self.last[self.word])
        powers = np.full(len(codes) + 1, _BASE, np.uint64)
        powers[0] = 1
        self._down = np.cumprod(np.where(powers == 1, powers, np.uint64(_INVERSE)), dtype=np.uint64)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mixed(codes) * np.cumprod(powers, dtype=np.uint64)[:-1], out=self._sums[1:])

    def pieces(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the code points of each span, equal wherever they stand."""
        return mixed((self._sums[ends] - self._sums[begins]) * self._down[begins])

    def pivots(self) -> tuple[np.ndarray, np.ndarray]:
        """Per word, the starts of the two disjoint prefix bigrams of least total rank.

        The best single bigram up to each place comes first, then the best pair that ends there. Later
        words have lower values, so one running minimum over the batch never reaches back into another word.
        """
        at, word = self.prefix, self.word[self.prefix]
        cost = np.full(len(self.rank), np.iinfo(np.int64).max)
        cost[at] = (self.rank[at] << 32 | at) - (word << 48)
        one = np.minimum.accumulate(cost)
        before = np.maximum(at - 2, 0)
        first = one[before] + (word << 48)
        possible = (at - 2 >= self.starts[word]) & (first >= 0) & (first < 1 << 48)
        at, word, first = at[possible], word[possible], first[possible]
        total = (first >> 32) + self.rank[at]
        order = np.lexsort((at, total, word))
        best = order[np.searchsorted(word[order], np.arange(len(self.ends)))]
        return first[best] & 0xFFFFFFFF, at[best]

    def keys(self, at: np.ndarray, left: bool) -> tuple[np.ndarray, np.ndarray]:
        """(word, key) for bigrams starting at `at`: all code points that an edit on one side of them leaves untouched.

        With `left`, the word is untouched up to the bigram's end, otherwise from its start on. One edit
        lies in one of PARTS parts of the rest, so the others are untouched too. Two near words have
        rests of equal length, or one longer by one; they agree on the shorter length.
        """
        word = self.word[at]
        starts, ends = self.starts[word], self.ends[word]
        begin, end = (at + 2, ends) if left else (starts, at)
        place = begin - starts if left else ends - end
        words, found = [], []
        for shorter in (end - begin, end - begin - 1):
            for part in range(PARTS):
                low, high = part * shorter // PARTS, (part + 1) * shorter // PARTS
                there = (shorter >= 0) & ((low < high) | (part == PARTS - 1))
                before = self.pieces(starts[there], (begin + low)[there])
                behind = self.pieces((end - shorter + high)[there], ends[there])
                label = ((place * 2 + left << 24) + shorter * PARTS + part)[there].astype(np.uint64)
                words.append(word[there])
                found.append(mixed(before * np.uint64(3) + behind * np.uint64(5) + mixed(label)))
        return np.concatenate(words), np.concatenate(found)


def _packed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first << np.uint64(32) | second


def _keyed(batches: Iterator[pa.RecordBatch], grams: np.ndarray, pivot: bool) -> Iterator[pa.RecordBatch]:
    """The keys of each word's pivots, or of its whole gram prefix, with the word, its n and the rank where its prefix ends."""
    for batch in batches:
        if not len(batch):
            continue
        found = Grams(batch.column(0).to_pylist(), grams)
        left, right = found.pivots() if pivot else (found.prefix, found.prefix)
        word, key = map(np.concatenate, zip(found.keys(left, True), found.keys(right, False)))
        columns = [pa.array(key.view(np.int64)), pa.array(found.last[word]), *(c.take(pa.array(word)) for c in batch.columns)]
        yield pa.record_batch(columns, ["key", "last", "word", "n"])


def _met_by_grams(words: DataFrame) -> DataFrame:
    """(x, y), structs of word and n, that share a pivot's key."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2))))
    # At most 90 * 90 rows: bigrams of lower-case letters and the 64 code points from U+00C0.
    by_frequency = words.select(gram.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    codes = np.array([[ord(c) for c in row.gram] for row in by_frequency], np.uint64).reshape(-1, 2)
    grams = _packed(codes[:, 0], codes[:, 1])
    # A word becomes some 40 rows, so words go to more tasks than their size asks for.
    words = words.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    sides = []
    for side, pivot in (("x", True), ("y", False)):
        keyed = words.mapInArrow(partial(_keyed, grams=grams, pivot=pivot), "key long, last long, word string, n long")
        sides.append(keyed.select("key", F.col("last").alias(f"last_{side}"), F.struct("word", "n").alias(side)))
    # Sorted and merged: the keys outgrow the size that their source, the words, suggests.
    return sides[0].hint("merge").join(sides[1], "key").where("last_x <= last_y").select("x", "y")


def _met_by_halves(words: DataFrame) -> DataFrame:
    """(x, y) that agree in the first or the last half of the shorter word's length, of which an edit spoils one."""
    size = F.char_length("word")
    keys = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        keys.append(F.xxhash64(F.lit(0), shorter, F.substring("word", F.lit(1), half)))
        keys.append(F.xxhash64(F.lit(1), shorter, F.substring("word", size - (shorter - half) + 1, size)))
    keyed = words.select(F.explode(F.array(*keys)).alias("key"), F.struct("word", "n").alias("x"))
    return keyed.hint("merge").join(keyed.withColumnRenamed("x", "y"), "key").select("x", "y")


def _near_pairs(words: DataFrame) -> DataFrame:
    """(a, b), structs of word and n: each pair of words one edit apart, once.

    A very long word can repeat its rarest bigrams without end, but its halves
    are telling enough. Words of LONG + 1 letters meet others both ways.
    """
    size = F.char_length("word")
    met = _met_by_grams(words.where(size <= LONG + 1)).union(_met_by_halves(words.where(size > LONG)))
    near = met.where("x.word <> y.word").where(F.levenshtein("x.word", "y.word", 1) == 1)
    return near.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _with_roots(formed: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: its form's form and so on, to the last.

    Each step doubles the way looked ahead. Frequencies grow tenfold from form
    to form, so a way has fewer than 20 steps and five rounds reach its end.
    """
    ways = formed.select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(ways.join(ahead, "root", "left"), "roots")
        ways = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return ways


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): words of LEAST_LETTERS letters or more with their occurrences in all texts.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased. One run
    in DAMAGE_ONE_IN, chosen by the CRC-32 of `<doc_id>:<run>`, loses a letter. NULL and empty texts have none.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = texts.mapInArrow(_counted, "word string, n long").where(F.char_length("word") >= LEAST_LETTERS)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of `words` (word, n), whose words are distinct.

    Words are near when one code point inserted, deleted or replaced turns one
    into the other. `form` is the near word of largest n, ties to the smallest,
    if that n is at least FREQUENT times the word's, else NULL; `root` is where
    the forms lead to, the word itself if it has none. Words need four code
    points or more; an empty table gives an empty one.
    """
    prepare_workers(words.sparkSession)
    words = words.select("word", F.col("n").cast("long").alias("n"))
    both = F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("near")), F.struct(F.col("b").alias("of"), F.col("a").alias("near"))))
    nearest = F.min(F.struct((-F.col("link.near.n")).alias("less"), F.col("link.near.word").alias("word")))
    near = _near_pairs(words).select(both.alias("link")).groupBy(F.col("link.of.word").alias("word")).agg(F.count("*").alias("n_near"), nearest.alias("best"))
    frequent = -F.col("best.less") >= FREQUENT * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = _with_roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_variants(documents: DataFrame) -> DataFrame:
    """`spelling_variants` of the words that occur at least twice in `documents`."""
    return spelling_variants(stored(count_words(documents).where("n >= 2"), "words"))
