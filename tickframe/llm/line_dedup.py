"""Removal of lines that repeat an earlier line of the corpus, exactly or up to one word.

Lines are compared by their words (split at white space, lower-cased). Exact
repeats collapse first. For the others, a line emits a key for each variant with
one word deleted; lines with equal variants differ by one changed, added or
missing word. Keys are XORs of word-and-position hashes, so a line of n words
costs n steps, however long it is.

Most lines have no such neighbour. Two lines one word apart agree on their
first or their last half, so only lines that share a half with another line
emit variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.stored import stored
from tickframe.operators.sizing import broadcast_if_small

# Shorter lines are removed only as exact repeats: one word is too large a part of them.
EDIT_MIN_WORDS = 8

# Keys of a line's halves, and of its halves as one of a word less (NULL for lines below EDIT_MIN_WORDS).
KEYS = ["k1", "k2", "less1", "less2"]


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) for every line that is not empty; NULL ids and texts have none."""
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where("line <> ''")


def _plain() -> Column:
    """A line lower-cased, with one space between words and none around them."""
    line = F.col("line")
    # Few lines hold other white space than single spaces; only those pay for the pattern.
    odd = line.contains("  ") | line.contains("\t") | line.contains("\r") | line.contains("\f") | line.contains("\x0b")
    return F.lower(F.trim(F.when(odd, F.regexp_replace(line, r"[ \t\r\f\x0b]+", " ")).otherwise(line)))


def _halves(m: Column) -> list[Column]:
    """Keys of the first and the last half of a line, as one of `m` words; together they name the line."""
    head = F.floor(m / 2).cast("int")
    part = lambda n: F.call_function("substring_index", F.col("line"), F.lit(" "), n)
    return [F.xxhash64(m, part(head)), F.xxhash64(-m, part(head - m))]


def _without(words: str, position: str) -> Column:
    """The words without the one at `position` (from 0; NULL: all words)."""
    p = F.col(position)
    return F.when(p.isNull(), F.col(words)).otherwise(
        F.concat(F.slice(words, F.lit(1), p), F.slice(words, p + 2, F.size(words)))
    )


def near_repeats(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """(k1, k2) of distinct lines that lie within one word of an earlier distinct line.

    `distinct` has KEYS and `first`, the doc_id and line_no of the first occurrence.
    """
    keys = distinct.where("less1 IS NOT NULL").select("k1", "k2", "first", F.explode(F.array(*KEYS)).alias("half"))
    shared = keys.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    suspects = stored(keys.join(shared, "half", "left_semi").select("k1", "k2", "first.*").distinct(), "suspect_lines")
    texts = _lines(documents).join(broadcast_if_small(suspects), ["doc_id", "line_no"])
    texts = stored(texts.select("k1", "k2", "doc_id", "line_no", F.split(_plain(), " ").alias("words")), "suspect_texts")

    words = texts.select("k1", "k2", "doc_id", "line_no", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    line = Window.partitionBy("k1", "k2").orderBy("i")
    whole = Window.partitionBy("k1", "k2")
    here, moved = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    before = F.bit_xor(here).over(line.rowsBetween(Window.unboundedPreceding, 0)).bitwiseXOR(here)
    after = F.bit_xor(moved).over(whole).bitwiseXOR(F.bit_xor(moved).over(line.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.struct("doc_id", "line_no", F.col("i").alias("gap"))
    cut = words.select("k1", "k2", "doc_id", "line_no", "n", "i", before.bitwiseXOR(after).alias("rest"), F.bit_xor(here).over(whole).alias("full"))
    changed = cut.select("k1", "k2", own.alias("own"), F.xxhash64("n", "i", "rest").alias("key"), F.lit(0).alias("side"))
    shorter = cut.select("k1", "k2", own.alias("own"), F.xxhash64(F.col("n") - 1, F.lit(-1), "rest").alias("key"), F.lit(1).alias("side"))
    entire = cut.where("i = 0").select(
        "k1", "k2", F.struct("doc_id", "line_no", F.lit(None).cast("int").alias("gap")).alias("own"), F.xxhash64("n", F.lit(-1), "full").alias("key"), F.lit(2).alias("side")
    )
    variants = stored(changed.union(shorter).union(entire), "line_variants")

    # A changed word pairs equal variants; an added or missing one pairs a variant with an entire line.
    earliest = variants.groupBy("key").agg(
        F.min(F.when(F.col("side") == 0, F.col("own"))).alias("e0"),
        F.min(F.when(F.col("side") == 1, F.col("own"))).alias("e1"),
        F.min(F.when(F.col("side") == 2, F.col("own"))).alias("e2"),
        F.count("*").alias("n"),
    )
    other = F.when(F.col("side") == 0, F.col("e0")).when(F.col("side") == 1, F.col("e2")).otherwise(F.col("e1"))
    found = variants.join(earliest.where("n > 1"), "key").select("k1", "k2", "own", other.alias("other"))
    earlier = F.struct("other.doc_id", "other.line_no") < F.struct("own.doc_id", "own.line_no")
    found = found.where(F.col("other").isNotNull() & earlier).select(
        "k1", "k2", F.col("own.gap").alias("gap"), F.col("other.doc_id").alias("doc_id"), F.col("other.line_no").alias("line_no"), F.col("other.gap").alias("other_gap")
    )
    mine = texts.select("k1", "k2", F.col("words").alias("own_words"))
    theirs = texts.select("doc_id", "line_no", F.col("words").alias("other_words"))
    both = found.join(mine, ["k1", "k2"]).join(theirs, ["doc_id", "line_no"])
    return both.where(_without("own_words", "gap") == _without("other_words", "other_gap")).select("k1", "k2").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line to remove; line numbers start at 0.

    The first occurrence in (doc_id, line_no) order stays, unless an earlier
    different line is within one word of it.
    """
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    keyed = _lines(documents).withColumn("line", _plain()).withColumn("n", spaces + 1)
    # A line may also lose a word to equal another, so it enters with the halves of one word less.
    whole = [F.when(F.col("line") != "", half) for half in _halves(F.col("n"))]
    less = [F.when(F.col("n") >= EDIT_MIN_WORDS, half) for half in _halves(F.col("n") - 1)]
    keyed = keyed.select("doc_id", "line_no", *[key.alias(name) for key, name in zip([*whole, *less], KEYS)])
    keyed = stored(keyed, "line_keys").where("k1 IS NOT NULL")
    distinct = keyed.groupBy("k1", "k2").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"), F.max("less1").alias("less1"), F.max("less2").alias("less2")
    )
    distinct = stored(distinct, "distinct_lines")
    near = near_repeats(documents, distinct).withColumn("near", F.lit(True))
    wanted = distinct.select("k1", "k2", "first", "n").join(near, ["k1", "k2"], "left").where("n > 1 OR near")
    wanted = stored(wanted.select("k1", "k2", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated_lines")
    lines = keyed.select("doc_id", "line_no", "k1", "k2")
    return lines.join(broadcast_if_small(wanted), ["k1", "k2"]).where("near OR doc_id <> first.doc_id OR line_no <> first.line_no").select("doc_id", "line_no")


def dedup_lines(documents: DataFrame) -> DataFrame:
    """`documents` with repeated lines taken out of `text`, plus removed_lines.

    Line breaks between kept lines stay, and so do blank lines. A row that held
    words only in removed lines keeps a text without words. Rows with a NULL id
    or text are unchanged. A column removed_lines is replaced. Rows that share a doc_id lose the same line numbers,
    so ids should be unique.
    """
    removed = repeated_lines(documents).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("gone"))
    removed = stored(removed, "removed_lines")
    gone = removed["gone"]

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # The outer transform splits each text once; inside the inner one, a split would run for every line.
    text = F.when(gone.isNull(), documents["text"]).otherwise(F.transform(F.array(F.split(documents["text"], "\n")), rest)[0])
    joined = documents.join(broadcast_if_small(removed), documents["doc_id"] == removed["id"], "left")
    kept = [text.alias(c) if c == "text" else documents[c] for c in documents.columns if c != "removed_lines"]
    return joined.select(*kept, F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"))
