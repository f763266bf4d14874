"""Benchmark items that occur in documents, also with other numbers, names or units.

Both sides become templates: numbers, units after a number, and names inside a
sentence turn into typed placeholders; a name of several words is one
placeholder. Both sides offer every window of WINDOW template words, so any
shared run of that length meets; items shorter than that are one window. A
meeting fixes how item and document line up; the item's whole template is then
compared there, and the words behind its placeholders must correspond one to one.

Documents pass through without a shuffle while the benchmark is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.stored import stored
from tickframe.operators.sizing import broadcast_if_small

WINDOW = 6
# Share of an item's template words that a document must repeat in place.
LEAST_COVER = 0.6

# Stands between the words of one name, in place of a space.
JOINER = "\u00a0"
NUMBER, NAME, UNIT = "⟨number⟩", "⟨name⟩", "⟨unit⟩"
# Units of measurement and money that may follow a number.
UNITS = "km|m|cm|mm|kg|g|mg|l|ml|miles?|feet|foot|inch(?:es)?|pounds?|lbs?|ounces?|oz|hours?|hrs?|minutes?|mins?|seconds?|secs?|days?|weeks?|months?|years?|dollars?|cents?|euros?|usd|eur|percent|%"


def _joined(text: Column) -> Column:
    """The text with single spaces between words; names of several words and grouped digits are one word."""
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    inner = r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll},;] \p{Lu}\p{Ll}{1,24} )| (?=\d{3}(?!\d))(?<=\d )"
    return F.regexp_replace(text, inner, JOINER)


def _words(text: Column) -> Column:
    return F.split(_joined(text), " ")


def _template(text: Column) -> Column:
    """The words of a text as template words; there are as many as words."""
    name = r"\p{Lu}\p{Ll}+"
    text = F.regexp_replace(_joined(text), rf"(?<=[\p{{Ll}},;] ){name}(?:{JOINER}{name})*+(?=[\s,.;:!?']|$)", NAME)
    text = F.regexp_replace(text, rf"(?<![^\s(])[$€£]?[+-]?\d[\d.,:/{JOINER}]*(?=[\s%)?!]|$)", NUMBER)
    text = F.regexp_replace(text, rf"(?i)(?<={NUMBER} )(?:{UNITS})(?=[\s,.;:!?)]|$)", UNIT)
    return F.split(F.lower(text), " ")


def _windows(texts: DataFrame, name: str, length: int) -> DataFrame:
    """(name, at, key): a hash of the `length` template words that start at each word."""
    last = F.size("template") - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    keys = F.transform(starts, lambda i: F.xxhash64(F.slice("template", i + 1, F.lit(length))))
    return texts.select(name, F.posexplode(keys).alias("at", "key"))


def _consistent(pairs: Column) -> Column:
    """Whether each item word stands for one document word, and the reverse."""
    kinds = F.size(F.array_distinct(pairs))
    ones, others = F.transform(pairs, lambda p: p["x"]), F.transform(pairs, lambda p: p["y"])
    return (F.size(F.array_distinct(ones)) == kinds) & (F.size(F.array_distinct(others)) == kinds)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least_words: int = 3) -> DataFrame:
    """(doc_id, item_id, cover, changed_slots) for each benchmark item found in a document.

    `cover` is the share of the item's template words that the document repeats
    in place (at least LEAST_COVER); changed_slots counts placeholders whose
    words differ, so 0 means a verbatim copy. NULL or empty texts match nothing;
    neither do items of fewer than `least_words` words, which say too little to
    be leaked, and runs of nothing but placeholders. Rows with a NULL id are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("item")).dropna().distinct()
    items = stored(items.select("item_id", _words(F.col("item")).alias("item_words"), _template(F.col("item")).alias("item_template")), "items")
    length = F.least(F.size("item_template"), F.lit(WINDOW))
    # At most WINDOW different lengths.
    lengths = sorted(r[0] for r in items.select(length).distinct().where(length >= least_words).collect())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    templates = texts.select("doc_id", _template(F.col("text")).alias("template"))
    met = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, shift int")
    for n in lengths:
        # A run of placeholders alone, such as a row of a table, says nothing about an item.
        telling = items.where(length == n).withColumnRenamed("item_template", "template")
        keys = _windows(telling.select("item_id", "template"), "item_id", n).withColumnRenamed("at", "item_at")
        plain = F.exists(F.slice("template", F.col("item_at") + 1, F.lit(n)), lambda w: ~w.contains("⟨"))
        keys = stored(keys.join(telling, "item_id").where(plain).select("item_id", "item_at", "key"), "item_windows")
        meetings = _windows(templates, "doc_id", n).join(broadcast_if_small(keys), "key")
        met = met.union(meetings.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")))
    met = stored(met.distinct(), "meetings")

    beside = texts.join(broadcast_if_small(met), "doc_id")
    part = beside.select("doc_id", "item_id", "shift", _words(F.col("text")).alias("words"), _template(F.col("text")).alias("template"))
    part = part.join(broadcast_if_small(items), "item_id")
    start, lost = F.greatest(F.col("shift"), F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    cut = lambda c: F.slice(c, start + 1, F.size("item_words") - lost)
    own = lambda c: F.slice(c, lost + 1, F.size("item_words"))
    lined = F.arrays_zip(own("item_words").alias("x"), cut("words").alias("y"), own("item_template").alias("s"), cut("template").alias("t"))
    part = part.select("doc_id", "item_id", F.size("item_words").alias("n"), F.filter(lined, lambda p: p["s"] == p["t"]).alias("same"))
    strip = lambda w: F.regexp_replace(F.lower(w), r"[,.;:!?]+$", "")
    slots = F.transform(
        F.filter("same", lambda p: p["s"].contains("⟨")), lambda p: F.struct(strip(p["x"]).alias("x"), strip(p["y"]).alias("y"))
    )
    part = part.select("doc_id", "item_id", (F.size("same") / F.col("n")).alias("cover"), slots.alias("slots"))
    part = part.where(F.col("cover") >= LEAST_COVER).where(_consistent(F.col("slots")))
    changed = F.size(F.filter("slots", lambda p: p["x"] != p["y"]))
    best = part.groupBy("doc_id", "item_id").agg(F.max(F.struct("cover", (-changed).alias("unchanged"))).alias("best"))
    return best.select("doc_id", "item_id", F.col("best.cover").alias("cover"), (-F.col("best.unchanged")).alias("changed_slots"))
