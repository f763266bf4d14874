import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickframe.llm.term_ranking import rank_documents, shared_sums

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, items, top):
    """Every document scored for every item, term by term."""
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms_of(text))
    rows = []
    for item_id, terms in asked.items():
        scored = []
        for doc_id, counts in counted:
            m = 50 + 50 * sum(counts.values()) * n_docs // max(total, 1)
            score = 0
            for term in terms:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_equals_scoring_term_by_term(spark):
    random = np.random.default_rng(3)
    words = [f"Wört{i}" if i % 3 else f"w{i}-x" for i in range(60)]

    def text(size):
        return " ".join(words[int(i)] for i in random.zipf(1.4, size) % len(words))

    documents = [(int(i), text(random.integers(1, 40))) for i in random.permutation(300)]
    documents += [(400, None), (401, ""), (402, "... !"), (403, text(30_000)), (404, "w3 w3"), (405, "w3 w3"), (7, documents[0][1]), (None, text(9))]
    items = [(i, text(25)) for i in range(30)] + [(30, None), (31, "?"), (32, "unheard"), (3, "w9"), (3, "w9"), (33, words[1])]
    df = spark.createDataFrame(documents, "doc_id long, text string").withColumn("term", F.lit("clash")).withColumn("n", F.lit(1))
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("clash"))
    for top in (5, 50):
        found = sorted(tuple(r) for r in rank_documents(df.repartition(3), asked, top).collect())
        assert found == expected(documents, items, top)


def test_items_in_several_blocks_rank_alike(spark, monkeypatch):
    documents = [(i, f"a{i % 7} b{i % 5} c{i % 3}") for i in range(40)]
    items = [(f"item {i}", f"a{i % 7} b{i % 4} c1") for i in range(12)]
    df, asked = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr("tickframe.llm.term_ranking.BLOCK_TERMS", 10)
    assert sorted(tuple(r) for r in rank_documents(df, asked, 4).collect()) == expected(documents, items, 4)


def test_shared_sums_save_additions_and_keep_totals():
    random = np.random.default_rng(5)
    common = random.choice(1000, 20, replace=False)
    items = [np.unique(np.concatenate([common[random.random(20) < 0.8], random.choice(1000, 10)])).astype(np.uint64) for _ in range(80)]
    plan = shared_sums(items)
    scores = random.integers(0, 10**12, (len(plan.terms), 3))
    plain = np.stack([scores[np.searchsorted(plan.terms, item)].sum(axis=0) for item in items])
    assert (plan.totals(scores) == plain).all()
    additions = plan.rows - len(plan.terms) + len(plan.parts) - len(items)
    assert additions < 0.7 * sum(len(item) - 1 for item in items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert rank_documents(documents, items).collect() == []
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
