import re
from collections import Counter
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickframe.llm.spelling_variants import corpus_spelling_variants, count_words, spelling_variants


def edits(word, letters):
    yield from (word[:i] + word[i + 1 :] for i in range(len(word)))
    for c in letters:
        yield from (word[:i] + c + word[i:] for i in range(len(word) + 1))
        yield from (word[:i] + c + word[i + 1 :] for i in range(len(word)))


def expected(counts):
    """Forms by trying every edit of every word."""
    letters = set("".join(counts))
    near = {w: {x for x in edits(w, letters) if x in counts and x != w} for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return rows


def rows_of(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = [tuple(r) for r in spelling_variants(words).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_variants_equal_every_edit_tried(spark):
    @settings(max_examples=6, deadline=None)
    @given(st.dictionaries(st.text("abé", min_size=7, max_size=9), st.integers(2, 500), min_size=1, max_size=400))
    def check(counts):
        assert rows_of(spark, counts) == expected(counts)

    check()


def test_forms_are_followed_to_the_last(spark):
    counts = {"language": 2000, "langage": 150, "langages": 12, "langagesx": 1, "mountain": 9, "mountains": 90, "mountainz": 90}
    found = {r[0]: r[1:3] for r in rows_of(spark, counts)}
    assert found["langagesx"] == ("langages", "language")
    assert found["mountain"] == ("mountains", "mountains")
    assert found["mountains"] == (None, "mountains")


def test_long_word_of_one_letter(spark):
    counts = {"a" * 5000: 3, "a" * 5001: 40, "a" * 2500 + "b" + "a" * 2499: 2}
    assert rows_of(spark, counts) == {
        ("a" * 5000, "a" * 5001, "a" * 5001, 3, 2, 40),
        ("a" * 5001, None, "a" * 5001, 40, 1, None),
        ("a" * 2500 + "b" + "a" * 2499, None, "a" * 2500 + "b" + "a" * 2499, 2, 1, None),
    }


def test_words_around_the_length_that_splits_the_search(spark):
    whole = "".join(chr(97 + i * i % 26) for i in range(45))
    counts = {whole[:size]: size for size in range(37, 45)} | {whole[:i] + "z" + whole[i + 1 : 41]: 500 for i in (0, 20, 40)}
    assert rows_of(spark, counts) == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Straßen ÉCOLES3fenêtres " * 50), (2, None), (3, ""), (4, "short"), (None, "Straßen-straßen"), (1, "Straßen ÉCOLES3fenêtres " * 50), (5, "x " * 200_000 + "fenêtres")]
    counts = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                counts[run] += 1
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("word", F.lit("clash")).withColumn("n", F.lit(0))
    assert {tuple(r) for r in count_words(documents).collect()} == set(counts.items())


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert corpus_spelling_variants(empty).collect() == []
    single = spark.createDataFrame([(1, "elephant elephant")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in corpus_spelling_variants(single).collect()] in ([(None, "elephant", 2, 0, None)], [(None, "elephnt", 2, 0, None)])
