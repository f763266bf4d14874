import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import language_net
from tickframe.llm.language_net import CHUNK, WARM, LanguageModel, gradients, language_scores, new_weights, train_language_model, with_language

# Invented words of two made-up languages.
WORDS = {"aa": ["vorim", "taluk", "menor", "sibal"], "bb": ["xyzzo", "quefli", "jyppo", "wexxu"]}


def made_text(random, lang, size):
    return " ".join(random.choice(WORDS[lang], size))


@pytest.fixture(scope="module")
def model():
    random = np.random.default_rng(2)
    langs = ["aa", "bb"] * 60
    return language_net.fit([made_text(random, lang, 30).encode() for lang in langs], langs)


def test_gradients_equal_differences():
    random = np.random.default_rng(1)
    weights = {name: value.astype(np.float64) for name, value in new_weights(3, random).items()}
    data, labels = random.integers(97, 103, (9, 5)).astype(np.uint8), random.integers(0, 3, 5)
    _, found = gradients(weights, data, labels)
    for name, value in weights.items():
        for place in random.permutation(np.argwhere(found[name] != 0))[:5]:
            place, losses = tuple(place), []
            for step in (1e-3, -2e-3):
                value[place] += step
                losses.append(gradients(weights, data, labels)[0])
            value[place] += 1e-3
            assert found[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=1e-5)


def one_by_one(model, text):
    """Mean probabilities with every byte read in order, from so many bytes before its chunk on."""

    def states(data, way):
        return language_net._read(model.weights, way, np.frombuffer(data, np.uint8)[:, None])[:, 0]

    padded = b" " * WARM + text + b" " * (WARM + CHUNK)
    total = np.zeros(len(model.languages))
    for begin in range(0, len(text), CHUNK):
        size = min(CHUNK, len(text) - begin)
        there = padded[begin : begin + CHUNK + 2 * WARM]
        forwards = states(there[:-WARM], 0)[WARM:]
        backwards = states(there[:WARM - 1 : -1], 1)[WARM:][::-1]
        total += language_net._probabilities(model.weights, forwards, backwards)[:size].sum(axis=0)
    return total / len(text)


def test_whole_texts_are_read(model):
    random = np.random.default_rng(4)
    texts = [made_text(random, "aa", 900).encode(), b"", b"x", made_text(random, "bb", 21).encode(), b"a" * CHUNK]
    offsets = np.cumsum([0, *map(len, texts)])
    found = language_scores(model, np.frombuffer(b"".join(texts), np.uint8), offsets)
    for text, row in zip(texts, found):
        assert row == pytest.approx(one_by_one(model, text) if text else 0, abs=1e-5)


def test_long_text_follows_its_larger_part(spark, model):
    random = np.random.default_rng(6)
    text = made_text(random, "aa", 20_000) + " " + made_text(random, "bb", 50_000)
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = with_language(df, model).first()
    assert row.lang_pred == "bb" and 0.55 < row.lang_score < 0.85


def test_odd_rows(spark, model):
    rows = [(1, None, "aa"), (2, "", None), (3, "12 + 34!", "bb"), (None, "vorim taluk", None), (5, "jyppo wexxu quefli xyzzo", "aa"), (5, "jyppo wexxu quefli xyzzo", "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_score", F.lit("clash"))
    found = [(r.doc_id, r.lang_pred, r.lang_score > 0, r.lang) for r in with_language(df, model).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "und", False, "aa"), (2, "und", False, None), (3, "und", False, "bb"), (None, "aa", True, None), (5, "bb", True, "aa"), (5, "bb", True, "aa")], key=str
    )
    assert with_language(df.limit(0), model).collect() == []


def test_without_labels_nothing_is_known(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = train_language_model(df)
    assert model.languages == []
    assert [(r.lang_pred, r.lang_score) for r in with_language(df, model).collect()] == [("und", 0.0)] * 2


def test_held_out_documents_are_recognised(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.xxhash64("doc_id") % 4 == 0
    model = train_language_model(documents.where(~held_out))
    assert isinstance(model, LanguageModel) and model.languages == ["de", "en", "es", "fr"]
    right = with_language(documents.where(held_out), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
