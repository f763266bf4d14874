"""Credentials in documents: candidates by pattern, false positives removed by a random forest.

A candidate is a run of at least 16 letters, digits or `+/_=-` with a digit in
it. The forest judges its length, character make-up and changes of character
class, how much of it common words cover, whether it sits in a path, and the
words around it. It is trained from labelled findings. Everything runs as
column expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
# Characters of text before and after a candidate that its features may read.
CONTEXT = 48

# Words that name credentials, and words that name other long strings.
SECRET_WORDS = "token|secret|passw(?:or)?d|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth|bearer|credentials?"
HARMLESS_WORDS = "sha-?(?:1|256|512)?|md5|checksum|digest|hash|commit|revision|uuid|guid|isbn|phone|tel|order|invoice|id|file|path|version|build"
# Common words and word parts found inside identifiers, file names and placeholders.
COMMON_WORDS = "example|sample|test|dummy|your|here|lib|linux|usr|local|share|python|java|node|module|config|server|client|image|photo|report|final|draft|version|release|build|user|data|file|page|index|table|value|name|type|count|time|date|january|february|march|april|june|july|august|september|october|november|december"

FEATURES = ["length", "digits", "upper", "lower", "hex", "symbols", "changes", "coverage", "in_path", "secret_word", "harmless_word", "assigned", "quoted"]


def candidates(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per candidate with its `begin` (characters from 0), its text and the text around it.

    `keep` names columns of `documents` to carry. Long texts are cut at the
    candidates, so each character is read a fixed number of times.
    """
    found, between = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE, -1)
    cut = documents.select(*keep, found.alias("found"), between.alias("between")).where("size(found) > 0")
    around = F.transform(
        "found",
        lambda c, i: F.struct(
            c.alias("candidate"),
            F.right(F.get("between", i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get("between", i + 1), F.lit(CONTEXT)).alias("after"),
            (F.char_length(F.get("between", i)) + F.char_length(c)).alias("span"),
        ),
    )
    rows = cut.select(*keep, F.posexplode(around).alias("n", "c"), F.transform(around, lambda c: c["span"]).alias("spans"))
    begin = F.aggregate(F.slice("spans", F.lit(1), F.col("n") + 1), F.lit(0).cast("long"), lambda a, s: a + s)
    return rows.select(*keep, (begin - F.char_length("c.candidate")).alias("begin"), "c.candidate", "c.before", "c.after")


def _share(pattern: str) -> Column:
    return F.char_length(F.regexp_replace("candidate", pattern, "")) / F.char_length("candidate")


def with_features(found: DataFrame) -> DataFrame:
    """`found` with one numeric column per name in FEATURES."""
    lower = F.lower("candidate")
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
    near = F.lower(F.right("before", F.lit(28)))
    number = lambda c: c.cast("double")
    return found.withColumns(
        {
            "length": number(F.char_length("candidate")),
            "digits": _share("[^0-9]"),
            "upper": _share("[^A-Z]"),
            "lower": _share("[^a-z]"),
            "hex": number(F.col("candidate").rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")),
            "symbols": _share("[A-Za-z0-9]"),
            "changes": F.regexp_count("candidate", F.lit(changes)) / F.char_length("candidate"),
            "coverage": 1 - F.char_length(F.regexp_replace(lower, COMMON_WORDS, "")) / F.char_length("candidate"),
            "in_path": number(F.col("before").rlike(r"[/\\.:]$") | F.col("after").rlike(r"^\.[a-z]{2,4}\b") | F.col("candidate").startswith("/")),
            "secret_word": number(near.rlike(rf"(?<![a-z])(?:{SECRET_WORDS})")),
            "harmless_word": number(near.rlike(rf"(?<![a-z])(?:{HARMLESS_WORDS})[^a-z]*$")),
            "assigned": number(F.col("before").rlike(r"[=:]\s*[\"']?$")),
            "quoted": number(F.col("before").rlike("[\"']$")),
        }
    )


def train_filter(findings: DataFrame, trees: int = 30, depth: int = 7, seed: int = 3) -> RandomForestClassificationModel:
    """A forest learned from `findings`: text around and including one candidate, and is_secret."""
    rows = with_features(candidates(findings, "is_secret")).withColumn("label", F.col("is_secret").cast("double"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(assembled.select("label", "features"))


def scan_secrets(documents: DataFrame, model: RandomForestClassificationModel, least: float = 0.5) -> DataFrame:
    """(doc_id, begin, length, masked, probability) for every candidate the forest takes for a credential.

    `masked` shows the first four characters only. NULL and empty texts have no
    candidates; a repeated secret is reported at each place.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(candidates(texts, "doc_id")))
    judged = model.transform(rows).withColumn("secret_probability", vector_to_array("probability")[1])
    length = F.char_length("candidate")
    return judged.where(F.col("secret_probability") >= least).select(
        "doc_id",
        "begin",
        length.cast("long").alias("length"),
        F.concat(F.left("candidate", F.lit(4)), F.repeat(F.lit("*"), length - 4)).alias("masked"),
        F.col("secret_probability").alias("probability"),
    )
