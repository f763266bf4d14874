"""Language identification by a bidirectional gated recurrent network over bytes, in numpy.

One network reads a text's UTF-8 bytes forwards, another backwards. From their
two states at a byte follow probabilities of each language for that position.
Their mean over all positions of the document decides. Training cuts short
windows from a bounded sample of labelled documents and runs back-propagation
through time on the Spark driver.

Scoring cuts the whole text into chunks that are read side by side. Each
direction starts some bytes before its chunk, so that every position is
labelled with a warm state, and a text of any length costs bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shingles import text_slabs
from tickframe.llm.workers import prepare_workers

UNKNOWN = "und"
STATES = 8
# Bytes of a chunk, bytes read before it in each direction, and chunks read side by side.
CHUNK, WARM, BESIDE = 128, 12, 2048
# Languages that can be learned, labelled documents that training reads of each, and characters taken from a document.
MOST_LANGUAGES, PER_LANGUAGE, SAMPLE_CHARS = 100, 800, 600
STEPS, WINDOW, BATCH, RATE = 400, 32, 192, 0.01

_GATES = ("update", "reset", "new")


@dataclass
class LanguageModel:
    """Learned languages and weights; each weight array starts with the two reading directions."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def new_weights(languages: int, random: np.random.Generator) -> dict[str, np.ndarray]:
    def drawn(*shape: int, spread: float) -> np.ndarray:
        return (random.normal(size=shape) * spread).astype(np.float32)

    weights = {f"{gate}_byte": drawn(2, 256, STATES, spread=0.5) for gate in _GATES}
    weights |= {f"{gate}_state": drawn(2, STATES, STATES, spread=STATES**-0.5) for gate in _GATES}
    return weights | {"out": drawn(2, STATES, languages, spread=STATES**-0.5), "out_bias": np.zeros(languages, np.float32)}


def _sigmoid(x: np.ndarray) -> None:
    """Replaces `x` by its logistic function."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def _read(weights: dict[str, np.ndarray], way: int, data: np.ndarray, kept: list[tuple] | None = None) -> np.ndarray:
    """The state after each row of `data` (steps, texts), read from its first row on; `kept` gathers what training needs."""
    byte = [weights[f"{gate}_byte"][way] for gate in _GATES]
    state = [weights[f"{gate}_state"][way] for gate in _GATES]
    states = np.zeros((len(data) + 1, data.shape[1], STATES), np.float32)
    for step, row in enumerate(data):
        h = states[step]
        update, reset, new = (table.take(row, axis=0) for table in byte)
        update += h @ state[0]
        reset += h @ state[1]
        _sigmoid(update)
        _sigmoid(reset)
        past = h @ state[2]
        new += reset * past
        np.tanh(new, out=new)
        mixed = np.subtract(h, new, out=states[step + 1])
        mixed *= update
        mixed += new
        if kept is not None:
            kept.append((update, reset, past, new))
    return states[1:]


def _probabilities(weights: dict[str, np.ndarray], forwards: np.ndarray, backwards: np.ndarray) -> np.ndarray:
    """Language probabilities per position, from both directions' states there."""
    scores = forwards @ weights["out"][0] + backwards @ weights["out"][1] + weights["out_bias"]
    np.exp(np.clip(scores, -80, 80, out=scores), out=scores)
    # A product with ones sums each row much faster than a sum along its few columns.
    scores /= scores @ np.ones((scores.shape[-1],) * 2, np.float32)
    return scores


def gradients(weights: dict[str, np.ndarray], data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """The mean log loss over all positions of `data` (steps, texts) and its gradients, by back-propagation through time."""
    kept: tuple[list, list] = ([], [])
    states = [_read(weights, 0, data, kept[0]), _read(weights, 1, data[::-1], kept[1])]
    found = _probabilities(weights, states[0], states[1][::-1])
    texts = np.arange(data.shape[1])
    loss = -np.log(found[:, texts, labels] + 1e-12).mean()
    found[:, texts, labels] -= 1
    found /= data.size
    result = {name: np.zeros_like(value) for name, value in weights.items()}
    result["out_bias"] = found.sum(axis=(0, 1))
    for way in (0, 1):
        error = found[::-1] if way else found
        read = data[::-1] if way else data
        result["out"][way] = np.tensordot(states[way], error, ((0, 1), (0, 1)))
        of_output = error @ weights["out"][way].T
        state = [weights[f"{gate}_state"][way].T for gate in _GATES]
        of_bytes = np.zeros((3, *of_output.shape), np.float32)
        down = np.zeros(of_output.shape[1:], np.float32)
        for step in reversed(range(len(read))):
            update, reset, past, new = kept[way][step]
            h = states[way][step - 1] if step else np.zeros_like(down)
            down += of_output[step]
            at_new = down * (1 - update) * (1 - new * new)
            at_update = down * (h - new) * update * (1 - update)
            at_reset = at_new * past * reset * (1 - reset)
            of_bytes[:, step] = at_update, at_reset, at_new
            at_past = at_new * reset
            for gate, change in zip(_GATES, (at_update, at_reset, at_past)):
                result[f"{gate}_state"][way] += h.T @ change
            down = down * update + at_update @ state[0] + at_reset @ state[1] + at_past @ state[2]
        seen, places = np.unique(read, return_inverse=True)
        chosen = (places.reshape(-1) == np.arange(len(seen))[:, None]).astype(np.float32)
        for gate, change in zip(_GATES, of_bytes):
            result[f"{gate}_byte"][way, seen] = chosen @ change.reshape(-1, STATES)
    return float(loss), result


def fit(texts: list[bytes], languages: list[str], seed: int = 5) -> LanguageModel:
    """A model fitted by Adam on windows of the texts; the same texts and seed give the same model."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    weights = new_weights(len(names), random)
    if not texts:
        return LanguageModel(names, weights)
    labels = np.searchsorted(names, languages)
    data = np.frombuffer(b"".join(text + b" " * WINDOW for text in texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, STEPS + 1):
        chosen = random.integers(len(texts), size=BATCH)
        at = begins[chosen] + (random.random(BATCH) * np.maximum(sizes[chosen] - WINDOW + 1, 1)).astype(int)
        _, changes = gradients(weights, data[at + np.arange(WINDOW)[:, None]], labels[chosen])
        rate = RATE * (1 - step / (STEPS + 1))
        for name, change in changes.items():
            mean[name] += 0.1 * (change - mean[name])
            square[name] += 0.01 * (change * change - square[name])
            weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(names, weights)


def language_scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; texts lie side by side in `data`, empty ones score 0."""
    sizes = np.diff(offsets)
    chunks = -(-sizes // CHUNK)
    text = np.repeat(np.arange(len(sizes)), chunks)
    begins = offsets[text] + (np.arange(len(text)) - (np.cumsum(chunks) - chunks)[text]) * CHUNK
    span = np.arange(-WARM, CHUNK + WARM)[:, None]
    result = np.zeros((len(sizes), len(model.languages)))
    for i in range(0, len(text), BESIDE):
        owner = text[i : i + BESIDE]
        at = begins[i : i + BESIDE] + span
        inside = (at >= offsets[owner]) & (at < offsets[owner + 1])
        read = np.where(inside, data[np.clip(at, 0, len(data) - 1)], np.uint8(32))
        forwards = _read(model.weights, 0, read[: CHUNK + WARM])[WARM:]
        backwards = _read(model.weights, 1, read[: WARM - 1 : -1])[WARM:][::-1]
        found = _probabilities(model.weights, forwards, backwards)
        np.add.at(result, owner, np.einsum("tbk,tb->bk", found, inside[WARM:-WARM].astype(np.float32)))
    return result / np.maximum(sizes, 1)[:, None]


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Learns `lang` from `text`, for rows that have both.

    The MOST_LANGUAGES most frequent languages are learned, each from about
    PER_LANGUAGE distinct texts (all, if there are fewer) that a hash of the
    text chooses; of each, SAMPLE_CHARS characters from a place that the hash
    gives. Without such rows the model knows no language.
    """
    known = documents.where(F.col("lang").isNotNull() & _has_letter("text"))
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES)
    place = F.xxhash64("text")
    chosen = known.join(F.broadcast(counts), "lang").where(F.pmod(place, F.lit(1 << 30)) / (1 << 30) * F.col("n") < PER_LANGUAGE)
    begin = F.pmod(place, F.greatest(F.char_length("text") - SAMPLE_CHARS + 1, F.lit(1))) + 1
    cut = F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS))
    rows = sorted(chosen.select("lang", cut.alias("text")).distinct().collect())
    return fit([row.text.encode() for row in rows], [row.lang for row in rows])


def _named(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores = [], []
        for _, data, offsets in text_slabs(batch.column(batch.num_columns - 1)):
            found = language_scores(model, data, offsets)
            names += [model.languages[i] for i in found.argmax(axis=1)]
            scores.append(found.max(axis=1))
        columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "lang_score"])


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with lang_pred and lang_score, the likeliest learned language of `text` and its probability.

    Only the text is an input. NULL texts, texts without a letter, and all texts
    where the model knows no language get UNKNOWN with score 0. Existing columns
    of these two names are replaced.
    """
    prepare_workers(documents.sparkSession)
    kept = documents.drop("lang_pred", "lang_score")
    if not model.languages:
        return kept.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("lang_score", F.lit(0.0))
    schema = kept.schema.add("lang_pred", "string").add("lang_score", "double")
    # Texts without a letter go to the workers as NULL and come back to be named here.
    read = kept.withColumn("_read_text", F.when(_has_letter("text"), F.col("text").cast("string")))
    named = read.mapInArrow(partial(_named, model=model), schema)
    known = F.col("lang_score") > 0
    return named.withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN))
