"""A byte-level convolutional quality classifier, trained and applied with numpy.

A text's UTF-8 bytes are embedded; learned filters run over every 4th position,
and their activations are averaged over overlapping chunks of 64 bytes. A second
layer scores each chunk, the maximum over all chunks of the document is taken
per feature, and one logistic unit gives the probability of good quality. The
whole text is read, a slab at a time, so a text of any length costs bounded
memory.

Training reads a bounded sample of labelled documents on the Spark driver. Only
the chunks that hold a maximum receive a gradient, which makes an epoch little
more than one scoring pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shingles import text_slabs
from tickframe.llm.workers import prepare_workers

WIDTH, STRIDE, HALF_CHUNK = 8, 4, 32
EMBEDDED, FILTERS, FEATURES = 6, 16, 24
# Most labelled documents that training reads, and the longest text among them in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 4000, 100_000
EPOCHS, BATCH, RATE = 16, 64, 0.01
# Bytes scored at a time.
SLAB = 1 << 18

Model = dict[str, np.ndarray]


def _new_model(random: np.random.Generator) -> Model:
    def drawn(*shape: int, fan: int) -> np.ndarray:
        return (random.normal(size=shape) * np.sqrt(2 / fan)).astype(np.float32)

    return {
        "bytes": drawn(256, EMBEDDED, fan=2),
        "filters": drawn(WIDTH * EMBEDDED, FILTERS, fan=WIDTH * EMBEDDED),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "features": drawn(FILTERS, FEATURES, fan=FILTERS),
        "feature_bias": np.zeros(FEATURES, np.float32),
        "out": drawn(FEATURES, fan=FEATURES),
        "out_bias": np.full(1, 1.0, np.float32),
    }


def _halves(model: Model, data: np.ndarray) -> np.ndarray:
    """Mean filter activation of each half chunk; `data` has WIDTH extra bytes at its end."""
    embedded = model["bytes"][data].reshape(-1)
    n = (len(data) - WIDTH) // STRIDE
    windows = np.lib.stride_tricks.as_strided(
        embedded, (n, WIDTH * EMBEDDED), (STRIDE * EMBEDDED * embedded.itemsize, embedded.itemsize), writeable=False
    )
    active = np.maximum(windows @ model["filters"] + model["filter_bias"], 0)
    return active.reshape(-1, HALF_CHUNK // STRIDE, FILTERS).mean(axis=1)


def _chunk_features(model: Model, data: np.ndarray) -> np.ndarray:
    halves = _halves(model, data)
    return np.maximum((halves[:-1] + halves[1:]) / 2 @ model["features"] + model["feature_bias"], 0)


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts side by side in whole half chunks with a blank half chunk after each, and where each begins."""
    sizes = [-(-max(len(t), 1) // HALF_CHUNK) + 1 for t in texts]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    data = np.zeros(begins[-1] * HALF_CHUNK + WIDTH, np.uint8)
    for text, begin in zip(texts, begins):
        data[begin * HALF_CHUNK : begin * HALF_CHUNK + len(text)] = np.frombuffer(text, np.uint8)
    return data, begins


def _pooled(model: Model, texts: list[bytes]) -> np.ndarray:
    """The maximum of each feature over all chunks of each text."""
    data, begins = _laid_out(texts)
    features = _chunk_features(model, data)
    # The chunk that starts in the blank half after a text belongs to no text.
    features[begins[1:-1] - 1] = 0
    return np.maximum.reduceat(features, begins[:-1], axis=0)


def _probability(model: Model, pooled: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(pooled @ model["out"] + model["out_bias"], -30, 30).astype(np.float64)))


def scores(model: Model, texts: list[bytes]) -> np.ndarray:
    """The probability of good quality for each text, over its whole length."""
    result = np.zeros((len(texts), FEATURES), np.float32)
    group: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        if len(text) > SLAB:  # half a chunk of overlap, so no chunk is missed
            for start in range(0, len(text), SLAB):
                result[i] = np.maximum(result[i], _pooled(model, [text[start : start + SLAB + HALF_CHUNK + WIDTH]])[0])
            continue
        group.append(i)
        size += len(text)
        if size >= SLAB:
            result[group] = _pooled(model, [texts[j] for j in group])
            group, size = [], 0
    if group:
        result[group] = _pooled(model, [texts[j] for j in group])
    return _probability(model, result)


def _gradients(model: Model, texts: list[bytes], labels: np.ndarray) -> Model:
    """Gradients of the log loss, through the chunks that hold each feature's maximum."""
    data, begins = _laid_out(texts)
    features = _chunk_features(model, data)
    features[begins[1:-1] - 1] = -1
    best = np.stack([features[a : b - 1].argmax(axis=0) + a for a, b in zip(begins[:-1], begins[1:])])
    pooled = np.take_along_axis(features, best, axis=0)
    error = ((_probability(model, pooled) - labels) / len(texts)).astype(np.float32)
    down = error[:, None] * model["out"] * (pooled > 0)

    chunks, where = np.unique(best, return_inverse=True)
    at_feature = np.zeros((len(chunks), FEATURES), np.float32)
    np.add.at(at_feature, (where.reshape(best.shape), np.arange(FEATURES)[None, :]), down)
    steps = 2 * HALF_CHUNK // STRIDE
    places = chunks[:, None] * HALF_CHUNK + np.arange(steps) * STRIDE
    window = data[places[..., None] + np.arange(WIDTH)]
    embedded = model["bytes"][window].reshape(len(chunks), steps, -1)
    active = embedded @ model["filters"] + model["filter_bias"]
    mean = np.maximum(active, 0).mean(axis=1)
    at_filter = (at_feature @ model["features"].T)[:, None, :] / steps * (active > 0)
    at_bytes = np.zeros_like(model["bytes"])
    np.add.at(at_bytes, window.reshape(-1), (at_filter @ model["filters"].T).reshape(-1, EMBEDDED))
    return {
        "bytes": at_bytes,
        "filters": np.einsum("csi,csf->if", embedded, at_filter, optimize=True),
        "filter_bias": at_filter.sum(axis=(0, 1)),
        "features": mean.T @ at_feature,
        "feature_bias": at_feature.sum(axis=0),
        "out": pooled.T @ error,
        "out_bias": error.sum(keepdims=True),
    }


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 5) -> Model:
    """A model fitted by Adam; the same texts and seed give the same model."""
    random = np.random.default_rng(seed)
    model = _new_model(random)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(texts))
        rate = RATE * (1 - epoch / EPOCHS)
        for i in range(0, len(order), BATCH):
            chosen = order[i : i + BATCH]
            step += 1
            for k, g in _gradients(model, [texts[j] for j in chosen], labels[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> Model:
    """Learns `labels.quality` (0 or 1) from the texts of labelled documents that are not held out.

    At most SAMPLE_ROWS documents are read, chosen by a hash of their id; texts
    over SAMPLE_CHARS characters are left out of training (never out of scoring).
    Without labelled documents, the untrained model is returned.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").where(~held_out())
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_ROWS)
    texts = documents.select("doc_id", "text").where(F.char_length("text") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow().to_pydict()
    order = sorted(range(len(rows["doc_id"])), key=lambda i: (rows["doc_id"][i], rows["text"][i], rows["quality"][i]))
    return fit([rows["text"][i].encode() for i in order], np.array([rows["quality"][i] for i in order], np.float64))


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0)]
        for _, data, begins in text_slabs(batch.column(batch.num_columns - 1)):
            found.append(scores(model, [data[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]))
        columns = [*batch.columns[:-1], pa.array(np.concatenate(found), pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "quality_score"])


def with_quality(documents: DataFrame, model: Model) -> DataFrame:
    """`documents` with quality_score, the probability (0 to 1) that a row's text is of good quality.

    Only the text is an input of the score. NULL texts score as empty ones. An
    existing column quality_score is replaced.
    """
    prepare_workers(documents.sparkSession)
    kept = documents.drop("quality_score")
    schema = kept.schema.add("quality_score", "double")
    return kept.withColumn("_scored_text", F.col("text").cast("string")).mapInArrow(partial(_scored, model=model), schema)
