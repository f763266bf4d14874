"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

A page is cut into blocks of text between block-level tags. Each block has
features from its ancestors' tags, class and id words, and from its text; the
field labels the whole sequence as main text or not, and Viterbi decoding gives
the best labelling. It is trained on labelled pages.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.workers import prepare_workers

# Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|svg|title|iframe|object"
# The rest of a tag: quotes count after an equals sign only. What the page leaves open reaches to its end, so no place is scanned twice.
_REST = r"""(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+(?:>|\Z)"""
# A foreign element that ends in "/>" is empty; on the others the slash means nothing.
_TOKEN = re.compile(
    r"""<svg\b(?:=\s*"[^"]*"|=\s*'[^']*'|/(?!>)|[^>/])*+/>|"""
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b{_REST}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_REST})|<[!?/][^>]*(?:>|\Z)|([^<]+|<)",
    re.I | re.S,
)
# Browsers nest elements no deeper.
_DEPTH = 512
# Elements inside running text; all others begin and end blocks.
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+")

Model = dict[str, float]


def page_blocks(page: str) -> list[tuple[str, list[str]]]:
    """(text, features) of each non-empty block in page order, references decoded and white space single."""
    blocks: list[tuple[str, list[str]]] = []
    # Open elements, each with the features of all elements down to it.
    stack: list[tuple[str, dict[str, None]]] = []
    parts: list[str] = []
    linked, in_link = 0, 0

    def close() -> None:
        nonlocal linked, parts
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            names = list(stack[-1][1]) if stack else []
            size = len(text)
            names.append(f"size{min(6, int(math.log2(size + 1) / 1.5))}")
            names.append(f"linked{min(3, int(4 * linked / size))}")
            names.append("stopped" if text[-1] in ".!?…\"'" else "open")
            if "©" in text or "All rights" in text:
                names.append("copyright")
            blocks.append((text, names))
        parts, linked = [], 0

    for token in _TOKEN.finditer(page):
        text = token[5]
        if text is not None:
            parts.append(text)
            linked += len(text) if in_link else 0
            continue
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if token[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
                in_link = 0
        elif tag not in _VOID and len(stack) < _DEPTH:
            if tag in _SELF_CLOSING and stack and stack[-1][0] == tag:
                stack.pop()
            words = {w.lower() for m in _NAMES.finditer(token[4]) for w in _WORDS.findall(m[1] or m[2] or m[3] or "")}
            own = (f"<{tag}>", *(f".{w}" for w in sorted(words)))
            stack.append((tag, dict.fromkeys(own) if not stack else dict.fromkeys((*stack[-1][1], *own))))
    close()
    return blocks


def _edge(model: Model, a: int, b: int) -> float:
    return model.get(f"{a}{b}", 0.0)


def _score(model: Model, features: Iterable[str]) -> float:
    return model.get("bias", 0.0) + sum(model.get(f, 0.0) for f in features)


def decoded(model: Model, blocks: list[tuple[str, list[str]]]) -> list[bool]:
    """The best labelling of a page's blocks (Viterbi)."""
    back: list[tuple[int, int]] = []
    rest, main = 0.0, 0.0
    edges = [[_edge(model, a, b) for b in (0, 1)] for a in (0, 1)]
    for i, (_, features) in enumerate(blocks):
        score = _score(model, features)
        if i:
            to_rest, to_main = (rest + edges[0][0], main + edges[1][0]), (rest + edges[0][1], main + edges[1][1])
            back.append((int(to_rest[1] > to_rest[0]), int(to_main[1] > to_main[0])))
            rest, main = max(to_rest), max(to_main) + score
        else:
            main = score
    label = int(main > rest)
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return [bool(x) for x in reversed(labels)] if blocks else []


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log(math.exp(a - high) + math.exp(b - high))


def train(pages: list[tuple[list[list[str]], list[int]]], epochs: int = 8, rate: float = 0.15, decay: float = 1e-4, seed: int = 1) -> Model:
    """Weights that maximise the likelihood of the labels, by stochastic gradient steps page by page.

    `pages` holds, per page, the features of each block and its label (1: main text).
    """
    model: Model = {"bias": 0.0}
    order, shuffle = list(range(len(pages))), random.Random(seed)
    for epoch in range(epochs):
        shuffle.shuffle(order)
        step = rate / (1 + epoch)
        for features, labels in (pages[i] for i in order):
            n = len(labels)
            scores = [(0.0, _score(model, f)) for f in features]
            edges = [[_edge(model, a, b) for b in (0, 1)] for a in (0, 1)]
            ahead = [scores[0]]
            for i in range(1, n):
                ahead.append(tuple(scores[i][b] + _log_sum(ahead[-1][0] + edges[0][b], ahead[-1][1] + edges[1][b]) for b in (0, 1)))
            behind = [(0.0, 0.0)]
            for i in range(n - 1, 0, -1):
                behind.append(tuple(_log_sum(*(edges[a][b] + scores[i][b] + behind[-1][b] for b in (0, 1))) for a in (0, 1)))
            behind.reverse()
            total = _log_sum(*ahead[-1])
            for i in range(n):
                error = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
                for f in ("bias", *features[i]):
                    weight = model.get(f, 0.0)
                    model[f] = weight + step * (error - decay * weight)
                if i:
                    for a in (0, 1):
                        for b in (0, 1):
                            likely = math.exp(ahead[i - 1][a] + edges[a][b] + scores[i][b] + behind[i][b] - total)
                            seen = labels[i - 1] == a and labels[i] == b
                            model[f"{a}{b}"] = model.get(f"{a}{b}", 0.0) + step * (seen - likely)
    return model


def train_extractor(labelled: DataFrame, most_pages: int = 1000) -> Model:
    """Learns from `labelled` pages: html, and main, the list of its main-text blocks.

    At most `most_pages` pages are read, in order of a hash of their html.
    """
    rows = labelled.select("html", "main").dropna().orderBy(F.xxhash64("html"), "html").limit(most_pages).toArrow().to_pylist()
    pages = []
    for row in rows:
        blocks, main = page_blocks(row["html"]), {" ".join(m.split()) for m in row["main"]}
        if blocks:
            pages.append(([f for _, f in blocks], [int(t in main) for t, _ in blocks]))
    return train(pages)


def main_text(model: Model, page: str) -> str:
    """The page's main-text blocks, joined by blank lines."""
    blocks = page_blocks(page)
    return "\n\n".join(text for (text, _), main in zip(blocks, decoded(model, blocks)) if main)


def _extracted(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(model, page or "") for page in batch.column(2).to_pylist()]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages`; NULL or empty html gives an empty text."""
    prepare_workers(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(partial(_extracted, model=model), "page_id long, url string, text string, n_chars long")
