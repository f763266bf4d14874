"""Packing tokenised documents into fixed-length training sequences.

A document is its token ids followed by one end id. Overlong documents are
first cut into full windows; what remains of each document is placed by best
fit, longest first: a segment tree over remaining capacities finds the tightest
open window. Packing runs where the documents are read, over at most
BLOCK_TOKENS tokens at a time, so there is no shuffle, memory is bounded, and a
task that runs again gives the same sequences.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.workers import prepare_workers

BLOCK_TOKENS = 2_000_000

# The pre-tokenisation pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE tokenizer file (JSON) whose ids follow the order of its merges."""
    # Such files write printable Latin-1 bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(vocabulary: bytes, text: str) -> list[int]:
    """The ids of `text`. The slower reading of the file serves texts with white space too long for the fast encoder."""
    try:
        return _encoder(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return _plain_encoder(vocabulary).encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _plain_encoder(vocabulary: bytes) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_buffer(vocabulary)


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.size
        while node:
            self.filled[node] += by
            node //= 2

    def add(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (window, capacity) with the least capacity of at least `need`."""
        node = need + self.size
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._change(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece, placed longest first, and the number of windows."""
    tree, windows = OpenWindows(capacity), 0
    places, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = windows, capacity
            windows += 1
        window, room = found
        places[i], offsets[i] = window, capacity - room
        if room > lengths[i]:
            tree.add(window, room - lengths[i])
    return places, offsets, windows


def _packed(batches: Iterator[pa.RecordBatch], vocabulary, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    base = TaskContext.get().partitionId() << 36
    pieces: list[tuple] = []
    tokens = 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal base, pieces, tokens
        places, offsets, windows = best_fit([len(p[2]) // 4 for p in pieces], capacity)
        for i in range(0, len(pieces), 5000):
            part = pieces[i : i + 5000]
            yield pa.record_batch(
                [
                    pa.array([p[0] for p in part], pa.int64()),
                    pa.array([p[1] for p in part], pa.int64()),
                    pa.array([len(p[2]) // 4 for p in part], pa.int64()),
                    pa.array([p[2] for p in part], pa.binary()),
                    pa.array([p[3] for p in part], pa.int64()),
                    pa.array([base + w for w in places[i : i + 5000]], pa.int64()),
                    pa.array(offsets[i : i + 5000], pa.int64()),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
        base, pieces, tokens = base + windows, [], 0

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids = np.array([*token_ids(vocabulary.value, text.as_py() or ""), end_id], "<u4")
            for start in range(0, len(ids), capacity):
                pieces.append((doc_id.as_py(), start, ids[start : start + capacity].tobytes(), len(ids)))
            tokens += len(ids)
            if tokens >= BLOCK_TOKENS:
                yield from flush()
    if pieces:
        yield from flush()


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    `documents` has doc_id and text; other columns are ignored. `tokenizer_path`
    names a byte-level BPE tokenizer file that the Spark driver can read. `ids`
    holds the piece's token ids as little-endian unsigned 32-bit numbers;
    doc_tokens counts the whole document with its end id. Offsets in a sequence
    are gapless from 0, and no sequence exceeds `capacity`. A NULL or empty text
    is one piece with the end id alone; a text that spells one of the file's added
    tokens gets that token's id; a repeated or NULL doc_id is packed row
    by row; an empty table gives no rows.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    with open(tokenizer_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_packed, vocabulary=vocabulary, capacity=capacity, end_id=end_id), PIECES)
