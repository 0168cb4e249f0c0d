"""Text quality by votes of the nearest labelled documents.

A document is a bag of terms: hashed letter trigrams, trigrams of character
classes (letter, capital, digit, space, marks) and immediately repeated words.
The labelled sample gives the terms' weights and, by a singular value
decomposition, a latent space of few dimensions.  Its labelled vectors go to
every task, which takes exact cosines of all its documents with all of them in
blocks and lets the nearest ones vote, weighed by similarity.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.documents import bounded_sample, map_batches

LETTERS = 2048  # hashed trigrams
#: Marks by class: pause and stop, shout, table, other; letters, capitals, digits and spaces come first.
MARKS = (b".,;:?'\"-()", b"!", b"|")
SHAPES = 8 ** 3
TERMS = LETTERS + SHAPES + 2


def _classes() -> np.ndarray:
    kind = np.full(256, 7, np.uint32)
    for n, marks in enumerate(MARKS):
        kind[list(marks)] = 4 + n
    for n, (a, b) in enumerate([(97, 123), (65, 91), (48, 58)]):
        kind[a:b] = n
    kind[128:] = 0
    kind[[9, 10, 11, 12, 13, 32]] = 3
    return kind


CLASSES = _classes()


def count_terms(text: bytes) -> np.ndarray:
    """Damped counts of a text's terms; the last two say how much it repeats itself."""
    out = np.zeros(TERMS, np.float32)
    codes = np.frombuffer(text, np.uint8)
    for i in range(0, max(0, len(codes) - 2), 1 << 20):
        part = codes[i:i + (1 << 20) + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761) >> np.uint32(21)
        out[:LETTERS] += np.bincount(mixed, minlength=LETTERS)
        kind = CLASSES[part]
        out[LETTERS:-2] += np.bincount(kind[:-2] * 64 + kind[1:-1] * 8 + kind[2:], minlength=SHAPES)
    np.log1p(out, out=out)
    words = text.split()
    again = min(1.0, 2 * sum(map(eq, words, words[1:])) / max(1, len(words)))
    out[-2:] = again, np.sqrt(1 - again * again)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _balanced(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weigh the terms and give letters, shapes and repetition the same say."""
    terms = terms * weights
    return np.concatenate([_unit(terms[:, :LETTERS]), _unit(terms[:, LETTERS:-2]), terms[:, -2:]], axis=1)


class Neighbours(NamedTuple):
    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest vectors, weighed by similarity."""
        near = _unit(_balanced(terms, self.weights) @ self.space) @ self.vectors.T
        k = min(self.nearest, near.shape[1])
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** 4
        return (votes * self.labels[best]).sum(1) / votes.sum(1)


def fit(labelled: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", dimensions: int = 48,
        nearest: int = 15) -> Neighbours | None:
    """Learn the latent space and keep the labelled vectors; None without labelled rows.

    ``labelled`` must be a bounded sample: its term counts come to the driver.
    """
    counted = map_batches(labelled.where(F.col(label_col).isNotNull()), {"id": id_col, "label": label_col}, text_col,
                          lambda: lambda texts: [[count_terms(t).astype(np.float16).tobytes() for t in texts]], "terms binary")
    rows = sorted(((r.id is None, r.id, r.label, r.terms) for r in counted.toLocalIterator()), key=lambda r: (r[0], r[1] or 0, r[3]))
    if not rows:
        return None
    terms = np.stack([np.frombuffer(r[3], np.float16) for r in rows]).astype(np.float32)
    weights = np.log((len(rows) + 1) / ((terms > 0).sum(0) + 1)).astype(np.float32) + 0.1
    weights[-2:] = 1
    terms = _balanced(terms, weights)
    # The leading right singular vectors, by subspace iteration.
    space = np.random.default_rng(0).standard_normal((TERMS, min(dimensions, len(rows)))).astype(np.float32)
    for _ in range(6):
        space, _ = np.linalg.qr(terms.T @ (terms @ space))
    return Neighbours(weights, space, _unit(terms @ space), np.array([float(r[2]) for r in rows], np.float32), nearest)


def classify_quality(docs: DataFrame, labelled: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                     text_col: str = "text", max_labelled: int = 4096) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) for every row.

    ``labelled`` has id and label; at most ``max_labelled`` of its rows, chosen
    by hash, are learnt from.  Only texts enter a score.  A NULL text counts as
    empty; repeated rows get the same score; without any label every score is
    0.5.  An empty table gives no rows.
    """
    known = bounded_sample(labelled.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label")),
                           max_labelled, id_col).withColumnRenamed(id_col, "_id")
    docs = docs.select(id_col, text_col)  # other columns may have any name
    sample = docs.join(F.broadcast(known), docs[id_col] == known["_id"]).select(
        F.col("_id"), F.col("_label"), F.col(text_col).alias("_text"))
    model = fit(sample, "_label", "_id", "_text")

    def make():
        if model is None:
            return lambda texts: [[0.5] * len(texts)]
        return lambda texts: [model.score(np.stack([count_terms(t) for t in texts])).astype(float)]

    return map_batches(docs, {"doc_id": id_col}, text_col, make, "score double")
