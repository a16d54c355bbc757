"""Text quality by logistic regression over hashed word n-grams.

The model is trained by follow-the-regularised-leader (FTRL-proximal) updates
and a text's score is one sparse dot product.  Words count as such and by
their shape (which kinds of characters they hold), singly and in pairs; a word
that repeats the one before it counts as a repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.text import SPACE, add_from_text, mixed, text_slices, tidy, word_hashes

BITS = 18
#: Labelled texts that the model is fitted on, at most: those whose doc_id has the smallest hash.
TRAINING_ROWS = 12_000
#: The learner passes over its rows until it has made this many updates, at least three times.
UPDATES = 30_000
#: FTRL-proximal settings: step size, its damping, L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02

#: One bit per kind of character: capitals, small letters, digits, bytes beyond ASCII, and each punctuation mark.
_KINDS = np.zeros(256, np.uint64)
for _b in range(256):
    if not SPACE[_b]:
        _c = chr(_b)
        _KINDS[_b] = 1 << (0 if 65 <= _b < 91 else 1 if 97 <= _b < 123 else 2 if 48 <= _b < 58 else 3 if _b > 127 else 4 + _b % 60)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features (four per word: word, pair, shape, pair of shapes) and each text's first word."""
    words, first, at = word_hashes(data, offsets)
    if not len(words):
        return np.empty((0, 4), np.uint32), first
    shapes = mixed(np.bitwise_or.reduceat(_KINDS[data[at[0] :]], at - at[0]))
    before, shape_before = np.roll(words, 1), np.roll(shapes, 1)
    opening = first[:-1][np.diff(first) > 0]
    before[opening] = shape_before[opening] = 1
    pairs = np.where(before == words, np.uint64(2), before * np.uint64(3) + words)
    views = np.stack([words, pairs, shapes + np.uint64(4), shape_before * np.uint64(5) + shapes], axis=1)
    return (mixed(views) >> np.uint64(64 - BITS)).astype(np.uint32), first


def _scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    margins = np.full(len(texts), weights[-1], np.float64)
    for row, data, offsets in text_slices(texts):
        features, first = _features(data, offsets)
        full = np.flatnonzero(np.diff(first))
        if len(full):
            margins[row + full] += np.add.reduceat(weights[features].sum(axis=1, dtype=np.float64), first[full]) / np.diff(first)[full]
    return 1 / (1 + np.exp(-margins))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as distinct features and their shares."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            features, first = _features(data, offsets)
            found = [np.unique(features[a:b], return_counts=True) for a, b in zip(first, first[1:])]
            yield pa.record_batch(
                {
                    "place": batch.column("place").slice(row, len(found)),
                    "quality": batch.column("quality").slice(row, len(found)),
                    "at": pa.array([f.tobytes() for f, _ in found], pa.binary()),
                    "share": pa.array([(n / max(n.sum() / 4, 1)).astype(np.float32).tobytes() for _, n in found], pa.binary()),
                }
            )


def _follow_the_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One FTRL-proximal learner over the given examples; the last weight is the intercept."""
    rows = [
        (np.append(np.frombuffer(at, np.uint32), 1 << BITS), np.append(np.frombuffer(share, np.float32), 1), label)
        for batch in batches
        for at, share, label in zip(batch.column("at").to_pylist(), batch.column("share").to_pylist(), batch.column("quality").to_pylist())
    ]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(max(3, UPDATES // max(len(rows), 1))):
        for at, share, label in rows:
            w = weights(at)
            slope = (1 / (1 + np.exp(-(w @ share))) - label) * share
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    yield pa.record_batch({"weights": pa.array([weights(slice(None)).astype(np.float32).tobytes()], pa.binary())})


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``rows`` labelled texts; returns the weights.

    ``labels(doc_id, quality)`` marks texts of ``docs`` with 1 (good) or 0.
    Labels that are null or without text, and null doc_ids, are left out.  Without any
    label every weight is 0 and every score 0.5.
    """
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id", "quality")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    examples = texts.mapInArrow(tidy(_examples), "place long, quality int, at binary, share binary")
    learned = examples.repartition(1).sortWithinPartitions("place", "at").mapInArrow(tidy(_follow_the_leader), "weights binary")
    found = learned.first()
    return np.frombuffer(found.weights, np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, keep_text: bool = True) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher: better) to every row of ``docs``, from its whole text.

    A text without words, or null, gets the score of the intercept alone.  A
    column named ``quality_score`` is replaced; others stay.
    """
    return add_from_text(docs, "quality_score double", lambda texts: {"quality_score": pa.array(_scores(weights, texts))}, keep_text)
