"""Text quality by hashed n-grams and follow-the-regularised-leader regression.

The features of a text are its word n-grams and the n-grams of word shapes (runs of
letters, digits and signs), hashed into a fixed number of slots.  Labelled texts train
a logistic regression: every task updates the shared state row by row over its own
texts, and the states are averaged after each pass.  A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.labelled import fold, labelled_texts
from ledgerlane.llm.words import U64, WordHasher, chunks, mix, text_bytes
from ledgerlane.session import store
from ledgerlane.sources.tables import read_table

# Labelled texts that training reads at most, the tasks that share them, and passes.
TRAINING_ROWS = 20_000
TRAINING_TASKS = 8
PASSES = 4
SLOTS = 1 << 18
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1


class TextFeatures:
    """Sparse feature vectors of a text column: slots, values and row bounds."""

    def __init__(self) -> None:
        self.words = WordHasher()
        self.shapes = WordHasher(fold_case=False)
        kind = np.arange(256, dtype=np.uint8)
        kind[97:123] = kind[128:] = ord("a")
        kind[65:91], kind[48:58] = ord("A"), ord("0")
        self.kind = kind

    def _shapes(self, column: pa.Array) -> np.ndarray:
        """A hash per word of its runs of character kinds, such as ``Aa.``"""
        data, bounds = text_bytes(column)
        kind = self.kind[data]
        keep = np.ones(len(kind), bool)
        keep[1:] = (kind[1:] != kind[:-1]) | self.words.space[kind[1:]]
        keep[bounds[:-1][np.diff(bounds) > 0]] = True
        at = np.concatenate([[0], np.cumsum(keep)])
        starts, ends = self.shapes.spans(kind[keep], at[bounds])
        return self.shapes.hash_spans(kind[keep], starts, ends)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, bounds = self.words(column)
        shapes = self._shapes(column)
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(len(sizes)), sizes)
        # Words back to back in one text; the first of a text has none before it.
        second = np.flatnonzero(row[1:] == row[:-1]) + 1
        again = words[second] == words[second - 1]
        grams = [(words, row), (shapes + U64(1), row),
                 (words[second] + mix(words[second - 1]), row[second]),
                 (shapes[second] + mix(shapes[second - 1]), row[second]),
                 (np.where(again, U64(3), U64(4)), row[second])]
        slots = np.concatenate([mix(h + U64(i)) % U64(SLOTS) for i, (h, _) in enumerate(grams)])
        rows = np.concatenate([r for _, r in grams])
        keys, counts = np.unique(rows.astype(np.int64) * SLOTS + slots.astype(np.int64),
                                 return_counts=True)
        rows = keys // SLOTS
        values = counts / np.maximum(sizes, 1)[rows] * 4
        return keys % SLOTS, values, np.searchsorted(rows, np.arange(len(sizes) + 1))


def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The regression weights that a state of gradient sums stands for."""
    return np.where(np.abs(z) <= L1, 0.0,
                    -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = TextFeatures()
    for part in chunks(batches, "text"):
        slots, values, bounds = features(part.column("text"))
        cuts = bounds.astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.ListArray.from_arrays(cuts, pa.array(slots)),
             pa.ListArray.from_arrays(cuts, pa.array(values))], names=["label", "slots", "values"])


def train(texts: DataFrame, passes: int = PASSES) -> np.ndarray:
    """Train on (``text``, ``label``) rows; returns one weight per slot and the intercept.

    The state has a fixed size, and ``TRAINING_TASKS`` copies of it at most meet
    on the driver after a pass.  Without rows all weights are 0.
    """
    rows = store(texts.mapInArrow(_features, "label int, slots array<long>, values array<double>")
                 .repartition(TRAINING_TASKS), "features")
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    spark = texts.sparkSession

    for turn in range(passes):
        shared = spark.sparkContext.broadcast((z, n))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            z, n = (a.copy() for a in shared.value)
            seen = 0
            for batch in batches:
                for label, slots, values in zip(*(batch.column(i) for i in range(3))):
                    at = np.append(slots.values.to_numpy(), SLOTS)
                    x = np.append(values.values.to_numpy(), 1.0)
                    w = weights_of(z[at], n[at])
                    g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label.as_py()) * x
                    step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
                    z[at] += g - step * w
                    n[at] += g * g
                    seen += 1
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([seen]), pa.array([z.tobytes()]), pa.array([n.tobytes()])],
                    names=["seen", "z", "n"])

        states = rows.coalesce(TRAINING_TASKS).mapInArrow(
            run, "seen long, z binary, n binary").collect()
        if not states:
            break
        share = np.array([s["seen"] for s in states]) / sum(s["seen"] for s in states)
        z = sum(p * np.frombuffer(s["z"]) for p, s in zip(share, states))
        n = sum(p * np.frombuffer(s["n"]) for p, s in zip(share, states))
    return weights_of(z, n)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Return (``id_col``, ``score``) for every text; null reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, w = TextFeatures(), shared.value
        for part in chunks(batches, "text"):
            slots, values, bounds = features(part.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(w[slots] * values)])
            margin = sums[bounds[1:]] - sums[bounds[:-1]] + w[-1]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))],
                names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def learn_quality(docs: DataFrame, labels: DataFrame, allowed: Column,
                  max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on the quality labels of allowed documents."""
    return train(labelled_texts(docs, labels, "quality", allowed, max_rows))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; the labels of one fold in four are never learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 4) == 2
    scores = score_quality(docs, learn_quality(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
