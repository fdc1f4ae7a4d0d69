"""Language-model scores by a hashed maximum-entropy model.

The probability of a word is that of its class after the words before it, times that
of the word within its class.  Classes are a softmax over hashed features: the word
before, the two words before, and the second and third word before alone (skips).
Inside a class a word has only its own weight, whose best value is its count.

1. All training texts are counted.
2. Frequent words are put into classes by the words that stand before them; the others
   share one class.
3. The softmax weights are learned by distributed gradient updates.  In each round every
   task improves the shared weights on its own share of the texts, and their average by
   tokens is the next start.
4. Texts are scored in sparse numpy batches.  Counts of the most frequent words travel
   with the tasks; those of all others are joined, so the vocabulary may have any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.labelled import fold
from ledgerlane.llm.words import U64, WordHasher, chunks, mix
from ledgerlane.session import store
from ledgerlane.sources.tables import read_table

# Words with classes of their own, words whose counts travel with the tasks.
COMMON_WORDS = 1 << 13
CARRIED_WORDS = 1 << 18
ANCHORS = 64
CLASSES = 32
SLOTS = 1 << 14
ROUNDS = 3
BATCH = 4096
RATE = 0.1
MERGERS = 8
END = U64(0x5851F42D4C957F2D)       # the token after each text's last word


def tokens(hasher: WordHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the texts' bounds."""
    words, bounds = hasher(column)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _merged(parts: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def count_words(texts: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Count every distinct word of ``text``: (``word``, ``n``).

    Tasks count up to ``limit`` distinct words before they pass them on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        parts, counts, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, n = _merged(parts, counts)
            for a in range(0, len(keys), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a:a + (1 << 16)].view(np.int64)), pa.array(n[a:a + (1 << 16)])],
                    names=["word", "n"])

        for part in chunks(batches, "text"):
            keys, n = np.unique(tokens(hasher, part.column("text"))[0], return_counts=True)
            parts.append(keys)
            counts.append(n)
            held += len(keys)
            if held > limit:
                keys, n = _merged(parts, counts)
                parts, counts, held = [keys], [n], len(keys)
                if held > limit // 2:
                    yield from flush()
                    parts, counts, held = [], [], 0
        if parts:
            yield from flush()

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def summed(texts: DataFrame, run: Callable, size: int) -> np.ndarray:
    """Add up the arrays of ``size`` doubles that ``run`` returns for each task.

    Arrays are added as they arrive, first in ``MERGERS`` tasks and then in one, so
    nothing holds them all and a single array reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["value"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([run(batches).tobytes()])], names=["value"])

    kind = "value binary"
    parts = texts.mapInArrow(each, kind).repartition(MERGERS).mapInArrow(add, kind)
    return np.frombuffer(parts.repartition(1).mapInArrow(add, kind).first()["value"])


def group_words(profiles: np.ndarray, classes: int, passes: int = 15) -> np.ndarray:
    """Put rows with alike shares of neighbours into at most ``classes`` classes."""
    seen = profiles.sum(axis=1, keepdims=True)
    points = np.sqrt((profiles + profiles.sum(axis=0) / max(1.0, profiles.sum()))
                     / (seen + 1))
    # Start from rows that lie far apart.
    centres = [points[0]]
    gap = ((points - points[0]) ** 2).sum(axis=1)
    for _ in range(min(classes, len(points)) - 1):
        far = int(np.argmax(gap * np.sqrt(seen[:, 0] + 1)))
        centres.append(points[far])
        gap = np.minimum(gap, ((points - points[far]) ** 2).sum(axis=1))
    centres = np.array(centres)
    for _ in range(passes):
        own = np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        for c in np.unique(own):
            centres[c] = points[own == c].mean(axis=0)
    return own


@dataclass
class Model:
    """Everything a task needs to score texts; all arrays have bounded sizes."""

    total: int                  # training tokens
    distinct: int
    least: int                  # words counted at least so often are carried
    carried: np.ndarray         # their hashes in order
    counts: np.ndarray
    common: np.ndarray          # hashes of the words with classes, in order
    classes: np.ndarray         # their classes
    within: np.ndarray          # log10 of their share of the class
    rare_mass: float            # sum of (count + 1) over all other words, plus 1
    weights: np.ndarray         # (SLOTS, CLASSES)


def _find(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``known``, or its length where a word is missing."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, len(known))


def _before(values: np.ndarray, bounds: np.ndarray, steps: int, start: int) -> np.ndarray:
    """The value ``steps`` places earlier in the same text, or ``start``."""
    out = np.full(len(values), start, values.dtype)
    out[steps:] = values[:-steps] if steps < len(values) else values[:0]
    for k in range(steps):
        at = bounds[:-1] + k
        out[at[at < bounds[1:]]] = start
    return out


def _slots(at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed features (tokens, 4) of every token from the words before it."""
    one, two, three = (_before(at, bounds, k, -1).astype(U64) for k in (1, 2, 3))
    grams = [one, one * U64(0x9E3779B97F4A7C15) + two, two, three]
    return np.stack([mix(g + U64((i + 1) << 40)) % U64(SLOTS) for i, g in enumerate(grams)],
                    axis=1).astype(np.int64)


def _class_chances(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    logits = weights[slots[:, 0]]
    for k in range(1, slots.shape[1]):
        logits = logits + weights[slots[:, k]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(axis=1, keepdims=True)


def _learn_round(texts: DataFrame, common: np.ndarray, classes: np.ndarray,
                 weights: np.ndarray) -> np.ndarray:
    """One round of gradient updates; returns the average of the tasks' weights."""
    shared = texts.sparkSession.sparkContext.broadcast((common, np.append(classes, CLASSES - 1),
                                                        weights))

    def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        common, classes, start = shared.value
        hasher, w, seen = WordHasher(), start.copy(), 0
        past = np.full((SLOTS, 1), 1e-3, np.float32)
        for part in chunks(batches, "text"):
            words, bounds = tokens(hasher, part.column("text"))
            at = _find(common, words)
            slots, target = _slots(at, bounds), classes[at]
            # Neighbouring tokens come from one text, so a batch takes every k-th token.
            step = -(-len(words) // BATCH)
            for k in range(step):
                some, want = slots[k::step], target[k::step]
                error = _class_chances(w, some)
                error[np.arange(len(want)), want] -= 1
                flat = some.ravel()
                order = np.argsort(flat, kind="stable")
                changed, first = np.unique(flat[order], return_index=True)
                slope = np.add.reduceat(error[order // some.shape[1]], first, axis=0)
                past[changed] += (slope ** 2).mean(axis=1, keepdims=True)
                w[changed] -= RATE * slope / np.sqrt(past[changed])
            seen += len(words)
        return np.append(w.ravel() * np.float64(seen), seen)

    total = summed(texts, run, SLOTS * CLASSES + 1)
    if not total[-1]:
        return weights
    return (total[:-1] / total[-1]).reshape(SLOTS, CLASSES).astype(np.float32)


def learn_model(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from all rows of ``text``; also returns the counts of the words not carried."""
    counts = store(count_words(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least, room = 1, distinct
    if distinct > CARRIED_WORDS:
        # One row per distinct count; the rarest words leave first.
        for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy("n").collect():
            room -= row["words"]
            least = row["n"] + 1
            if room <= CARRIED_WORDS:
                break
    carried = counts.where(F.col("n") >= least).toArrow()
    words = carried.column("word").to_numpy().view(U64)
    n = carried.column("n").to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    top = np.lexsort((words, -n))[:COMMON_WORDS]
    anchors = np.sort(words[top[:ANCHORS]])
    top = np.sort(top)
    common, often = words[top], n[top]
    shared = texts.sparkSession.sparkContext.broadcast((common, anchors))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        common, anchors = shared.value
        hasher, out = WordHasher(), np.zeros(len(common) * len(anchors))
        for part in chunks(batches, "text"):
            words, bounds = tokens(hasher, part.column("text"))
            at, anchor = _find(common, words), _find(anchors, words)
            for k in range(1, 5):
                other = _before(anchor, bounds, k, len(anchors))
                both = (at < len(common)) & (other < len(anchors))
                out += np.bincount(at[both] * len(anchors) + other[both], minlength=len(out))
        return out

    size = len(common) * len(anchors)
    classes = np.zeros(0, np.int64)
    if size:
        profiles = summed(texts, neighbours, size).reshape(len(common), len(anchors))
        classes = group_words(profiles, CLASSES - 1)
    mass = np.bincount(classes, often, minlength=CLASSES)
    within = np.log10(often / mass[classes]) if size else np.zeros(0)
    rare_mass = float(total - often.sum() + distinct - len(common) + 1)
    weights = np.zeros((SLOTS, CLASSES), np.float32)
    for turn in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        weights = _learn_round(share, common, classes, weights)
    model = Model(total, distinct, least, words, n, common, classes, within, rare_mass, weights)
    return model, counts.where(F.col("n") < least)


def score_texts(docs: DataFrame, model: Model, others: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Return one row per text with its log10 probabilities.

    Columns: ``id_col``, ``n_tokens``, ``n_known``, ``base_score`` (of single words,
    each count raised by one) and ``score``.  A null text reads as empty and has
    only its end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, hasher = Model(**shared.value), WordHasher()
        logs = np.append(np.log10(m.counts + 1.0), 0.0)
        within = np.append(m.within, -np.log10(m.rare_mass))
        classes = np.append(m.classes, CLASSES - 1)
        for part in chunks(batches, "text"):
            words, bounds = tokens(hasher, part.column("text"))
            at, carried = _find(m.common, words), _find(m.carried, words)
            slots, target = _slots(at, bounds), classes[at]
            own = within[at] + np.where(at == len(m.common), logs[carried], 0.0)
            for a in range(0, len(words), BATCH):
                chance = _class_chances(m.weights, slots[a:a + BATCH])
                own[a:a + BATCH] += np.log10(np.maximum(
                    chance[np.arange(len(chance)), target[a:a + BATCH]], 1e-30))
            known = carried < len(m.carried)
            rest = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("id"), pa.array(np.diff(bounds)),
                 pa.array(np.add.reduceat(known.astype(np.int64), bounds[:-1])),
                 pa.array(np.add.reduceat(logs[carried], bounds[:-1])),
                 pa.array(np.add.reduceat(own, bounds[:-1])),
                 pa.ListArray.from_arrays(rest, pa.array(words[~known].view(np.int64)))],
                names=["row", "id", "n_tokens", "known", "logs", "own", "others"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = store(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text")).mapInArrow(
            run, f"row long, id {kind}, n_tokens long, known long, logs double, own double, "
                 "others array<long>"), "scored-texts")
    more = (rows.select("row", F.explode("others").alias("word")).join(others, "word")
            .groupBy("row").agg(F.count("*").alias("found"),
                                F.sum(F.log10(F.col("n") + 1.0)).alias("found_logs")))
    found_logs = F.coalesce("found_logs", F.lit(0.0))
    every = F.col("n_tokens") * F.log10(F.lit(float(model.total + model.distinct + 1)))
    return rows.drop("others").join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("logs") + found_logs - every).alias("base_score"),
        (F.col("own") + found_logs).alias("score"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of those outside one fold in seven."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 7) == 2
    model, others = learn_model(docs.where(~held_out).select("text"))
    return score_texts(docs, model, others).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
