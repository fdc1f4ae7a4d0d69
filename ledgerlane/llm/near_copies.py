"""Near-duplicate documents by fast similarity sketching and exact verification.

A document is the set of its distinct five-word shingles.  Two documents are
linked when their sets share at least ``similarity`` of their union, and a
group is everything that links reach.

1. Each set is sketched by rounds of hashed bin placement: in each round a new
   hash function puts every shingle into one bin, and a bin keeps the least
   value of the first round that reached it.  After as many rounds as bins,
   round k puts everything into bin k, so every bin fills.  Long sets are done
   after a few rounds.
2. Runs of bins (bands) are hashed; documents that share a band are candidates.
   With 45 bands of 5 bins, a pair of similarity 0.75 is missed about five
   times in a million, and groups are usually tied by many pairs.
3. The candidates' whole texts meet in one task per candidate group, where the
   full sets are compared.  Rare shingles come first: two sets that are similar
   enough must share one among the first quarter, so most pairs are never
   compared, and neither are pairs that are already tied.  A group too large
   for a task is cut into blocks, and every pair of blocks gets a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.words import U64, WordHasher, chunks, distinct, mix, shingles
from ledgerlane.operators.components import connected_components
from ledgerlane.session import store
from ledgerlane.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 45, 5
# Shingles of a candidate group that one block holds.
BLOCK_SHINGLES = 1_000_000


def sketch(values: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """Sketch each row's set: an array (rows, bins) that holds no empty bin.

    The share of equal bins of two rows estimates the Jaccard similarity of
    their sets.  Rows without values keep the greatest value in all bins.
    """
    rows = len(bounds) - 1
    empty = U64(0xFFFFFFFFFFFFFFFF)
    out = np.full(rows * bins, empty, U64)
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    for turn in range(2 * bins):
        if not len(values):
            break
        h = mix(values + U64((0x9E3779B97F4A7C15 * (turn + 1)) % (1 << 64)))
        bin_ = ((h >> U64(32)) * U64(bins) >> U64(32)).astype(np.int64) \
            if turn < bins else turn - bins
        at = owner * bins + bin_
        free = out[at] == empty
        np.minimum.at(out, at[free], (h[free] & U64(0xFFFFFFFF)) | U64(turn << 32))
        left = np.unique(owner)
        unfilled = np.zeros(rows, bool)
        unfilled[left] = (out.reshape(rows, bins)[left] == empty).any(axis=1)
        keep = unfilled[owner]
        if not keep.all():
            values, owner = values[keep], owner[keep]
    return out.reshape(rows, bins)


def band_keys(sketches: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One 64-bit key per row and band."""
    salts = mix(np.arange(1, bands * width + 1, dtype=U64))
    return mix(mix(sketches + salts).reshape(len(sketches), bands, width).sum(axis=2))


def _signatures(bands: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in chunks(batches, "text"):
            sets, bounds = distinct(*shingles(*hasher(part.column("text")), SHINGLE_WORDS))
            sizes = np.diff(bounds)
            keys = band_keys(sketch(sets, bounds, bands * width), bands, width)
            totals = np.concatenate([[U64(0)], np.cumsum(sets)])
            mixed = np.concatenate([[U64(0)], np.cumsum(mix(sets + U64(77)))])
            some = np.where(sizes > 0, bands, 0)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(sizes.astype(np.int64)),
                pa.array((totals[bounds[1:]] - totals[bounds[:-1]]).view(np.int64)),
                pa.array((mixed[bounds[1:]] - mixed[bounds[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(some)]).astype(np.int32),
                    pa.array(keys[sizes > 0].ravel().view(np.int64)))],
                names=["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def tie_similar(sets: np.ndarray, bounds: np.ndarray, similarity: float) -> np.ndarray:
    """Label the rows so that two share a label iff links between full sets join them.

    ``sets`` holds each row's distinct values between ``bounds``.  A label is
    the position of one row of the group.
    """
    rows = len(bounds) - 1
    sizes = np.diff(bounds)
    label = np.arange(rows)
    if not len(sets):
        return label
    _, token, count = np.unique(sets, return_inverse=True, return_counts=True)
    # Number the values from rare to frequent; those of one row only come first.
    place = np.empty(len(count), np.int64)
    place[np.argsort(count, kind="stable")] = np.arange(len(count))
    alone = int((count == 1).sum())
    owner = np.repeat(np.arange(rows), sizes)
    rank = place[token]
    order = np.lexsort((rank, owner))
    rank = rank[order]
    # At least ceil(similarity * size) values must be shared, so one of the others + 1 is.
    need = np.ceil(similarity * sizes - 1e-9).astype(np.int64)
    prefix = (np.arange(len(rank)) - bounds[owner]) < (sizes - need + 1)[owner]
    shared = rank >= alone
    head = prefix & shared
    by_value = np.argsort(rank[head], kind="stable")
    post_rank, post_row = rank[head][by_value], owner[head][by_value]
    values, rows_of = rank[shared], owner[shared]
    cut = np.searchsorted(rows_of, np.arange(rows + 1))
    head_rank, head_rows = rank[head], owner[head]
    head_cut = np.searchsorted(head_rows, np.arange(rows + 1))
    lows = np.searchsorted(post_rank, head_rank, "left")
    # Postings hold ascending rows; only earlier rows are looked up, so a pair meets once.
    highs = np.searchsorted(post_rank * rows + post_row, head_rank * rows + head_rows, "left")
    members: dict[int, list[int]] = {}
    mark = np.zeros(len(count), bool)

    def join(x: int, y: int) -> None:
        x, y = label[x], label[y]
        if x != y:
            a, b = members.pop(x, [x]), members.pop(y, [y])
            if len(a) < len(b):
                a, b, x = b, a, y
            label[b] = x
            a.extend(b)
            members[x] = a

    busy = np.unique(head_rows[highs > lows])
    for row in busy:
        own = slice(head_cut[row], head_cut[row + 1])
        found = np.concatenate([post_row[a:b] for a, b in zip(lows[own], highs[own]) if b > a])
        others, hits = np.unique(found, return_counts=True)
        fit = np.minimum(sizes[others], sizes[row]) >= similarity * np.maximum(
            sizes[others], sizes[row]) - 1e-9
        others = others[fit][np.argsort(-hits[fit], kind="stable")]
        mark[values[cut[row]:cut[row + 1]]] = True
        batch = 8
        while len(others):
            some, others = others[:batch], others[batch:]
            lengths = cut[some + 1] - cut[some]
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(cut[some] - ends + lengths, lengths)
            both = np.add.reduceat(mark[values[at]].astype(np.int64), ends - lengths)
            union = sizes[some] + sizes[row] - both
            for other in some[both >= similarity * union - 1e-9]:
                join(row, other)
            others = others[label[others] != label[row]]
            batch *= 4
        mark[values[cut[row]:cut[row + 1]]] = False
    return label


def _verify(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()

        def links(ids: list, parts: list, sizes: list) -> pa.RecordBatch:
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            label = tie_similar(np.concatenate(parts), bounds, similarity)
            ids_ = np.concatenate(ids)
            far = label != np.arange(len(label))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids_[far]), pa.array(ids_[label[far]])], names=["a", "b"])

        ids, parts, sizes, held, last = [], [], [], 0, None
        for part in chunks(batches, "text"):
            task = part.column("task").to_numpy(zero_copy_only=False)
            sets, bounds = distinct(*shingles(*hasher(part.column("text")), SHINGLE_WORDS))
            id_ = part.column("id").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
            for a, b in zip(edges[:-1], edges[1:]):
                if held > BLOCK_SHINGLES and task[a] != last:
                    yield links(ids, parts, sizes)
                    ids, parts, sizes, held = [], [], [], 0
                last = task[a]
                ids.append(id_[a:b])
                parts.append(sets[bounds[a]:bounds[b]])
                sizes.append(np.diff(bounds[a:b + 1]))
                held += bounds[b] - bounds[a]
        if ids:
            yield links(ids, parts, sizes)
    return run


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similarity: float = 0.75, bands: int = BANDS,
                     band_bins: int = BAND_BINS) -> DataFrame:
    """Return one row per document: ``id_col``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that links reach, the document itself
    included.  Ids are whole numbers.  Rows that share an id are one document
    with several texts.  Empty and null texts have no shingles and link with
    nothing; a null id has no component and links with nothing.  Copies of a
    set are tied by its 128-bit hash, so only one text of each is compared.
    """
    if not 0.5 <= similarity <= 1:
        raise ValueError("similarity must lie between 0.5 and 1")
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    signatures = store(texts.mapInArrow(
        _signatures(bands, band_bins),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    live = signatures.where("id IS NOT NULL AND n_shingles > 0")
    same = live.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("id").alias("first"), F.count("*").alias("n"))
    copies = (live.select("id", "set_a", "set_b", "n_shingles")
              .join(same.where("n > 1"), ["set_a", "set_b", "n_shingles"])
              .select(F.col("id").alias("a"), F.col("first").alias("b")))
    # One row per distinct set stands for its copies.
    single = store(live.join(same.select("set_a", "set_b", "n_shingles", F.col("first").alias("id")),
                             ["set_a", "set_b", "n_shingles", "id"])
                   .dropDuplicates(["set_a", "set_b", "n_shingles"])
                   .select("id", "n_shingles", "bands"), "sets")
    keys = single.select("id", F.explode("bands").alias("key"))
    hubs = (keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("top"))
            .where("hub < top").select("key", "hub"))
    groups = connected_components(keys.join(hubs, "key").select("id", "hub").distinct(),
                                  "id", "hub")
    weights = (groups.join(single, groups.vertex == single.id)
               .groupBy("component").agg(F.sum("n_shingles").alias("weight")))
    blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    tasks = (groups.join(weights.select("component", blocks.alias("blocks")), "component")
             .select(F.col("vertex").alias("id"), "component", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("id", F.xxhash64("component", F.least("own", "other"),
                                      F.greatest("own", "other")).alias("task")))
    meeting = texts.join(tasks, "id").repartition("task").sortWithinPartitions("task")
    found = meeting.mapInArrow(_verify(similarity), "a long, b long")
    parts = connected_components(found.union(copies))
    return (signatures.select("id", "n_shingles")
            .join(parts, signatures.id == parts.vertex, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similarity: float = 0.75) -> DataFrame:
    """Keep one document of each group, the one with the smallest id.

    All columns and all rows of a kept id stay; rows without an id stay.
    """
    found = link_near_copies(docs, id_col, text_col, similarity)
    dropped = found.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the near copies among all documents; ``kept`` marks each group's first."""
    found = link_near_copies(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
