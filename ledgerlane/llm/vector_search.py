"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A tree splits its vectors by their distance from one of them, the vantage point, at
the median, and again within both halves.  By the triangle inequality, a half can
hold nothing nearer than the current worst neighbour when the query lies further than
that from the dividing sphere; then it is skipped.  ``reach`` scales the distance in
this test: 1 makes the search exact, less skips more.

Each shard is bounded, so a tree fits in a task; queries are sent to the trees in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.session import store
from ledgerlane.sources.tables import read_table

SHARD_VECTORS = 8192
LEAF_VECTORS = 64
QUERY_BLOCK = 32_768
REACH = 0.6


def usable(vector: str) -> Column:
    """True for vectors that have a direction: finite, complete and not all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree order of the points and each node's radius.

    A node is a range of the order: its first point is the vantage point, then
    come the nearer half and the farther half of the rest.
    """
    order, radius = np.arange(len(points)), np.zeros(len(points))
    open_ = [(0, len(points))]
    while open_:
        a, b = open_.pop()
        if b - a <= LEAF_VECTORS:
            continue
        rest = order[a + 1:b]
        far = np.sqrt(((points[rest] - points[order[a]]) ** 2).sum(axis=1))
        middle = len(rest) // 2
        halves = np.argpartition(far, middle)
        radius[a] = far[halves[middle]]
        order[a + 1:b] = rest[halves]
        open_ += [(a + 1, a + 1 + middle), (a + 1 + middle, b)]
    return order, radius


class Nearest:
    """The k nearest vectors found so far for each query of a block, itself included."""

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self.queries, self.k = queries, k
        self.far = np.full((len(queries), k), np.inf)
        self.near = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Offer points to some queries; returns all the distances."""
        step = max(1, (1 << 19) // max(1, points.size))
        out = np.empty((len(rows), len(ids)))
        for a in range(0, len(rows), step):
            gap = self.queries[rows[a:a + step], None, :] - points[None]
            out[a:a + step] = np.sqrt(np.einsum("qpd,qpd->qp", gap, gap))
        far = np.concatenate([self.far[rows], out], axis=1)
        near = np.concatenate([self.near[rows], np.broadcast_to(ids, out.shape)], axis=1)
        best = np.lexsort((near, far), axis=1)[:, :self.k]
        self.far[rows] = np.take_along_axis(far, best, axis=1)
        self.near[rows] = np.take_along_axis(near, best, axis=1)
        return out

    def search(self, points: np.ndarray, ids: np.ndarray, radius: np.ndarray,
               reach: float) -> None:
        """Search one tree, given in its own order, for all queries at once."""
        def visit(a: int, b: int, rows: np.ndarray) -> None:
            if not len(rows) or a == b:
                return
            if b - a <= LEAF_VECTORS:
                self.offer(rows, points[a:b], ids[a:b])
                return
            away = self.offer(rows, points[a:a + 1], ids[a:a + 1])[:, 0]
            middle = a + 1 + (b - a - 1) // 2
            inside = away < radius[a]
            visit(a + 1, middle, rows[inside])
            visit(middle, b, rows[~inside])
            open_ = np.abs(away - radius[a]) <= reach * self.far[rows, -1]
            visit(middle, b, rows[inside & open_])
            visit(a + 1, middle, rows[~inside & open_])

        visit(0, len(ids), np.arange(len(self.queries)))


def build_index(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Write one tree per shard; vectors of different lengths never share one."""
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    shards = max(1, -(-rows.count() // SHARD_VECTORS))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(group["vector"].to_numpy())
        order, radius = build_tree(points)
        return pd.DataFrame({"size": [points.shape[1]], "ids": [
            group["id"].to_numpy(np.int64)[order].tobytes()],
            "points": [points[order].tobytes()], "radius": [radius.tobytes()]})

    shard = F.pmod(F.xxhash64("id", "vector"), F.lit(shards))
    return store(rows.groupBy(F.size("vector"), shard).applyInPandas(
        build, "size int, ids binary, points binary, radius binary"), "vantage-trees")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, reach: float = REACH,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return each query's ``k`` nearest vectors by Euclidean distance.

    Columns: ``query_id``, ``rank`` (from 1), the id column and ``score`` (the
    distance in double precision).  Ties go to the smaller id, and a row is never
    its own neighbour.  Rows that share an id are separate: each can be a neighbour
    of the others, and each query row gets an answer of its own.  Null, zero, incomplete and non-finite vectors take
    no part on either side; with fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    trees = build_index(vectors, id_col, vector_col)
    asked = queries.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    blocks = -(-asked.count() // QUERY_BLOCK)
    schema = "query long, query_id long, id long, score double"
    found = spark.createDataFrame([], schema)
    for i in range(blocks):
        # A block holds about QUERY_BLOCK queries, whatever their total.
        some = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == i).toArrow()
        ids = some.column("id").to_numpy()
        by_size: dict[int, list[int]] = {}
        rows = some.column("vector").to_pylist()
        for at, row in enumerate(rows):
            by_size.setdefault(len(row), []).append(at)
        block = spark.sparkContext.broadcast(
            {size: (np.array([rows[at] for at in ats]), ids[ats], np.array(ats) + (i << 32))
             for size, ats in by_size.items()})

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            # One more than asked for, since a query also finds itself.
            best = {size: Nearest(points, k + 1) for size, (points, *_) in block.value.items()}
            for batch in batches:
                for size, own, points, radius in zip(*(batch.column(c).to_pylist() for c in (
                        "size", "ids", "points", "radius"))):
                    if size in best:
                        own = np.frombuffer(own, np.int64)
                        best[size].search(np.frombuffer(points).reshape(len(own), size), own,
                                          np.frombuffer(radius), reach)
            for size, one in best.items():
                full = np.isfinite(one.far)
                _, own, number = block.value[size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(x[:, None], full.shape)[full]) for x in (number, own)]
                    + [pa.array(one.near[full]), pa.array(one.far[full])],
                    names=["query", "query_id", "id", "score"])

        found = found.union(trees.mapInArrow(search, schema))
    order = Window.partitionBy("query").orderBy("score", "id")
    itself = (F.col("id") == F.col("query_id")) & (F.col("score") == 0)
    selves = F.sum(itself.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (found.withColumn("_selves", selves)
            .withColumn("rank", F.row_number().over(order) - F.least("_selves", F.lit(1)))
            .where((F.col("rank") <= k) & ~(itself & (F.col("_selves") == 1)))
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Find the ten nearest embeddings of every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
