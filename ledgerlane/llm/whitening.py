"""Embedding whitening: principal components scaled to unit variance, with MLlib's BlockMatrix.

Entries are first rounded down to steps of 1/256, so sums over them are exact.  The model is
fitted on the distinct vectors, so copies carry no extra weight:

1. Their centred rows are numbered and dealt into distributed blocks.
2. The transposed matrix times itself is the scatter matrix, small enough for a local
   eigendecomposition.
3. All rows, as another block matrix, are multiplied by the whitening matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.session import bounded_broadcast, store
from ledgerlane.sources.tables import read_table

STEPS = 256
COMPONENTS = 4
ROWS_PER_BLOCK = 1024
# Rows of the matrix that one task multiplies, in bytes.
TASK_BYTES = 32 << 20
# Components with less than this share of the variance have no direction of their own.
LEAST_SHARE = 1e-12
SCHEMA = ("{id} {kind}, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def usable(vector: str) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(
        F.abs(c.cast("double")) < float("inf"), F.lit(False)))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` and add ``index``, their number from 0, without moving any of them."""
    rows = store(rows.select("*", F.monotonically_increasing_id().alias("_at"),
                             F.spark_partition_id().alias("_part")), name)
    parts = rows.groupBy("_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                     - F.col("_first")).alias("_shift"))
    return rows.join(bounded_broadcast(offsets), "_part").withColumn(
        "index", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def centred_blocks(rows: DataFrame, means: list[float], n: int) -> BlockMatrix:
    """The block matrix of ``rows`` (``index``, ``x``) less ``means``."""
    centred = F.zip_with("x", F.lit(means), lambda a, m: a - m)
    vectors = rows.select("index", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n, len(means))
    return matrix.toBlockMatrix(ROWS_PER_BLOCK, len(means))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix, as a local array.

    The product has a single block, and PySpark's ``multiply`` would send all rows to the
    one task that owns it.  The JVM method can split the shared dimension, so each task
    multiplies its share of the rows and only the small products are summed up.
    """
    size = matrix.numCols()
    splits = 1 + matrix.numRows() * size * 8 // TASK_BYTES
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Project every usable vector on the strongest components, with unit variance in each.

    Returns one row per vector and component, numbered from 1 by falling variance:

    * ``n``: distinct vectors that the model was fitted on.
    * ``deviation``: squared distance from the mean times n squared, in exact steps; null
      where it does not fit a long.
    * ``whitened``: the projection; null for a component without variance, as when all
      vectors are equal.
    * ``explained``: the component's share of the variance; null without any.
    * ``identity_error``: greatest absolute entry by which the covariance of ``whitened``
      over the distinct vectors differs from the identity.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out.
    All others must have one length, else the call fails.  Repeated rows, and rows that share
    an id or have none, each get their own result.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    steps = F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS))
    rows = numbered(vectors.where(usable(vector_col)).select(
        F.col(id_col).alias("id"), steps.alias("x")), "stepped-vectors")
    kind = vectors.schema[id_col].dataType.simpleString()
    shortest, size, total = rows.agg(F.min(F.size("x")), F.max(F.size("x")), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], SCHEMA.format(id=f"`{id_col}`", kind=kind))
    if shortest != size:
        raise ValueError(f"vectors have {shortest} to {size} entries; they need one length")
    # Copies are counted out within each map task before anything is shuffled.
    distinct = numbered(rows.groupBy("x").agg(F.min("index").alias("first")), "distinct-vectors")
    n, *sums = distinct.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(size)]).first()
    means = [s / n for s in sums]
    covariance = scatter(centred_blocks(distinct, means, n)) / n
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    values, directions, trace = values[order], directions[:, order], float(np.trace(covariance))
    flat = values <= LEAST_SHARE * trace
    scaled = np.where(flat, 0.0, directions / np.sqrt(np.where(flat, 1.0, values)))

    whitening = spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(size, len(order), scaled.flatten(order="F")))])
    projected = centred_blocks(rows, means, total).multiply(
        BlockMatrix(whitening, size, len(order), size, len(order)))
    whitened = store(projected.toIndexedRowMatrix().rows.map(
        lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, w array<double>"),
        "whitened-vectors")

    fitted = whitened.join(distinct.select(F.col("first").alias("index")), "index", "left_semi")
    live = [i for i in range(len(order)) if not flat[i]]
    w = [F.col("w")[i] for i in range(len(order))]
    sums_of = [F.avg(w[i]) for i in live] + [F.avg(w[i] * w[j]) for i in live for j in live]
    error = None
    if live:
        found = np.array(fitted.agg(*sums_of).first())
        mean, squares = found[:len(live)], found[len(live):].reshape(len(live), -1)
        error = float(np.abs(squares - np.outer(mean, mean) - np.eye(len(live))).max())

    # n squared times the squared distance, from two exact sums per row.
    exact = [F.lit(s).cast("long") for s in sums]
    square = F.aggregate("x", F.lit(0).cast("long"), lambda t, a: t + a * a)
    along = F.aggregate(F.zip_with("x", F.array(*exact), lambda a, s: a * s),
                        F.lit(0).cast("long"), lambda t, a: t + a)
    whole = "decimal(19,0)"
    inner = (F.lit(n).cast(whole) * square.cast(whole) - 2 * along.cast(whole)).cast(whole)
    deviation = F.lit(n).cast(whole) * inner + F.lit(
        str(sum(s * s for s in sums))).cast("decimal(38,0)")
    parts = F.array(*[F.struct(
        F.lit(i + 1).alias("component"),
        (F.lit(None) if flat[i] else w[i]).cast("double").alias("whitened"),
        F.lit(float(values[i]) / trace if trace > 0 else None).cast("double").alias("explained"))
        for i in range(len(order))])
    return (rows.select("index", "id", deviation.try_cast("long").alias("deviation"))
            .join(whitened, "index").select("id", "deviation", F.explode(parts).alias("part"))
            .select(F.col("id").alias(id_col), "part.component", F.lit(n).cast("long").alias("n"),
                    "deviation", "part.whitened", "part.explained",
                    F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings and return their four strongest components."""
    return whiten(read_table(spark, root, "embeddings"))
