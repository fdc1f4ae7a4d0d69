"""Mix sources to target weights by systematic sampling of whole documents.

Each source gets a target number of words, and each of its documents the same
expected number of copies: target / source size.  The expected copies are summed
up along the documents of a source, one random offset is added, and a document is
emitted once for every whole number that the sum crosses at it.

Documents are lined up by size.  A source's total then differs from its target by
less than its largest document, whatever the offset.  Of a few random offsets, each
source takes the one that brings it nearest to its target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.session import bounded_broadcast, store
from ledgerlane.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
OFFSETS = 16
SEED = 20240101


def word_count(text: str) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")),
                      F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float],
                 max_copies: float = MAX_COPIES) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``max_copies`` sizes.

    What a full source cannot take is shared anew among the others.
    """
    target = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= max_copies * sizes[i]}
        if not full:
            for i in open_:
                target[i] = unit * weights[i]
            break
        for i in full:
            target[i] = float(max_copies * sizes[i])
            left -= target[i]
        open_ -= full
    return target


def plan_copies(docs: DataFrame, size: Column, source_col: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    Sources are taken in code-point order, null last, and weigh ``weights`` in
    turn.  A source of only empty documents has target 0 and gets no copies.
    The same rows and seed give the same copies.  The totals per source, one
    row each, pass through the driver.  Repeated rows are separate documents.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    sized = docs.select(F.struct(*columns).alias("_row"), F.col(source_col).alias("_source"),
                        F.col(id_col).alias("_id"), size.alias("_size"))
    # Ranges of (source, size) spread a large source over many tasks.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("_source").asc_nulls_last(), F.col("_size"), F.col("_id")]
    lined = store(sized.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_at", F.monotonically_increasing_id()), "lined-up")
    shares = lined.groupBy("_source", "_part").agg(
        F.count("*").alias("_n"), F.min("_at").alias("_first"), F.sum("_size").alias("_words"))
    shares = shares.checkpoint()
    totals = shares.groupBy("_source").agg(F.sum("_words").alias("size")).collect()
    totals.sort(key=lambda r: (r["_source"] is None, str(r["_source"]).encode()))
    turn = [weights[i % len(weights)] for i in range(len(totals))]
    kind = sized.schema["_source"].dataType.simpleString()
    targets = docs.sparkSession.createDataFrame(
        [(r["_source"], r["size"], t) for r, t in
         zip(totals, target_sizes([r["size"] for r in totals], turn, max_copies))],
        f"_name {kind}, source_size long, target double")
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    shares = shares.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    shares = shares.join(F.broadcast(targets), F.col("_source").eqNullSafe(F.col("_name"))).select(
        "_name", F.col("_part").alias("_share"), "_first", "_before", "source_size", "target")
    ranked = lined.join(bounded_broadcast(shares), (F.col("_part") == F.col("_share"))
                        & F.col("_source").eqNullSafe(F.col("_name")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("_at") - F.col("_first") + F.col("_before")

    def copies(offset: Column) -> Column:
        crossed = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
        return F.least(crossed, F.lit(max_copies)).cast("int")

    draw = random.Random(seed)
    offsets = [draw.random() for _ in range(OFFSETS)]
    taken = ranked.groupBy("_source").agg(
        F.first("target").alias("target"),
        *[F.sum(F.col("_size") * copies(F.lit(u))).alias(f"_{i}") for i, u in enumerate(offsets)])
    best = docs.sparkSession.createDataFrame(
        [(r["_source"], min((abs(r[f"_{i}"] - r["target"]), i, u) for i, u in enumerate(offsets))[2])
         for r in taken.collect()], f"_chosen {kind}, _offset double")
    return ranked.join(F.broadcast(best), F.col("_source").eqNullSafe(F.col("_chosen"))).select(
        "_row.*", F.col("_size").alias("size"), "source_size", "target",
        copies(F.col("_offset")).alias("copies"))


def mix_sources(docs: DataFrame, text_col: str = "text", source_col: str = "source",
                id_col: str = "doc_id", weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Return the mix itself: every document as often as it was drawn, in its own columns."""
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                         word_count(text_col).alias("words"))
    plan = plan_copies(marked, F.col("words"), "source", "id", weights)
    return (plan.where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Say for every document how many words the mix of sources takes from it."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", word_count("text").alias("words"))
    plan = plan_copies(docs, F.col("words"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))
