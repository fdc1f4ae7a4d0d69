"""Ordered prefix aggregates without a single-partition window.

A running count or running maximum over a whole ordered table (or over one
tenant that holds a large share of it) would put every row into one sorted
window partition.  Here the order column is cut into blocks of bounded width:
a partially aggregated total per block is turned into a per-block offset over
the small table of blocks, and only the rows of one block share a window
partition.  No partition ever holds more than one block of one group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.session import bounded_broadcast, checkpoint_root

# Width of an order-column block (for request ids: ids per block).
DEFAULT_BLOCK = 1 << 20


def prefix_aggregate(df: DataFrame, partition_by: Sequence[str], order_col: str,
                     value: Column, how: str, out: str,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = aggregate of ``value`` over the same partition's rows with a
    strictly smaller ``order_col`` (which must be unique within a partition).

    ``how`` is ``sum`` (NULL-free, 0 when nothing precedes) or ``max`` (NULL
    when nothing precedes).
    """
    if how not in ("sum", "max"):
        raise ValueError(how)
    agg = F.sum if how == "sum" else F.max
    parts = list(partition_by)
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    data = df.withColumn("_blk", blk).withColumn("_val", value)

    totals = data.groupBy(*parts, "_blk").agg(agg("_val").alias("_tot"))
    before_blocks = (Window.partitionBy(*parts) if parts else Window) \
        .orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_blk", agg("_tot").over(before_blocks).alias("_off"))

    within = Window.partitionBy(*parts, "_blk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    data = data.withColumn("_in", agg("_val").over(within))
    data = data.join(bounded_broadcast(offsets), [*parts, "_blk"], "left")
    if how == "sum":
        res = F.coalesce("_off", F.lit(0)) + F.coalesce("_in", F.lit(0))
    else:
        res = F.greatest("_off", "_in")
    return data.withColumn(out, res).drop("_blk", "_val", "_in", "_off")


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group by ``order_cols``.

    ``order_cols`` must be unique within a group.  Rows are range-partitioned
    on (group, order) and sorted within each partition, so a group larger
    than a partition simply spans several partitions.  A row's position in
    its partition comes from the partition-local row counter; a small table
    of per-partition group counts turns it into a rank.  No partition holds
    more than its share of rows, whatever the size of a group.  The ranged
    rows are checkpointed, which also cuts the lineage of what follows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    # Range bounds come from sampling, so the partitioned rows are written once
    # to the checkpoint folder; every later read sees the same positions.
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    stats = (ranged.groupBy("_pid", *group_cols)
             .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = (Window.partitionBy(*group_cols) if group_cols else Window) \
        .orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_pid", *group_cols, "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (ranged.join(bounded_broadcast(offsets), ["_pid", *group_cols])
            .withColumn(out, F.col("_pos") - F.col("_first") + F.col("_off") + 1)
            .drop("_pid", "_pos", "_first", "_off"))


def with_previous(ranked: DataFrame, group_cols: Sequence[str], rank_col: str,
                  cols: Sequence[str], prefix: str = "prev_", offset: int = 1) -> DataFrame:
    """Attach the ``cols`` of the row ``offset`` places earlier in the same group.

    ``offset=1`` gives the previous row, ``offset=-1`` the next; NULL where
    there is none.  An equi-join on (group, rank): every join key is unique,
    so the shuffle spreads evenly however large a group is.
    """
    other = ranked.select(*group_cols, (F.col(rank_col) + offset).alias(rank_col),
                          *[F.col(c).alias(prefix + c) for c in cols],
                          F.lit(True).alias(prefix + "_exists"))
    return ranked.join(other, [*group_cols, rank_col], "left")
