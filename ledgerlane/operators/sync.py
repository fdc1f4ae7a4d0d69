"""Bringing a copy of a keyed table up to date by transferring changed key ranges only.

Both sides are digested per range of keys.  Ranges with equal digests are left alone; of the
others the source's rows are read, compared and written in place of the copy's.  The copy
lies in folders of neighbouring keys, and a folder without a change is not written.  Digests
may cover fewer keys than a folder does, so small ranges need no folders of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.session import bounded_broadcast, store

SPAN = "key_range"
STEP = "key_step"
# Keys in one folder.
WIDTH = 1 << 20


def span(key: str, width: int) -> Column:
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def range_digests(rows: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Row count and content digest per range, whatever the order of the rows.

    Two 64-bit sums of row hashes with different seeds.  Nulls are hashed as such, since
    Spark's hash skips them and would miss a value that moved to the next column.
    """
    fields = [c for name in columns for c in (F.col(f"`{name}`"), F.isnull(f"`{name}`"))]
    sums = [F.bit_xor(F.xxhash64(F.lit(seed), *fields)).alias(f"h{seed}") for seed in (1, 2)]
    return rows.groupBy(SPAN, STEP).agg(F.count("*").alias("n"), *sums).select(
        SPAN, STEP, F.struct("n", "h1", "h2").alias(out))


def write_copy(rows: DataFrame, path: str, key: str, width: int = WIDTH) -> None:
    """Write ``rows`` as a copy at ``path``, replacing only the folders that they touch."""
    (rows.withColumn(SPAN, span(key, width)).hint("rebalance", SPAN)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SPAN).parquet(path))


def read_copy(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {SPAN} long").parquet(path)


def sync_copy(source: DataFrame, path: str, key: str, width: int = WIDTH,
              step: int | None = None) -> DataFrame:
    """Make the copy at ``path`` equal to ``source``; returns the rows that changed.

    ``key`` is unique and never null.  One row per changed key, with the row as it was
    (``old``) and as it is (``new``) and ``change``: ``insert``, ``delete`` or ``update``.
    Texts are compared exactly; two nulls are equal, as are two NaN.  ``width`` must be the
    one that the copy was written with.  Ranges of ``step`` keys are compared and transferred
    (``width``, if not given); the other rows of a changed folder come from the copy itself.  A
    run that breaks off leaves each folder old or new, and the next run finishes the work.
    """
    spark, columns = source.sparkSession, source.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    ranges = span(key, step or width)
    source = source.withColumns({SPAN: span(key, width), STEP: ranges})
    copy = read_copy(spark, path, schema).withColumn(STEP, ranges)
    differ = store(
        range_digests(source, columns, "theirs").join(
            range_digests(copy, columns, "ours"), [SPAN, STEP], "full")
        .where(~F.col("theirs").eqNullSafe(F.col("ours"))).select(SPAN, STEP),
        "changed-ranges")
    changed = bounded_broadcast(differ)
    new = store(source.join(changed, [SPAN, STEP], "left_semi"), "new-rows")
    whole = F.struct(*[F.col(f"`{c}`") for c in columns])
    old = copy.join(changed, [SPAN, STEP], "left_semi").select(F.col(key).alias("_key"), whole.alias("old"))
    change = (F.when(F.isnull("old"), "insert").when(F.isnull("new"), "delete")
              .otherwise("update").alias("change"))
    changes = store(new.select(F.col(key).alias("_key"), whole.alias("new"))
                    .join(old, "_key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
                    .select(F.col("_key").alias(key), change, "old", "new"), "changes")
    folders = bounded_broadcast(differ.select(SPAN).distinct())
    rows = new
    if step not in (None, width):
        kept = copy.join(folders, SPAN, "left_semi").join(changed, [SPAN, STEP], "left_anti")
        rows = store(new.unionByName(kept), "new-folders")
    if not rows.isEmpty():
        write_copy(rows.select(*columns), path, key, width)
    # A write replaces no folder that gets no rows.
    for row in folders.join(rows.select(SPAN).distinct(), SPAN, "left_anti").collect():
        new.limit(0).select(*columns).write.mode("overwrite").parquet(f"{path}/{SPAN}={row[SPAN]}")
    return changes
