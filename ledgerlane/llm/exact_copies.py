"""Exact deduplication: a Bloom filter finds the rows that may have a copy.

Texts are equal when they are identical after deleting all ASCII white space.

1. The first pass sends only two small numbers per document: the bits that its
   hash sets.  Bits that more than one document sets form the filter.
2. The second pass looks both bits up in the broadcast filter.  A row whose bits
   are not both there has no copy and passes straight through.  Only the other
   rows are shuffled and grouped by their full SHA-256.

A false positive costs a shuffled row, never a wrong answer.  The filter has at
least 16 bits per document however many there are: beyond ``PART_BITS`` (32 MB) the
rows are split by their hash, and each part has a filter of its own, so the share of
rows that shuffle does not grow.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.session import scratch_path, store
from ledgerlane.sources.tables import read_table

BITS_PER_ROW = 16
PART_BITS = 1 << 28
# Groups of at least this many copies are looked up, not shuffled; at most LARGE_GROUPS are.
LARGE_GROUP = 1000
LARGE_GROUPS = 200_000


def squeezed(text: str) -> Column:
    """The text without blanks, tabs, line breaks and other ASCII white space."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")),
                            r"[\x20\x09-\x0D]+", "")


def _bits(key: str, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(size)) + 1 for i in (1, 2)]


def repeated_bits(keys: DataFrame, key: str, size: int) -> DataFrame:
    """Build the filter of all bits that more than one row of ``keys`` sets.

    Returns (``bucket``, ``bitmap``) rows of a filter of ``size`` bits.
    """
    bits = keys.select(F.explode(F.array(*_bits(key, size))).alias("bit"))
    shared = bits.groupBy("bit").agg(F.count("*").alias("n")).where("n > 1")
    return shared.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))


def with_suspicion(rows: DataFrame, key: str, filter_: DataFrame, size: int,
                   out: str = "_suspect") -> DataFrame:
    """Add ``out``: false where ``key`` surely occurs in one row only."""
    suspect = F.lit(True)
    for i, bit in enumerate(_bits(key, size)):
        side = filter_.select(F.col("bucket").alias(f"_b{i}"), F.col("bitmap").alias(f"_m{i}"))
        rows = rows.withColumn(f"_p{i}", bit).join(
            F.broadcast(side), F.bitmap_bucket_number(f"_p{i}") == F.col(f"_b{i}"), "left")
        at = F.bitmap_bit_position(f"_p{i}")
        byte = F.conv(F.hex(F.substring(f"_m{i}", F.floor(at / 8).cast("int") + 1, F.lit(1))),
                      16, 10).cast("int")
        hit = F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1
        suspect = suspect & F.coalesce(hit, F.lit(False))
    return rows.withColumn(out, suspect).drop(*[f"_{c}{i}" for c in "bmp" for i in (0, 1)])


def find_suspects(rows: DataFrame, key: str, total: int) -> DataFrame:
    """Add ``_suspect`` to ``total`` rows: false where ``key`` surely occurs only once.

    Rows of more than one filter's size are written once, split by their hash, so that
    each filter meets only its own part.
    """
    parts = max(1, -(-total * BITS_PER_ROW // PART_BITS))
    size = 1 << 15
    while size * parts < total * BITS_PER_ROW:
        size *= 2
    if parts == 1:
        return with_suspicion(rows, key, repeated_bits(rows, key, size), size, "_suspect")
    split = rows.withColumn("_part", F.pmod(F.xxhash64(key, F.lit(0)), F.lit(parts)).cast("int"))
    path = scratch_path(rows.sparkSession, "hash-parts")
    split.write.partitionBy("_part").parquet(path)
    split = rows.sparkSession.read.schema(split.schema).parquet(path)
    marked = []
    for i in range(parts):
        part = split.where(F.col("_part") == i).select(*rows.columns)
        marked.append(with_suspicion(part, key, repeated_bits(part, key, size), size, "_suspect"))
    return reduce(DataFrame.union, marked)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per document with the copy that stays.

    Columns: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space).  The row with the most
    characters stays, then the smallest id; null ids come last.  A null text
    counts as empty, and empty texts are copies of each other.  Rows that
    repeat the id of the row that stays are all marked as kept.
    """
    prints = store(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        F.sha2(squeezed(text_col), 256).alias("sha")), "fingerprints")
    total = prints.count()
    rows = find_suspects(prints, "sha", total)
    alone = rows.where("NOT _suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    again = rows.where("_suspect")
    groups = store(again.groupBy("sha").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("chars"), F.isnull("id").alias("none"), "id"))
        .alias("first")), "copy-groups")
    # Few groups can be large, so every task can hold those; no other one fills a task.
    large = F.col("group_size") >= max(LARGE_GROUP, total // LARGE_GROUPS)
    crowds = F.broadcast(groups.where(large))
    found = ("id", F.col("first.id").alias("keep_id"), "group_size", "sha")
    copies = again.join(crowds, "sha").select(*found).union(
        again.join(crowds.select("sha"), "sha", "left_anti")
        .join(groups.where(~large), "sha").select(*found))
    return alone.union(copies).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one whole row of each group of equal texts, with all its columns.

    The same row stays as in ``mark_copies``, and exactly one even where ids
    repeat.  Copies are thinned out within each map task before they shuffle.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select(whole, F.col(id_col).alias("_id"), F.length(text_col).alias("_chars"),
                       F.xxhash64(squeezed(text_col)).alias("_key"))
    rows = find_suspects(rows, "_key", docs.count())
    order = F.struct(-F.coalesce("_chars", F.lit(0)), F.isnull("_id"), "_id")
    first = (rows.where("_suspect")
             .groupBy(F.sha2(squeezed(f"_row.`{text_col}`"), 256).alias("_sha"))
             .agg(F.min_by("_row", order).alias("_row")))
    return rows.where("NOT _suspect").select("_row.*").union(first.select("_row.*"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Find every group of equal texts among all documents and the row that stays."""
    return mark_copies(read_table(spark, root, "documents"))
