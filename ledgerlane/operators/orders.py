"""The order book: the current state of every job order over repeated full extracts.

A book holds one entry per tenant and order, taken from the newest file that names
the order, and one entry without an order id per tenant that records the tenant's
newest file.  Entries merge by the newest file, in any order and any number of times.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.operators import cleaning as C
from ledgerlane.operators.transactions import finite

BOOK_SCHEMA = ("tenant string, IDCOMMESSA string, source_file string, landed_at timestamp_ntz, "
               "lines bigint, order_value double, quoted_total double, "
               "first_landed_at timestamp_ntz")
_ENTRY = ("landed_at", "source_file", "lines", "order_value", "quoted_total")


def merge_entries(book: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep each order's entry of the newest file, and the time of its oldest file."""
    return (book.unionByName(entries).groupBy("tenant", "IDCOMMESSA")
            .agg(F.max(F.struct(*_ENTRY)).alias("e"),
                 F.min("first_landed_at").alias("first_landed_at"))
            .select("tenant", "IDCOMMESSA", "e.source_file", "e.landed_at", "e.lines",
                    "e.order_value", "e.quoted_total", "first_landed_at"))


def file_entries(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Entries of whole landed files: clean lines summed per file and order.

    ``raw`` carries row identity and ``tenant``.  A line read twice counts once.
    """
    lines = (C.clean_financials(raw, run_ts, first_row_scope="file",
                                keep=("tenant", "source_file", "line_no", "landed_at"))
             .where(F.col("IDCOMMESSA").isNotNull())
             .dropDuplicates(["source_file", "line_no"]))
    orders = (lines.withColumn("v", F.col("VALORE_ORDINE").cast("double"))
              .withColumn("q", F.col("TOTALE_PREVENTIVO_COMMERCIALE").cast("double"))
              .groupBy("tenant", "IDCOMMESSA", "source_file", "landed_at")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(finite("v")).alias("order_value"),
                   F.sum(finite("q")).alias("quoted_total")))
    files = raw.select("tenant", F.lit(None).cast("string").alias("IDCOMMESSA"), "source_file",
                       "landed_at", F.lit(0).cast("long").alias("lines"),
                       F.lit(None).cast("double").alias("order_value"),
                       F.lit(None).cast("double").alias("quoted_total"))
    return orders.unionByName(files).withColumn("first_landed_at", F.col("landed_at"))


def current_orders(book: DataFrame) -> DataFrame:
    """The orders of a book; ``in_latest`` says whether the tenant's newest file holds the order."""
    newest = book.where(F.col("IDCOMMESSA").isNull()).select(
        "tenant", F.col("source_file").alias("newest_file"))
    return (book.where(F.col("IDCOMMESSA").isNotNull()).join(newest, "tenant")
            .withColumn("in_latest", F.col("source_file") == F.col("newest_file"))
            .drop("newest_file"))
