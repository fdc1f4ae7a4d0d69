"""Reporting tables against their reference SQL, and merges in any order."""

import pytest
from pyspark.sql import functions as F

from ledgerlane.operators import orders as OR
from ledgerlane.operators import transactions as TX
from ledgerlane.plans import marts as J
from ledgerlane.plans.cleaning import load_raw
from ledgerlane.sources import versioned
from tests.oracle import assert_matches_sql


def test_order_files_merge_in_any_order_and_repeatedly(spark, root, con, workdir):
    raw = load_raw(spark, root)
    late = raw.where("landed_at >= '2024-03-20'")
    early = raw.where("landed_at < '2024-03-20'")
    for part in (late, early, late):
        J.merge_order_files(spark, workdir, part)
    book = versioned.read_current(spark, workdir, OR.BOOK_SCHEMA)
    assert_matches_sql(OR.current_orders(book), J.MERGE_ORDER_BOOK_SQL, con)


def test_a_busy_customers_snapshots_are_never_gathered(spark):
    day = F.timestamp_seconds(F.col("id") * 86_400).cast("timestamp_ntz")
    customers = spark.range(10, 3000, 10).select(
        F.lit(1).alias("customer_id"), F.lit("t").alias("tenant"), day.alias("extracted_at"),
        F.col("id").cast("string").alias("name"), F.lit("IT").alias("country"))
    txns = spark.range(4000).select(
        F.col("id").alias("ID"), F.lit("t").alias("tenant"), F.when(F.col("id") != 77, day)
        .alias("doc_date"), F.when(F.col("id") != 88, 1).alias("customer_id"))
    found = TX.with_snapshots(txns, customers)
    assert "collect_" not in found._jdf.queryExecution().toString()
    got = {r.ID: r.s and int(r.s.name) for r in found.collect()}
    want = {i: min(max(i // 10 * 10, 10), 2990) for i in range(4000)}
    assert got == want | {77: 10, 88: None}
