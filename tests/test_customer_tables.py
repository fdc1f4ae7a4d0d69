"""Merged customer tables do not depend on the order or repetition of snapshots."""

import os

from pyspark.sql import functions as F

from ledgerlane.plans import erp as J
from ledgerlane.sources import versioned


def _snapshots(spark, root):
    cm = J.read_table(spark, root, "customer_master")
    times = [r[0] for r in cm.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    return cm, times


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_upsert_any_order_and_repeats(spark, root, workdir):
    cm, times = _snapshots(spark, root)
    want = _rows(J.customer_current_upsert(spark, root))
    forward, backward = os.path.join(workdir, "fwd"), os.path.join(workdir, "bwd")
    halves = [times[: len(times) // 2], times[len(times) // 2:]]
    for part in halves:
        J.upsert_customer_snapshots(spark, forward, cm.where(F.col("extracted_at").isin(part)))
    for part in reversed(halves):
        J.upsert_customer_snapshots(spark, backward, cm.where(F.col("extracted_at").isin(part)))
    J.upsert_customer_snapshots(spark, backward, cm.where(F.col("extracted_at").isin(halves[0])))
    assert _rows(versioned.read_current(spark, forward, J.CUSTOMER_SCHEMA)) == want
    assert _rows(versioned.read_current(spark, backward, J.CUSTOMER_SCHEMA)) == want
    assert versioned.versions_of(backward) == [1, 2, 3]


def test_history_merge_is_idempotent(spark, root, workdir):
    cm, times = _snapshots(spark, root)
    want = _rows(J.customer_history_intervals(spark, root))
    target = os.path.join(workdir, "hist")
    halves = [times[: len(times) // 2], times[len(times) // 2:]]
    for part in halves + halves[:1]:
        J.merge_customer_history(spark, target, cm.where(F.col("extracted_at").isin(part)))
    assert _rows(versioned.read_current(spark, target, J.HISTORY_SCHEMA)) == want


def test_late_snapshot_splits_a_run_in_the_history(spark, root, workdir):
    cm, _ = _snapshots(spark, root)
    one = cm.limit(1).drop("extracted_at", "city")
    at = lambda day, city: one.selectExpr("*", f"timestamp_ntz '2024-01-0{day}' AS extracted_at",
                                          f"'{city}' AS city")
    for part in (at(1, "Rome").unionByName(at(3, "Rome")), at(2, "Turin")):
        J.merge_customer_history(spark, workdir, part)
    rows = versioned.read_current(spark, workdir, J.HISTORY_SCHEMA).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.city, r.is_current) for r in rows] == [
        (1, "Rome", False), (2, "Turin", False), (3, "Rome", True)]
