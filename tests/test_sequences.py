"""Skew-free ranks and prefix aggregates equal plain window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlane.operators.sequences import prefix_aggregate, rank_within, with_previous


def _skewed_rows(seed: int, n: int = 3000):
    """Made-up rows: one hot group holds most of them; order keys unique per group."""
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        g = "hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 30)}"
        k = f"k{rnd.randint(0, 10**6):07d}"
        if (g, k) in seen:
            continue
        seen.add((g, k))
        rows.append((g, k, rnd.randint(0, 10**9), rnd.random() < 0.2))
    return rows


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_rank_within_equals_row_number(spark, parts):
    df = spark.createDataFrame(_skewed_rows(parts), "g string, k string, v long, flag boolean")
    got = rank_within(df, ["g"], ["k"], "r", partitions=parts).select("g", "k", "r")
    want = df.select("g", "k", F.row_number().over(Window.partitionBy("g").orderBy("k"))
                     .alias("r"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_with_previous_equals_lag(spark):
    df = spark.createDataFrame(_skewed_rows(5), "g string, k string, v long, flag boolean")
    ranked = rank_within(df, ["g"], ["k"], "r", partitions=5)
    got = with_previous(ranked, ["g"], "r", ["v"]).select("g", "k", "prev_v")
    want = df.select("g", "k", F.lag("v").over(Window.partitionBy("g").orderBy("k"))
                     .alias("prev_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("block", [1, 7, 1000, 1 << 40])
def test_prefix_aggregates_equal_windows(spark, block):
    rows = [(g, i * 3 + (i % 5), v, f) for i, (g, _, v, f) in enumerate(_skewed_rows(block % 97))]
    df = spark.createDataFrame(rows, "g string, o long, v long, flag boolean")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    got = prefix_aggregate(df, ["g"], "o", F.col("flag").cast("long"), "sum", "s", block=block)
    want = df.select("o", F.coalesce(F.sum(F.col("flag").cast("long")).over(w), F.lit(0))
                     .alias("s"))
    assert sorted(map(tuple, got.select("o", "s").collect())) == \
        sorted(map(tuple, want.collect()))
    got = prefix_aggregate(df, [], "o", F.col("v"), "max", "m", block=block)
    want = df.select("o", F.max("v").over(Window.orderBy("o").rowsBetween(
        Window.unboundedPreceding, -1)).alias("m"))
    assert sorted(map(tuple, got.select("o", "m").collect())) == \
        sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("method", ["lookup", "single"])
def test_first_row_methods_agree(spark, method):
    from ledgerlane.operators.cleaning import drop_first_row
    # Made-up lines: file f1 repeats its first line, f0 is smaller and has one line.
    rows = [("T", "f1", 1, "a", 0), ("T", "f1", 1, "a", 1), ("T", "f1", 2, "b", 2),
            ("T", "f0", 5, "c", 3), ("U", "g", 3, "d", 4), ("U", "g", 3, "d", 5)]
    df = spark.createDataFrame(rows, "t string, f string, line long, v string, rid long")
    out = drop_first_row(df, ["t"], ["f", "line"], identity=["rid"], method=method)
    assert sorted(r.rid for r in out.collect()) == [0, 1, 2, 5]
