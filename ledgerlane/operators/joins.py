"""The join extract and its fan-out check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_prefixed(left: DataFrame, right: DataFrame, key: str = "ID",
                       prefix: str = "b_") -> DataFrame:
    """``left LEFT JOIN right ON key`` with every right column prefixed.

    The right-hand key stays visible (NULL exactly on unmatched rows) and no
    column name appears twice, so the result can be written to any format.
    """
    r = right.select(*[F.col(c).alias(prefix + c) for c in right.columns])
    return left.join(r, left[key] == r[prefix + key], "left")


def fanout_report(extras: DataFrame, details: DataFrame, key: str = "ID") -> DataFrame:
    """Join-partner ids that repeat (multiplying rows) or match nothing."""
    copies = extras.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    known = details.select(key).distinct().withColumn("in_details", F.lit(True))
    return (copies.join(known, key, "left")
            .select(key, "copies", F.coalesce("in_details", F.lit(False)).alias("in_details"))
            .where((F.col("copies") > 1) | ~F.col("in_details")))
