"""Tenant-name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def case_collisions(tenants: DataFrame) -> DataFrame:
    """Lower-cased names shared by two or more distinct tenants.

    Such tenants share lower-cased clean and delivery paths.
    """
    return (tenants.select("tenant").where(F.col("tenant").isNotNull()).distinct()
            .groupBy(F.lower("tenant").alias("lower_name"))
            .agg(F.array_sort(F.collect_list("tenant")).alias("tenants"))
            .withColumn("n", F.size("tenants").cast("int"))
            .where(F.col("n") >= 2))
