"""Routing of landing files to the raw-history snapshot and to staging.

A routing plan is a DataFrame of ``(key, dest_key, ...)`` rows built with
column expressions only; it has no side effects.  Copies are carried out
separately by :mod:`ledgerlane.operators.transfer`.  Because only the base
name of a file is kept, two sources can map to one destination; the plan
reports such collisions and, by the greatest-key rule, copies only the
greatest source key (code point order) to each destination.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K

HISTORY = "history"
CATALOG = "catalog"


def archive_routes(tenant_files: DataFrame, run_ts: datetime) -> DataFrame:
    """All (source, destination) pairs of the hourly raw-history snapshot."""
    hour = K.hour_label(run_ts)
    return tenant_files.select(
        "key", "tenant", "size", "etag",
        K.raw_history_key("tenant", F.lit(hour), K.basename("key")).alias("dest_key"))


def stage_routes(tenant_files: DataFrame, strip_part: bool = False) -> DataFrame:
    """All (source, destination) pairs of staging by table name.

    ``strip_part`` stages every part of a multi-file extract into one table.
    """
    base = K.basename("key")
    table = K.table_name(base, strip_part)
    return tenant_files.select(
        "key", "tenant", "size", "etag", table.alias("table_name"),
        K.catalog_key("tenant", table, base).alias("dest_key"))


def greatest_source_wins(routes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per dest_key: the route whose source key is greatest.

    A partially aggregated max over a struct led by the key, so a destination
    that many sources share costs one row per map task.
    """
    payload = ["key", *extra]
    agg = routes.groupBy("dest_key").agg(F.max(F.struct(*payload)).alias("w"))
    return agg.select(*[F.col(f"w.{c}").alias(c) for c in payload], "dest_key")


def collisions(routes: DataFrame, zone: str) -> DataFrame:
    """Destinations reached by two or more distinct source keys."""
    return (routes.groupBy("dest_key")
            .agg(F.array_sort(F.collect_set("key")).alias("source_keys"))
            .where(F.size("source_keys") >= 2)
            .select(F.lit(zone).alias("zone"), "dest_key",
                    F.size("source_keys").cast("int").alias("n_sources"), "source_keys"))
