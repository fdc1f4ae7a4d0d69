"""Archiving new landing-file versions as the object listing streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.operators.objects import current_objects
from ledgerlane.operators.transfer import copy_objects
from ledgerlane.sources.objects import OpenVersion
from ledgerlane.sources.tables import read_table
from ledgerlane.streaming.runner import new_run_folders, read_sink, read_stream, sink_batches

ARCHIVE_SCHEMA = "version_id string, key string, dest_key string, etag string"


def version_routes(versions: DataFrame) -> DataFrame:
    """Landing-file versions with their hourly raw-history destination.

    The hour is that of the version's own ``modified`` time, so a version
    always maps to the same destination however the stream is split.
    """
    return (versions
            .where(~F.col("is_delete_marker") & (K.segment("key", 2) == K.LANDING_ZONE)
                   & ~K.is_folder_marker("key"))
            .select("version_id", "key",
                    K.raw_history_key(K.first_segment("key"),
                                      F.date_format("modified", "yyyy_MM_dd_HH"),
                                      K.basename("key")).alias("dest_key"),
                    "etag"))


def archive_new_versions_stream(spark: SparkSession, root: str, store_root: str | None = None,
                                max_files_per_trigger: int | None = None,
                                folders: tuple[str, str] | None = None,
                                open_version: OpenVersion | None = None) -> DataFrame:
    """Archive each new landing-file version once; returns every archived version.

    With ``store_root`` the bytes are copied; the routes are recorded per micro-batch
    either way.  ``open_version`` reads each version's own bytes, so none is missed.
    Versions of one hour share a destination: the newest of a micro-batch is written last,
    and a versioned store keeps the others behind it.

    Without ``open_version`` only current bytes can be read, so a version that
    was replaced or deleted before its turn gets a failed outcome, and the stream goes
    on.  Any other failed copy fails the batch, which is retried from the checkpoint.
    """
    sink, ckpt = folders or new_run_folders(spark, "archive-versions")
    src = read_stream(spark, root, "object_inventory",
                      max_files_per_trigger=max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> DataFrame:
        routes = version_routes(batch)
        if store_root is not None and open_version is not None:
            order = F.struct("modified", "version_id")
            newest = (routes.join(batch.select("version_id", "modified"), "version_id")
                      .groupBy("dest_key").agg(F.max_by("version_id", order).alias("version_id")))
            for turn, how in enumerate(("left_anti", "left_semi")):
                copy_objects(routes.join(newest, "version_id", how), store_root, action="archive",
                             record_missing=True, open_version=open_version).write.mode("overwrite").parquet(
                    f"{sink}-outcomes/batch_id={batch_id}/turn={turn}")
        elif store_root is not None:
            live = current_objects(read_table(spark, root, "object_inventory"))
            copied = copy_objects(routes.join(live, "version_id", "left_semi"), store_root,
                                  action="archive", on_error="raise", record_missing=True)
            replaced = routes.join(live, "version_id", "left_anti").selectExpr(
                "key", "dest_key", "'archive' AS action", "false AS ok", "int(null) AS status",
                "bigint(null) AS bytes", "'replaced or deleted before it was archived' AS error")
            copied.unionByName(replaced).write.mode("overwrite").parquet(
                f"{sink}-outcomes/batch_id={batch_id}")
        return routes

    sink_batches(src, sink, ckpt, process=each)
    return read_sink(spark, sink, ARCHIVE_SCHEMA)


# Reference SQL (DuckDB).
ARCHIVE_NEW_VERSIONS_STREAM_SQL = r"""
SELECT version_id, key,
       split_part(key, '/', 1) || '/historical_raw_data/' || strftime(modified, '%Y_%m_%d_%H')
       || '/' || regexp_extract(key, '[^/]*$') AS dest_key, etag
FROM object_inventory
WHERE NOT is_delete_marker AND split_part(key, '/', 2) = 'raw_data' AND NOT ends_with(key, '/')"""
