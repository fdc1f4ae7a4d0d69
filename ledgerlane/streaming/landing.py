"""Cleaning landing files straight from the store, every version of each file once.

An extract may overwrite its landing file under the same name.  Each run lists the store,
appends the file versions that no earlier run has seen to a log, and streams the log into
the cleaning job.  The log says what was found and the stream's checkpoint what was done,
so a run may stop at any point: the next one neither skips nor repeats a version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlane.functions import keys as K
from ledgerlane.operators import cleaning as C
from ledgerlane.session import bounded_broadcast
from ledgerlane.sources.csv_dialect import read_extract
from ledgerlane.sources.objects import filesystem, list_objects
from ledgerlane.streaming.cleaning import write_incremental
from ledgerlane.streaming.runner import read_sink, sink_batches

VERSION = ("key", "size", "changed")
LOG_SCHEMA = "key string, size bigint, changed bigint"


def millis(modified: str) -> Column:
    """Milliseconds since 1970 of a UTC time; Spark knows a file's age no finer."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01").cast("timestamp_ntz"), modified)


def log_new_versions(spark: SparkSession, store_root: str, tenants: Sequence[str], file_name: str,
                     log: str) -> None:
    """Append the versions of each tenant's landing files ``file_name`` that are not in ``log``.

    A version is told by its key, size and time of change.  One that was replaced before any
    run listed the store is never seen; a store's own version ids can recover it.
    """
    found = (list_objects(spark, store_root, [f"{t}/{K.LANDING_ZONE}/" for t in tenants])
             .where(K.basename("key") == file_name)
             .select("key", "size", millis("modified").alias("changed")))
    found.join(read_sink(spark, log, LOG_SCHEMA), list(VERSION), "left_anti") \
        .write.mode("append").parquet(log)


def read_versions(versions: DataFrame, store_root: str, columns: Sequence[str]) -> DataFrame:
    """All rows of the files in ``versions``, as text columns and the file's ``key``.

    A file that was replaced or deleted since it was listed gives no rows: its newer
    version is one of the next run.
    """
    spark = versions.sparkSession
    schema = StructType([StructField(c, StringType()) for c in columns])
    # Spark's reader takes a list of paths; a micro-batch holds a bounded number of files.
    paths = [f"{store_root.rstrip('/')}/{r.key}" for r in versions.select("key").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("key", F.lit(""))
    base = filesystem(store_root)[1] + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = read_extract(spark, paths, schema=schema).select(
        *columns, F.substr(path, F.locate(base, path) + len(base)).alias("key"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis("_metadata.file_modification_time").alias("changed"))
    return rows.join(bounded_broadcast(versions.distinct()), list(VERSION), "left_semi").drop(
        "size", "changed")


def follow_landing_files(spark: SparkSession, store_root: str, tenants: Sequence[str],
                         file_name: str, output_root: str, state: str, run_ts: datetime,
                         files_per_batch: int = 1000) -> None:
    """Clean every new version of the tenants' landing files ``file_name``.

    Clean rows are appended to ``clean_data`` under ``output_root``; each version of a file
    adds its rows.  ``state`` holds the log and the checkpoint; name the same folder in each
    run.  The files have a header line, and no other row is dropped for its place.
    """
    log = f"{state}/versions"
    log_new_versions(spark, store_root, tenants, file_name, log)

    def each(batch: DataFrame, batch_id: int) -> None:
        parts = -(-batch.count() // files_per_batch)
        for part in range(parts):
            share = batch.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
            rows = read_versions(share, store_root, C.RAW_TEXT_COLUMNS)
            clean = C.clean_rows(rows.withColumn("tenant", K.first_segment("key")), run_ts)
            write_incremental(clean, output_root, batch_id * 1_000_000 + part)

    sink_batches(spark.readStream.schema(LOG_SCHEMA).parquet(log), log, f"{state}/checkpoint",
                 process=each)
