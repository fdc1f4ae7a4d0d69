"""Delivery of clean Parquet files to an external drive, and its audit.

Clean files are the current keys under ``clean_data/`` except folder markers,
Spark's ``_SUCCESS`` flags and ``.crc`` checksums.  A file's answer is its
latest recorded drive response; only 200 and 201 count as delivered, and only
delivered files are archived into the hourly clean-history snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.functions.status import transfer_ok
from ledgerlane.operators.routing import greatest_source_wins


def clean_files(current: DataFrame) -> DataFrame:
    """Current clean-zone files with ``tenant`` (second segment) and ``dest_name``."""
    base = K.basename("key")
    return (current
            .where(F.col("key").startswith(f"{K.CLEAN_ZONE}/") & ~K.is_folder_marker("key")
                   & (base != "_SUCCESS") & ~base.endswith(".crc"))
            .withColumn("tenant", K.segment("key", 2))
            .withColumn("dest_name", base))


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per key: number of attempts and the response with the greatest attempt_ts."""
    return (responses.groupBy("key")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(F.struct("attempt_ts", "status", "error")).alias("answer")))


def delivery_outcomes(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Each clean file with its latest answer: status (NULL when none) and ok."""
    answers = latest_answers(responses)
    return (files.join(answers, "key", "left")
            .select("key", "tenant", "dest_name",
                    F.col("answer.status").alias("status"),
                    transfer_ok(F.col("answer.status")).alias("ok"),
                    F.col("answer").isNotNull().alias("answered"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.col("answer.attempt_ts").alias("last_attempt_ts")))


def retry_queue(outcomes: DataFrame) -> DataFrame:
    """Clean files whose latest delivery failed or never happened."""
    return (outcomes.where(~F.col("ok"))
            .select("key", F.col("attempts").cast("bigint").alias("attempts"),
                    F.col("status").alias("last_status"), "last_attempt_ts"))


def success_by_tenant(outcomes: DataFrame) -> DataFrame:
    """files = delivered + failed + unanswered, per tenant."""
    return (outcomes.groupBy("tenant")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if("ok").alias("delivered"),
                 F.count_if(F.col("answered") & ~F.col("ok")).alias("failed"),
                 F.count_if(~F.col("answered")).alias("unanswered")))


def archive_routes(outcomes: DataFrame, run_ts: datetime) -> DataFrame:
    """Delivered files into ``historical_clean_data/{tenant}/{hour}/{name}``."""
    hour = K.hour_label(run_ts)
    return outcomes.where("ok").select(
        "key", K.clean_history_key("tenant", F.lit(hour), "dest_name").alias("dest_key"))


def archive_delivered(outcomes: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per destination; the greatest source key wins a collision."""
    return greatest_source_wins(archive_routes(outcomes, run_ts))


def delivery_run(outcomes: DataFrame, run_ts: datetime) -> DataFrame:
    """Every clean file's status and ok, with its archive key when delivered."""
    hour = K.hour_label(run_ts)
    return outcomes.select(
        "key", "tenant", "status", "ok",
        F.when(F.col("ok"), K.clean_history_key("tenant", F.lit(hour), "dest_name"))
        .alias("archive_key"))


def verify_clean_archive(current: DataFrame) -> DataFrame:
    """Each archived clean file against its current original: match, mismatch or missing."""
    parts = F.split("key", "/")
    archived = (current
                .where(F.col("key").startswith(f"{K.CLEAN_HISTORY_ZONE}/")
                       & ~K.is_folder_marker("key") & (F.size(parts) == 4))
                .select("key",
                        F.concat(F.lit(f"{K.CLEAN_ZONE}/"), K.segment("key", 2), F.lit("/"),
                                 K.segment("key", 4)).alias("source_key"),
                        "size", "etag"))
    sources = current.select(F.col("key").alias("source_key"), F.col("size").alias("s_size"),
                             F.col("etag").alias("s_etag"), F.lit(True).alias("_present"))
    same = F.col("size").eqNullSafe(F.col("s_size")) & F.col("etag").eqNullSafe(F.col("s_etag"))
    return (archived.join(sources, "source_key", "left")
            .select("key", "source_key",
                    F.when(F.col("_present").isNull(), "source_missing")
                    .when(same, "match").otherwise("mismatch").alias("status")))
