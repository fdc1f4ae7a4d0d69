"""Jobs over clean files and the delivery drive's recorded responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.functions.status import transfer_ok
from ledgerlane.operators import delivery as D
from ledgerlane.operators import objects as O
from ledgerlane.plans import DEFAULT_RUN_TS
from ledgerlane.plans.objects import CURRENT_CTE
from ledgerlane.sources.tables import read_table


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    cur = O.current_objects(read_table(spark, root, "object_inventory"))
    return D.delivery_outcomes(D.clean_files(cur), read_table(spark, root, "drive_responses"))


def deliver_clean_files(spark: SparkSession, root: str) -> DataFrame:
    """Each current clean file with its latest drive answer and success."""
    return outcomes(spark, root).select("key", "tenant", "dest_name", "status", "ok")


def transfer_status(spark: SparkSession, root: str) -> DataFrame:
    """Success of every recorded delivery response."""
    r = read_table(spark, root, "drive_responses")
    return r.select("key", "attempt_ts", "status", transfer_ok("status").alias("ok"))


def archive_delivered(spark: SparkSession, root: str,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Plan of the clean-history snapshot: delivered files only."""
    return D.archive_delivered(outcomes(spark, root), run_ts)


def delivery_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Clean files whose latest delivery failed or never happened."""
    return D.retry_queue(outcomes(spark, root))


def delivery_success_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Delivered, failed and unanswered clean files per tenant."""
    return D.success_by_tenant(outcomes(spark, root))


def verify_clean_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived clean files checked against their current originals."""
    return D.verify_clean_archive(O.current_objects(read_table(spark, root, "object_inventory")))


def clean_delivery_run(spark: SparkSession, root: str,
                       run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Plan of a delivery run: status, success and archive key of each clean file."""
    return D.delivery_run(outcomes(spark, root), run_ts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_OUTCOMES = CURRENT_CTE + r""",
cf AS (SELECT key, split_part(key, '/', 2) AS tenant, regexp_extract(key, '[^/]*$') AS dest_name
       FROM cur WHERE starts_with(key, 'clean_data/') AND NOT ends_with(key, '/')
         AND regexp_extract(key, '[^/]*$') <> '_SUCCESS'
         AND NOT ends_with(regexp_extract(key, '[^/]*$'), '.crc')),
la AS (SELECT key, count(*) AS attempts, arg_max(status, (attempt_ts, status)) AS status,
              max(attempt_ts) AS last_attempt_ts FROM drive_responses GROUP BY key),
o AS (SELECT cf.*, la.status, coalesce(la.status IN (200, 201), false) AS ok,
             la.key IS NOT NULL AS answered, coalesce(la.attempts, 0) AS attempts,
             la.last_attempt_ts
      FROM cf LEFT JOIN la USING (key))"""

DELIVER_CLEAN_FILES_SQL = "WITH " + _OUTCOMES + " SELECT key, tenant, dest_name, status, ok FROM o"

TRANSFER_STATUS_SQL = """SELECT key, attempt_ts, status, coalesce(status IN (200, 201), false) AS ok
FROM drive_responses"""

ARCHIVE_DELIVERED_SQL = "WITH " + _OUTCOMES + """,
a AS (SELECT key, 'historical_clean_data/' || tenant || '/2024_03_05_07/' || dest_name AS dest_key
      FROM o WHERE ok)
SELECT max(key) AS key, dest_key FROM a GROUP BY dest_key"""

DELIVERY_RETRY_QUEUE_SQL = "WITH " + _OUTCOMES + """
SELECT key, attempts, status AS last_status, last_attempt_ts FROM o WHERE NOT ok"""

DELIVERY_SUCCESS_BY_TENANT_SQL = "WITH " + _OUTCOMES + """
SELECT tenant, count(*) AS files, count(*) FILTER (WHERE ok) AS delivered,
       count(*) FILTER (WHERE answered AND NOT ok) AS failed,
       count(*) FILTER (WHERE NOT answered) AS unanswered
FROM o GROUP BY tenant"""

VERIFY_CLEAN_ARCHIVE_SQL = "WITH " + CURRENT_CTE + """,
h AS (SELECT key, 'clean_data/' || split_part(key, '/', 2) || '/' || split_part(key, '/', 4)
             AS source_key, size, etag FROM cur
      WHERE starts_with(key, 'historical_clean_data/') AND NOT ends_with(key, '/')
        AND len(string_split(key, '/')) = 4)
SELECT h.key, h.source_key,
       CASE WHEN c.key IS NULL THEN 'source_missing'
            WHEN h.size IS NOT DISTINCT FROM c.size AND h.etag IS NOT DISTINCT FROM c.etag
            THEN 'match' ELSE 'mismatch' END AS status
FROM h LEFT JOIN cur c ON c.key = h.source_key"""

CLEAN_DELIVERY_RUN_SQL = "WITH " + _OUTCOMES + """
SELECT key, tenant, status, ok,
       CASE WHEN ok THEN 'historical_clean_data/' || tenant || '/2024_03_05_07/' || dest_name END
           AS archive_key
FROM o"""
