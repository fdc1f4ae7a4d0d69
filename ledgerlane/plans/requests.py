"""Jobs over the upload-request log: validation, landing decisions, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.operators import objects as O
from ledgerlane.plans.objects import CURRENT_CTE
from ledgerlane.operators import requests as Q
from ledgerlane.sources.tables import read_table


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_requests")


def validate_upload_requests(spark: SparkSession, root: str) -> DataFrame:
    """Defaults, acceptance and landing key of every distinct request."""
    return Q.validate(Q.distinct_requests(requests(spark, root)))


def land_extracts(spark: SparkSession, root: str) -> DataFrame:
    """What happens to each accepted upload's local extract."""
    return Q.landing_actions(requests(spark, root))


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every completed upload's batch number and release state."""
    return Q.assign_batches(requests(spark, root))


def released_batches(spark: SparkSession, root: str) -> DataFrame:
    """Closed batches: files stored, files requested, release time."""
    return Q.released_batches(requests(spark, root))


def short_batches(spark: SparkSession, root: str) -> DataFrame:
    """Released batches with fewer stored files than requested."""
    return Q.short_batches(released_batches(spark, root))


def unreleased_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, stored uploads still waiting for a last-file marker."""
    return Q.unreleased_uploads(requests(spark, root))


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests stamped before some earlier-arriving request, with the lag in seconds."""
    return Q.late_requests(requests(spark, root))


def request_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether every stored upload has a current object at its landing key."""
    cur = O.current_objects(read_table(spark, root, "object_inventory"))
    return Q.landing_reconciliation(requests(spark, root), cur)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DISTINCT = "d AS (SELECT DISTINCT ON (request_id) * FROM upload_requests)"

VALIDATE_UPLOAD_REQUESTS_SQL = "WITH " + _DISTINCT + """,
v AS (SELECT request_id, coalesce(s3, 'CLIENT_ID_MISSING') AS tenant,
             coalesce(gestionale, 'DEFAULT_SOURCE') AS source, file_name,
             coalesce(last_file, 'False') AS last_file,
             CASE WHEN file_name IS NULL OR file_name = '' THEN 400 ELSE 200 END AS status,
             upload_status FROM d)
SELECT request_id, tenant, source, file_name, last_file, status,
       CASE WHEN status = 200 THEN tenant || '/raw_data/' || source || '/' || file_name END
           AS landing_key,
       status = 200 AND last_file = 'True' AS releases
FROM v"""

LAND_EXTRACTS_SQL = "WITH " + _DISTINCT + """,
v AS (SELECT request_id, coalesce(s3, 'CLIENT_ID_MISSING') AS tenant,
             coalesce(s3, 'CLIENT_ID_MISSING') || '/raw_data/' || coalesce(gestionale, 'DEFAULT_SOURCE')
             || '/' || file_name AS landing_key, upload_status
      FROM d WHERE file_name IS NOT NULL AND file_name <> ''),
a AS (SELECT request_id, landing_key,
             CASE WHEN tenant = '' OR starts_with(landing_key, '/')
                       OR list_contains(string_split(landing_key, '/'), '..') THEN 'rejected'
                  WHEN upload_status = 204 THEN 'landed' ELSE 'kept' END AS action FROM v)
SELECT *, action = 'landed' AS delete_source FROM a"""

_FLAGS = _DISTINCT + """,
f AS (SELECT request_id, ts, coalesce(s3, 'CLIENT_ID_MISSING') AS tenant,
             coalesce(upload_status = 204, false) AS is_member,
             coalesce(upload_status = 204 AND last_file = 'True', false) AS is_marker
      FROM d WHERE file_name IS NOT NULL AND file_name <> ''),
b AS (SELECT *, CAST(1 + coalesce(sum(CAST(is_marker AS INTEGER)) OVER (PARTITION BY tenant
             ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER)
             AS batch_no FROM f),
lm AS (SELECT tenant, max(request_id) AS last_marker FROM f WHERE is_marker GROUP BY tenant)"""

ASSIGN_BATCHES_SQL = "WITH " + _FLAGS + """
SELECT request_id, tenant, batch_no, is_marker,
       coalesce(request_id <= last_marker, false) AS released
FROM b LEFT JOIN lm USING (tenant) WHERE is_member"""

_BATCHES = _FLAGS + """,
rb AS (SELECT tenant, batch_no, CAST(count(*) FILTER (WHERE is_member) AS INTEGER) AS n_files,
              CAST(count(*) AS INTEGER) AS n_requested,
              max(ts) FILTER (WHERE is_marker) AS released_at
       FROM b GROUP BY tenant, batch_no HAVING bool_or(is_marker))"""

RELEASED_BATCHES_SQL = "WITH " + _BATCHES + " SELECT * FROM rb"

SHORT_BATCHES_SQL = "WITH " + _BATCHES + """
SELECT tenant, batch_no, n_files, n_requested, n_requested - n_files AS missing
FROM rb WHERE n_files < n_requested"""

UNRELEASED_UPLOADS_SQL = "WITH " + _FLAGS + """
SELECT tenant, count(*) AS n_files, min(ts) AS first_ts, max(ts) AS last_ts
FROM f LEFT JOIN lm USING (tenant)
WHERE is_member AND (last_marker IS NULL OR request_id > last_marker) GROUP BY tenant"""

LATE_REQUESTS_SQL = "WITH " + _DISTINCT + """,
m AS (SELECT request_id, ts, max(ts) OVER (ORDER BY request_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d)
SELECT request_id, ts, CAST(floor(epoch_us(prev_max - ts) / 1000000) AS BIGINT) AS lateness_seconds
FROM m WHERE ts < prev_max"""

REQUEST_LANDING_RECONCILIATION_SQL = "WITH " + _DISTINCT + ", " + CURRENT_CTE + """,
v AS (SELECT request_id, coalesce(s3, 'CLIENT_ID_MISSING') || '/raw_data/'
             || coalesce(gestionale, 'DEFAULT_SOURCE') || '/' || file_name AS landing_key
      FROM d WHERE file_name IS NOT NULL AND file_name <> '' AND upload_status = 204)
SELECT v.request_id, v.landing_key, cur.key IS NOT NULL AS present, cur.size
FROM v LEFT JOIN cur ON cur.key = v.landing_key"""
