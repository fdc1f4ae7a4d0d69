"""Jobs over the object-store inventory: current objects, landing zones,
routing plans for archiving and staging, and storage audits.

The routing jobs return the plan of copies (which source goes where); the
copies themselves run through :func:`ledgerlane.operators.transfer.copy_objects`
(see :mod:`ledgerlane.plans.runs`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.operators import objects as O
from ledgerlane.operators import routing as R
from ledgerlane.plans import DEFAULT_RUN_TS
from ledgerlane.session import bounded_broadcast
from ledgerlane.sources.tables import read_table


def current(spark: SparkSession, root: str) -> DataFrame:
    return O.current_objects(read_table(spark, root, "object_inventory"))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tenant_registry")


def tenant_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return O.registered_landing_files(current(spark, root), registry(spark, root))


def list_current_objects(spark: SparkSession, root: str) -> DataFrame:
    """The live version of every key."""
    return current(spark, root)


def filter_tenant_objects(spark: SparkSession, root: str) -> DataFrame:
    """Each registered tenant's current landing files (whole-segment match)."""
    return tenant_landing_files(spark, root).select("tenant", "key", "size", "etag")


def flag_last_file(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's landing files numbered by key, the last one flagged."""
    return O.flag_last_file(O.landing_files(current(spark, root)))


def batch_file_count(spark: SparkSession, root: str) -> DataFrame:
    """Landing files and bytes per registered tenant, zero when none."""
    return O.batch_file_count(registry(spark, root), tenant_landing_files(spark, root))


def storage_by_tenant_zone(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per tenant and zone."""
    return O.storage_by_tenant_zone(current(spark, root))


def unchanged_reuploads(spark: SparkSession, root: str) -> DataFrame:
    """Versions repeating the previous version's content."""
    return O.unchanged_reuploads(read_table(spark, root, "object_inventory"))


def table_name_from_key(spark: SparkSession, root: str) -> DataFrame:
    """Base name and table name of every current file."""
    return O.table_names(current(spark, root))


def prefix_leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys a slash-less tenant prefix would wrongly include."""
    return O.prefix_leaks(current(spark, root), registry(spark, root))


def file_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landing file has identical copies in raw history and staging."""
    return O.file_audit_trail(current(spark, root))


def _archive_routes(spark, root, run_ts):
    return R.archive_routes(tenant_landing_files(spark, root), run_ts)


def _stage_routes(spark, root):
    return R.stage_routes(tenant_landing_files(spark, root))


def archive_raw_snapshot(spark: SparkSession, root: str,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Plan of the hourly raw-history snapshot; greatest source key wins a destination."""
    routes = _archive_routes(spark, root, run_ts)
    return R.greatest_source_wins(routes, ("size", "etag")).select("key", "dest_key", "size",
                                                                  "etag")


def stage_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Plan of staging by table name; greatest source key wins a destination."""
    routes = _stage_routes(spark, root)
    return R.greatest_source_wins(routes, ("table_name", "size", "etag")) \
        .select("key", "table_name", "dest_key", "size", "etag")


def dest_key_collisions(spark: SparkSession, root: str,
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Destinations two or more landing files would overwrite each other at."""
    return (R.collisions(_archive_routes(spark, root, run_ts), R.HISTORY)
            .unionByName(R.collisions(_stage_routes(spark, root), R.CATALOG)))


def raw_landing_management(spark: SparkSession, root: str,
                           run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Both copy plans of a raw-zone run: archive first, then stage."""
    a = archive_raw_snapshot(spark, root, run_ts).select(
        F.lit("archive").alias("action"), "key", "dest_key", "size", "etag")
    s = stage_by_table(spark, root).select(
        F.lit("stage").alias("action"), "key", "dest_key", "size", "etag")
    return a.unionByName(s)


def staged_table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes behind each catalog table, one per staged table folder.

    ``location`` is the folder relative to the store root; tenants sharing a
    catalog database (case twins) get one table over all their folders.
    """
    reg = bounded_broadcast(registry(spark, root).select("tenant", "catalog_db"))
    staged = (current(spark, root)
              .where(~K.is_folder_marker("key") & (K.segment("key", 2) == K.CATALOG_ZONE)
                     & (F.size(F.split("key", "/")) >= 4))
              .select(K.first_segment("key").alias("tenant"),
                      K.segment("key", 3).alias("table_name"), "size"))
    per_folder = (staged.join(reg, "tenant")
                  .groupBy("catalog_db", "table_name", "tenant")
                  .agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")))
    return (per_folder
            .withColumn("location", F.concat("tenant", F.lit(f"/{K.CATALOG_ZONE}/"),
                                             "table_name"))
            .groupBy("catalog_db", "table_name")
            .agg(F.array_sort(F.collect_list("location")).alias("locations"),
                 F.array_sort(F.collect_list("tenant")).alias("tenants"),
                 F.sum("files").alias("files"), F.sum("bytes").alias("bytes")))


def restore_landing_as_of(spark: SparkSession, root: str,
                          as_of: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Plan that brings every tenant's landing zone back to its state at ``as_of``."""
    return O.restore_plan(read_table(spark, root, "object_inventory"), as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CURRENT_CTE = """cur AS (
  SELECT key, version_id, size, modified, etag FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY modified DESC, version_id DESC) AS rn
    FROM object_inventory) WHERE rn = 1 AND NOT is_delete_marker)"""

_TENANT_FILES = CURRENT_CTE + """,
tf AS (SELECT t.tenant, c.* FROM cur c JOIN tenant_registry t
       ON starts_with(c.key, t.tenant || '/raw_data/') WHERE NOT ends_with(c.key, '/'))"""

LIST_CURRENT_OBJECTS_SQL = "WITH " + CURRENT_CTE + " SELECT * FROM cur"

FILTER_TENANT_OBJECTS_SQL = "WITH " + _TENANT_FILES + " SELECT tenant, key, size, etag FROM tf"

FLAG_LAST_FILE_SQL = "WITH " + CURRENT_CTE + """,
l AS (SELECT key, split_part(key, '/', 1) AS tenant FROM cur
      WHERE split_part(key, '/', 2) = 'raw_data' AND NOT ends_with(key, '/')),
n AS (SELECT key, tenant, CAST(row_number() OVER (PARTITION BY tenant ORDER BY key) AS INTEGER)
             AS file_no, CAST(count(*) OVER (PARTITION BY tenant) AS INTEGER) AS n_files FROM l)
SELECT *, CASE WHEN file_no = n_files THEN 'True' ELSE 'False' END AS last_file FROM n"""

BATCH_FILE_COUNT_SQL = "WITH " + _TENANT_FILES + """
SELECT t.tenant, count(tf.key) AS files, CAST(coalesce(sum(tf.size), 0) AS BIGINT) AS bytes
FROM tenant_registry t LEFT JOIN tf USING (tenant) GROUP BY t.tenant"""

STORAGE_BY_TENANT_ZONE_SQL = "WITH " + CURRENT_CTE + """,
z AS (SELECT CASE WHEN split_part(key, '/', 1) IN ('clean_data', 'historical_clean_data')
                  THEN split_part(key, '/', 2) ELSE split_part(key, '/', 1) END AS tenant,
             CASE WHEN split_part(key, '/', 1) IN ('clean_data', 'historical_clean_data')
                  THEN split_part(key, '/', 1) ELSE split_part(key, '/', 2) END AS zone, size
      FROM cur WHERE NOT ends_with(key, '/'))
SELECT tenant, zone, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes FROM z GROUP BY ALL"""

UNCHANGED_REUPLOADS_SQL = """
SELECT key, version_id, modified FROM (
  SELECT *, lag(etag) OVER w AS p_etag, lag(is_delete_marker) OVER w AS p_del
  FROM object_inventory WINDOW w AS (PARTITION BY key ORDER BY modified, version_id))
WHERE NOT is_delete_marker AND etag IS NOT NULL AND NOT p_del AND p_etag = etag"""

TABLE_NAME_FROM_KEY_SQL = "WITH " + CURRENT_CTE + r""",
b AS (SELECT key, regexp_extract(key, '[^/]*$') AS basename FROM cur WHERE NOT ends_with(key, '/'))
SELECT key, basename, regexp_replace(basename, '(?s)^(\.*[^.].*)\.[^.]*$', '\1') AS table_name
FROM b"""

PREFIX_LEAK_REPORT_SQL = "WITH " + CURRENT_CTE + """,
f AS (SELECT key FROM cur WHERE NOT ends_with(key, '/'))
SELECT t.tenant, f.key, 'raw' AS zone FROM f JOIN tenant_registry t
  ON starts_with(f.key, t.tenant || '/raw_data') AND NOT starts_with(f.key, t.tenant || '/raw_data/')
UNION ALL
SELECT t.tenant, f.key, 'clean' FROM f JOIN tenant_registry t
  ON starts_with(f.key, 'clean_data/' || lower(t.tenant))
 AND NOT starts_with(f.key, 'clean_data/' || lower(t.tenant) || '/')"""

FILE_AUDIT_TRAIL_SQL = "WITH " + CURRENT_CTE + """,
l AS (SELECT key, split_part(key, '/', 1) AS tenant, regexp_extract(key, '[^/]*$') AS b, etag
      FROM cur WHERE split_part(key, '/', 2) = 'raw_data' AND NOT ends_with(key, '/')),
c AS (SELECT split_part(key, '/', 1) AS tenant, split_part(key, '/', 2) AS zone,
             regexp_extract(key, '[^/]*$') AS b, etag FROM cur
      WHERE NOT ends_with(key, '/') AND len(string_split(key, '/')) >= 4
        AND split_part(key, '/', 2) IN ('historical_raw_data', 'data_catalog'))
SELECT l.key, l.tenant,
       coalesce(bool_or(c.zone = 'historical_raw_data'), false) AS archived,
       coalesce(bool_or(c.zone = 'data_catalog'), false) AS staged,
       CAST(count(c.zone) AS INTEGER) AS copies
FROM l LEFT JOIN c ON c.tenant = l.tenant AND c.b = l.b AND c.etag = l.etag
GROUP BY l.key, l.tenant"""

_ROUTES = _TENANT_FILES + r""",
a AS (SELECT key, tenant || '/historical_raw_data/2024_03_05_07/' || regexp_extract(key, '[^/]*$')
             AS dest_key, size, etag FROM tf),
s AS (SELECT key, regexp_replace(regexp_extract(key, '[^/]*$'), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')
             AS table_name, size, etag, tenant, regexp_extract(key, '[^/]*$') AS b FROM tf),
s2 AS (SELECT key, table_name, tenant || '/data_catalog/' || table_name || '/' || b AS dest_key,
              size, etag FROM s)"""

ARCHIVE_RAW_SNAPSHOT_SQL = "WITH " + _ROUTES + """
SELECT max(key) AS key, dest_key, arg_max(size, key) AS size, arg_max(etag, key) AS etag
FROM a GROUP BY dest_key"""

STAGE_BY_TABLE_SQL = "WITH " + _ROUTES + """
SELECT max(key) AS key, arg_max(table_name, key) AS table_name, dest_key,
       arg_max(size, key) AS size, arg_max(etag, key) AS etag
FROM s2 GROUP BY dest_key"""

DEST_KEY_COLLISIONS_SQL = "WITH " + _ROUTES + """
SELECT 'history' AS zone, dest_key, CAST(count(*) AS INTEGER) AS n_sources,
       list_sort(list(key)) AS source_keys FROM a GROUP BY dest_key HAVING count(*) >= 2
UNION ALL
SELECT 'catalog', dest_key, CAST(count(*) AS INTEGER), list_sort(list(key))
FROM s2 GROUP BY dest_key HAVING count(*) >= 2"""

RAW_LANDING_MANAGEMENT_SQL = "WITH " + _ROUTES + """
SELECT 'archive' AS action, max(key) AS key, dest_key, arg_max(size, key) AS size,
       arg_max(etag, key) AS etag FROM a GROUP BY dest_key
UNION ALL
SELECT 'stage', max(key), dest_key, arg_max(size, key), arg_max(etag, key)
FROM s2 GROUP BY dest_key"""

STAGED_TABLE_INVENTORY_SQL = "WITH " + CURRENT_CTE + """,
s AS (SELECT split_part(key, '/', 1) AS tenant, split_part(key, '/', 3) AS table_name, size
      FROM cur WHERE NOT ends_with(key, '/') AND split_part(key, '/', 2) = 'data_catalog'
        AND len(string_split(key, '/')) >= 4),
f AS (SELECT r.catalog_db, s.table_name, s.tenant, count(*) AS files, sum(s.size) AS bytes
      FROM s JOIN tenant_registry r USING (tenant) GROUP BY ALL)
SELECT catalog_db, table_name,
       list_sort(list(tenant || '/data_catalog/' || table_name)) AS locations,
       list_sort(list(tenant)) AS tenants, CAST(sum(files) AS BIGINT) AS files,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM f GROUP BY catalog_db, table_name"""

RESTORE_LANDING_AS_OF_SQL = """
WITH v AS (SELECT *, modified <= TIMESTAMP '2024-03-05 07:59:00' AS before FROM object_inventory
           WHERE split_part(key, '/', 2) = 'raw_data' AND NOT ends_with(key, '/')),
r AS (SELECT *, row_number() OVER (PARTITION BY key, before ORDER BY modified DESC, version_id DESC)
             AS k_old,
             row_number() OVER (PARTITION BY key ORDER BY modified DESC, version_id DESC) AS k_now
      FROM v),
o AS (SELECT * FROM r WHERE before AND k_old = 1 AND NOT is_delete_marker),
n AS (SELECT * FROM r WHERE k_now = 1 AND NOT is_delete_marker)
SELECT coalesce(o.key, n.key) AS key, split_part(coalesce(o.key, n.key), '/', 1) AS tenant,
       CASE WHEN o.key IS NULL THEN 'remove'
            WHEN o.version_id = n.version_id OR o.etag = n.etag THEN 'keep'
            ELSE 'restore' END AS action, o.version_id, o.size, o.etag
FROM o FULL JOIN n ON o.key = n.key"""
