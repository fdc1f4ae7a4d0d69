"""Audits of the landing zone: did every extract arrive whole, and was it archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.sources.tables import read_table


def reconcile_extracts(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the rows each extract reports with the distinct lines landed and staged.

    The header line does not count, and neither do lines read twice.  A failed
    extract stays ``failed`` whatever has landed for it.
    """
    rows = (lines.where(F.col("row_no") > 0).groupBy("key")
            .agg(F.countDistinct("row_no").alias("rows")))
    extracts = (log.dropDuplicates(["extract_id"])
                .withColumn("_landing", K.landing_key(
                    "tenant", F.coalesce("source", F.lit(K.DEFAULT_SOURCE)), "file_name"))
                .withColumn("_staging", K.catalog_key("tenant", "table_name", "file_name")))
    for zone in ("landing", "staging"):
        count = rows.select(F.col("key").alias(f"_{zone}"), F.col("rows").alias(f"_{zone}_rows"))
        extracts = extracts.join(count, f"_{zone}", "left")
    landed, staged = (F.coalesce(f"_{z}_rows", F.lit(0)) for z in ("landing", "staging"))
    status = (F.when(~F.col("ok"), "failed")
              .when(~F.col("rows_reported").eqNullSafe(landed), "landing_differs")
              .when(staged != landed, "staging_differs").otherwise("match"))
    return extracts.select("extract_id", "tenant", "table_name", "file_name", "rows_reported",
                           landed.cast("long").alias("landed_rows"),
                           staged.cast("long").alias("staged_rows"), status.alias("status"))


def unarchived_files(inventory: DataFrame) -> DataFrame:
    """Landing files whose newest version has no equal copy in the tenant's raw history.

    Copies are matched by tenant, file name and content hash with an equi-join;
    ``last_archived`` is the time of the newest older version that has one.
    """
    named = inventory.select("*", K.first_segment("key").alias("tenant"),
                             K.basename("key").alias("_base"), K.segment("key", 2).alias("_zone"))
    archived = (named.where((F.col("_zone") == K.RAW_HISTORY_ZONE) & F.col("etag").isNotNull())
                .select("tenant", "_base", "etag").distinct().withColumn("_archived", F.lit(True)))
    versions = (named.where((F.col("_zone") == K.LANDING_ZONE) & ~K.is_folder_marker("key"))
                .join(archived, ["tenant", "_base", "etag"], "left"))
    newest = F.max(F.struct("modified", "version_id", "is_delete_marker", "size",
                            F.coalesce("_archived", F.lit(False)).alias("archived")))
    return (versions.groupBy("key", "tenant")
            .agg(newest.alias("v"), F.max(F.when(F.col("_archived"), F.col("modified")))
                 .alias("last_archived"))
            .where("NOT v.is_delete_marker AND NOT v.archived")
            .select("key", "tenant", "v.version_id", "v.size", "v.modified", "last_archived"))


def extract_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each logged extract landed and was staged with all its rows."""
    return reconcile_extracts(read_table(spark, root, "extract_log"),
                              read_table(spark, root, "extract_lines"))


def stale_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that the next raw-zone run must still archive."""
    return unarchived_files(read_table(spark, root, "object_inventory"))


# Reference SQL (DuckDB).

EXTRACT_ROW_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT ON (extract_id) * FROM extract_log),
n AS (SELECT key, count(DISTINCT row_no) AS n FROM extract_lines WHERE row_no > 0 GROUP BY key),
j AS (SELECT e.*, coalesce(l.n, 0) AS landed_rows, coalesce(s.n, 0) AS staged_rows FROM e
  LEFT JOIN n l ON l.key = tenant || '/raw_data/' || coalesce(source, 'DEFAULT_SOURCE') || '/' || file_name
  LEFT JOIN n s ON s.key = tenant || '/data_catalog/' || table_name || '/' || file_name)
SELECT extract_id, tenant, table_name, file_name, rows_reported, landed_rows, staged_rows,
  CASE WHEN NOT ok THEN 'failed'
       WHEN rows_reported IS DISTINCT FROM landed_rows THEN 'landing_differs'
       WHEN staged_rows <> landed_rows THEN 'staging_differs' ELSE 'match' END AS status
FROM j"""

STALE_LANDING_FILES_SQL = """
WITH v AS (SELECT *, split_part(key, '/', 1) AS tenant, split_part(key, '/', -1) AS base,
    row_number() OVER (PARTITION BY key ORDER BY modified DESC, version_id DESC) AS rn
  FROM object_inventory),
h AS (SELECT DISTINCT tenant, base, etag FROM v
  WHERE split_part(key, '/', 2) = 'historical_raw_data' AND etag IS NOT NULL),
l AS (SELECT v.*, h.etag IS NOT NULL AS archived FROM v LEFT JOIN h USING (tenant, base, etag)
  WHERE split_part(key, '/', 2) = 'raw_data' AND key NOT LIKE '%/'),
o AS (SELECT key, max(modified) AS last_archived FROM l WHERE archived AND rn > 1 GROUP BY key)
SELECT l.key, tenant, version_id, size, modified, last_archived FROM l LEFT JOIN o USING (key)
WHERE rn = 1 AND NOT is_delete_marker AND NOT archived"""
