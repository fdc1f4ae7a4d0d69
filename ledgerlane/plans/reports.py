"""Operational reports that combine several parts of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions import amounts as A
from ledgerlane.operators import customers as CU
from ledgerlane.operators import delivery as D
from ledgerlane.operators import objects as O
from ledgerlane.operators import requests as Q
from ledgerlane.plans.objects import CURRENT_CTE
from ledgerlane.sources.tables import read_table


def customer_vat_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """VAT numbers shared by two or more current customers of one tenant.

    Current customers come from the newest snapshot of each customer; VAT
    numbers are compared after dropping surrounding white space.  Counts and
    the smallest and greatest customer code stand for the group, so no
    group is ever collected whole.
    """
    cur = CU.latest_per_customer(read_table(spark, root, "customer_master"))
    vat = A.strip_space("vat_number")
    return (cur.where(F.col("vat_number").isNotNull() & (vat != ""))
            .groupBy("tenant", vat.alias("vat_number"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.min("customer_code").alias("first_code"),
                 F.max("customer_code").alias("last_code"))
            .where(F.col("customers") >= 2))


def tenant_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered tenant: uploads, batches, landing files and deliveries.

    Each part is aggregated per tenant first (partial aggregation), then the
    small per-tenant results are joined to the registry.  Clean files live
    under the lower-cased tenant, so case twins report the same clean counts.
    """
    registry = read_table(spark, root, "tenant_registry").select("tenant")
    reqs = Q.distinct_requests(read_table(spark, root, "upload_requests"))
    v = Q.validate(reqs, keep=("upload_status", "ts"))
    per_req = (v.groupBy("tenant")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count_if(F.col("status") == 200).alias("accepted"),
                    F.count_if((F.col("status") == 200) & (F.col("upload_status") == 204))
                    .alias("stored"),
                    F.max("ts").alias("last_request_ts")))
    batches = (Q.released_batches(reqs).groupBy("tenant")
               .agg(F.count(F.lit(1)).alias("released_batches")))
    open_ = Q.unreleased_uploads(reqs).select("tenant", F.col("n_files").alias("open_uploads"))
    cur = O.current_objects(read_table(spark, root, "object_inventory"))
    landing = (O.registered_landing_files(cur, registry).groupBy("tenant")
               .agg(F.count(F.lit(1)).alias("landing_files")))
    outcomes = D.delivery_outcomes(D.clean_files(cur), read_table(spark, root, "drive_responses"))
    clean = (outcomes.groupBy(F.col("tenant").alias("tenant_dir"))
             .agg(F.count(F.lit(1)).alias("clean_files"),
                  F.count_if("ok").alias("delivered_files")))
    zero = F.lit(0).cast("bigint")
    return (registry
            .join(per_req, "tenant", "left")
            .join(batches, "tenant", "left")
            .join(open_, "tenant", "left")
            .join(landing, "tenant", "left")
            .join(clean, F.lower(registry["tenant"]) == clean["tenant_dir"], "left")
            .select("tenant",
                    F.coalesce("requests", zero).alias("requests"),
                    F.coalesce("accepted", zero).alias("accepted"),
                    F.coalesce("stored", zero).alias("stored"),
                    F.coalesce("released_batches", zero).alias("released_batches"),
                    F.coalesce("open_uploads", zero).alias("open_uploads"),
                    F.coalesce("landing_files", zero).alias("landing_files"),
                    F.coalesce("clean_files", zero).alias("clean_files"),
                    F.coalesce("delivered_files", zero).alias("delivered_files"),
                    "last_request_ts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CUSTOMER_VAT_CONFLICTS_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY extracted_at DESC) AS rn FROM customer_master)
             WHERE rn = 1),
v AS (SELECT tenant, regexp_replace(vat_number, '^\s+|\s+$', '', 'g') AS vat, customer_code
      FROM cur WHERE vat_number IS NOT NULL)
SELECT tenant, vat AS vat_number, count(*) AS customers, min(customer_code) AS first_code,
       max(customer_code) AS last_code
FROM v WHERE vat <> '' GROUP BY tenant, vat HAVING count(*) >= 2"""

TENANT_ACTIVITY_SUMMARY_SQL = "WITH " + CURRENT_CTE + r""",
d AS (SELECT DISTINCT ON (request_id) * FROM upload_requests),
v AS (SELECT request_id, ts, upload_status, coalesce(s3, 'CLIENT_ID_MISSING') AS tenant,
             file_name IS NOT NULL AND file_name <> '' AS accepted FROM d),
pr AS (SELECT tenant, count(*) AS requests, count(*) FILTER (WHERE accepted) AS accepted,
              count(*) FILTER (WHERE accepted AND upload_status = 204) AS stored,
              max(ts) AS last_request_ts FROM v GROUP BY tenant),
f AS (SELECT request_id, ts, tenant, coalesce(upload_status = 204, false) AS is_member,
             coalesce(upload_status = 204, false) AND coalesce(last_file = 'True', false) AS is_marker
      FROM (SELECT d.*, coalesce(s3, 'CLIENT_ID_MISSING') AS tenant FROM d) x
      WHERE file_name IS NOT NULL AND file_name <> ''),
b AS (SELECT *, 1 + coalesce(sum(CAST(is_marker AS INTEGER)) OVER (PARTITION BY tenant
             ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS batch_no
      FROM f),
rb AS (SELECT tenant, count(DISTINCT batch_no) AS released_batches FROM b WHERE is_marker
       GROUP BY tenant),
lm AS (SELECT tenant, max(request_id) AS last_marker FROM f WHERE is_marker GROUP BY tenant),
ou AS (SELECT f.tenant, count(*) AS open_uploads FROM f LEFT JOIN lm USING (tenant)
       WHERE is_member AND (last_marker IS NULL OR request_id > last_marker) GROUP BY f.tenant),
lf AS (SELECT t.tenant, count(*) AS landing_files FROM cur c JOIN tenant_registry t
       ON starts_with(c.key, t.tenant || '/raw_data/') WHERE NOT ends_with(c.key, '/')
       GROUP BY t.tenant),
cf AS (SELECT key, split_part(key, '/', 2) AS tenant_dir FROM cur
       WHERE starts_with(key, 'clean_data/') AND NOT ends_with(key, '/')
         AND regexp_extract(key, '[^/]*$') <> '_SUCCESS'
         AND NOT ends_with(regexp_extract(key, '[^/]*$'), '.crc')),
la AS (SELECT key, arg_max(status, (attempt_ts, status)) AS status FROM drive_responses
       GROUP BY key),
cl AS (SELECT tenant_dir, count(*) AS clean_files,
              count(*) FILTER (WHERE coalesce(la.status IN (200, 201), false)) AS delivered_files
       FROM cf LEFT JOIN la USING (key) GROUP BY tenant_dir)
SELECT r.tenant, coalesce(pr.requests, 0) AS requests, coalesce(pr.accepted, 0) AS accepted,
       coalesce(pr.stored, 0) AS stored, coalesce(rb.released_batches, 0) AS released_batches,
       coalesce(ou.open_uploads, 0) AS open_uploads, coalesce(lf.landing_files, 0) AS landing_files,
       coalesce(cl.clean_files, 0) AS clean_files,
       coalesce(cl.delivered_files, 0) AS delivered_files, pr.last_request_ts
FROM tenant_registry r LEFT JOIN pr USING (tenant) LEFT JOIN rb USING (tenant)
LEFT JOIN ou USING (tenant) LEFT JOIN lf USING (tenant)
LEFT JOIN cl ON cl.tenant_dir = lower(r.tenant)"""
