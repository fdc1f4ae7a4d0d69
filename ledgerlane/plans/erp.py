"""Jobs over the ERP source tables: customer snapshots, transactions, the
chart of accounts, the join extract and table row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.operators import customers as CU
from ledgerlane.operators import joins as JN
from ledgerlane.operators import ledger as LG
from ledgerlane.operators import tenants as TN
from ledgerlane.sources import versioned
from ledgerlane.sources.tables import read_table

# Input tables whose row counts the extract and cleaning jobs report.
COUNTED_TABLES = ("tenant_registry", "gl_accounts", "customer_master", "txn_details",
                  "txn_extras", "order_amounts_raw", "upload_requests", "object_inventory",
                  "drive_responses")


def customer_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer, the newest snapshot winning."""
    return CU.latest_per_customer(read_table(spark, root, "customer_master"))


CUSTOMER_SCHEMA = ("customer_id bigint, tenant string, customer_code string, name string, "
                   "vat_number string, email string, city string, country string, "
                   "updated_at timestamp_ntz, extracted_at timestamp_ntz")
HISTORY_SCHEMA = ("customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                  "is_current boolean, tenant string, name string, vat_number string, "
                  "email string, city string, country string")


def upsert_customer_snapshots(spark: SparkSession, target_root: str,
                              snapshots: DataFrame) -> int:
    """Merge landed snapshots into the current-customer table at ``target_root``.

    The newest row per customer wins, so an older snapshot applied later
    never replaces a newer row and re-applying a snapshot changes nothing.
    Returns the version written.
    """
    return versioned.merge(spark, target_root, CUSTOMER_SCHEMA, snapshots, CU.upsert)


def merge_customer_history(spark: SparkSession, target_root: str, snapshots: DataFrame) -> int:
    """Merge snapshots into the validity-interval history table at ``target_root``.

    The snapshots are kept beside the versions, under ``snapshots``, and the intervals
    are derived from all of them.  So snapshots may arrive late, in any order and
    repeatedly.
    """
    kept = f"{target_root.rstrip('/')}/snapshots"
    snapshots.select("customer_id", "extracted_at", "tenant", *CU.TRACKED) \
        .write.mode("append").parquet(kept)
    return versioned.merge(spark, target_root, HISTORY_SCHEMA,
                           CU.history_intervals(spark.read.parquet(kept)), lambda old, new: new)


def customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots in which a customer's tracked attributes changed."""
    return CU.change_log(read_table(spark, root, "customer_master"))


def customer_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of unchanged customer attributes."""
    return CU.history_intervals(read_table(spark, root, "customer_master"))


def dangling_customer_refs(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose customer is unknown or another tenant's."""
    return CU.dangling_refs(read_table(spark, root, "txn_details"),
                            read_table(spark, root, "customer_master"))


def extract_joined_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions left-joined to their extra rows, right columns prefixed ``b_``."""
    return JN.left_join_prefixed(read_table(spark, root, "txn_details"),
                                 read_table(spark, root, "txn_extras"))


def join_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Join-partner ids that repeat or match no transaction."""
    return JN.fanout_report(read_table(spark, root, "txn_extras"),
                            read_table(spark, root, "txn_details"))


def transactions_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and amounts per tenant, account type and currency."""
    return LG.totals_by_account_type(read_table(spark, root, "txn_details"),
                                     read_table(spark, root, "gl_accounts"))


def gl_account_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Top-level ancestor, depth and chain status of every ledger account."""
    return LG.account_rollup(read_table(spark, root, "gl_accounts"))


def gl_balance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Own and subtree transaction amounts of every ledger account."""
    return LG.balance_rollup(read_table(spark, root, "gl_accounts"),
                             read_table(spark, root, "txn_details"))


def tenant_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Tenants whose names differ only by letter case."""
    reg = read_table(spark, root, "tenant_registry").select("tenant")
    raw = read_table(spark, root, "order_amounts_raw").select(
        K.first_segment("source_file").alias("tenant"))
    return TN.case_collisions(reg.unionByName(raw))


def row_count_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each input table, repeated rows included."""
    counts = [read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t).alias("table_name"), "rows") for t in COUNTED_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CUSTOMER_CURRENT_UPSERT_SQL = """
SELECT customer_id, tenant, customer_code, name, vat_number, email, city, country, updated_at,
       extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn
      FROM customer_master) WHERE rn = 1"""

_SNAPSHOTS = """s AS (SELECT DISTINCT ON (customer_id, extracted_at) * FROM customer_master),
p AS (SELECT *, lag(name) OVER w AS p_name, lag(vat_number) OVER w AS p_vat,
             lag(email) OVER w AS p_email, lag(city) OVER w AS p_city,
             lag(country) OVER w AS p_country,
             row_number() OVER w AS k
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at))"""

CUSTOMER_CHANGE_LOG_SQL = "WITH " + _SNAPSHOTS + """,
c AS (SELECT customer_id, extracted_at, list_filter([
        CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
        CASE WHEN vat_number IS DISTINCT FROM p_vat THEN 'vat_number' END,
        CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
        CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
        CASE WHEN country IS DISTINCT FROM p_country THEN 'country' END], lambda x: x IS NOT NULL)
        AS changed_columns FROM p WHERE k > 1)
SELECT * FROM c WHERE len(changed_columns) > 0"""

CUSTOMER_HISTORY_INTERVALS_SQL = "WITH " + _SNAPSHOTS + """,
st AS (SELECT * FROM p WHERE k = 1 OR name IS DISTINCT FROM p_name
         OR vat_number IS DISTINCT FROM p_vat OR email IS DISTINCT FROM p_email
         OR city IS DISTINCT FROM p_city OR country IS DISTINCT FROM p_country),
i AS (SELECT customer_id, extracted_at AS valid_from,
             lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to,
             tenant, name, vat_number, email, city, country FROM st)
SELECT customer_id, valid_from, valid_to, valid_to IS NULL AS is_current, tenant, name,
       vat_number, email, city, country FROM i"""

DANGLING_CUSTOMER_REFS_SQL = """
SELECT t.ID, t.tenant, t.customer_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = t.customer_id)
            THEN 'missing' ELSE 'other_tenant' END AS reason
FROM txn_details t
WHERE t.customer_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM customer_master c WHERE c.customer_id = t.customer_id AND c.tenant = t.tenant)"""

EXTRACT_JOINED_TRANSACTIONS_SQL = """
SELECT a.*, b.ID AS b_ID, b.note AS b_note, b.cost_center AS b_cost_center,
       b.updated_at AS b_updated_at
FROM txn_details a LEFT JOIN txn_extras b ON a.ID = b.ID"""

JOIN_FANOUT_REPORT_SQL = """
SELECT e.ID, count(*) AS copies,
       EXISTS (SELECT 1 FROM txn_details d WHERE d.ID = e.ID) AS in_details
FROM txn_extras e GROUP BY e.ID
HAVING count(*) > 1 OR NOT EXISTS (SELECT 1 FROM txn_details d WHERE d.ID = e.ID)"""

TRANSACTIONS_BY_ACCOUNT_TYPE_SQL = """
SELECT t.tenant, upper(trim(g.account_type)) AS account_type, upper(trim(t.currency)) AS currency,
       count(*) AS txns, count(t.amount) AS amount_rows, sum(t.amount) AS total_amount
FROM txn_details t LEFT JOIN gl_accounts g ON g.account_id = t.account_id
GROUP BY ALL"""

TENANT_CASE_COLLISIONS_SQL = """
WITH t AS (SELECT tenant FROM tenant_registry
           UNION SELECT split_part(source_file, '/', 1) FROM order_amounts_raw)
SELECT lower(tenant) AS lower_name, list_sort(list(tenant)) AS tenants, CAST(count(*) AS INTEGER) AS n
FROM t WHERE tenant IS NOT NULL GROUP BY lower(tenant) HAVING count(*) >= 2"""

ROW_COUNT_BY_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in COUNTED_TABLES)

GL_ACCOUNT_ROLLUP_SQL = """
WITH RECURSIVE a AS (
  SELECT account_id, tenant, trim(account_code) AS code, trim(parent_code) AS pcode FROM gl_accounts),
pc AS (SELECT tenant, code, min(account_id) AS pid FROM a GROUP BY tenant, code),
n AS (SELECT a.*, pc.pid FROM a LEFT JOIN pc ON pc.tenant = a.tenant AND pc.code = a.pcode),
walk(start, cur, depth, path) AS (
  SELECT account_id, account_id, 0, [account_id] FROM n
  UNION ALL
  SELECT w.start, n.pid, w.depth + 1, list_append(w.path, n.pid)
  FROM walk w JOIN n ON n.account_id = w.cur
  WHERE n.pid IS NOT NULL AND NOT list_contains(w.path, n.pid)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT s.account_id, s.tenant, s.code AS account_code,
       CASE WHEN e.pid IS NULL THEN e.code END AS root_code,
       CAST(CASE WHEN e.pid IS NULL THEN l.depth END AS INTEGER) AS depth,
       CASE WHEN e.pid IS NOT NULL THEN 'cycle' WHEN e.pcode IS NULL THEN 'ok' ELSE 'dangling' END
           AS status
FROM n s JOIN last l ON l.start = s.account_id JOIN n e ON e.account_id = l.cur"""

GL_BALANCE_ROLLUP_SQL = """
WITH RECURSIVE a AS (
  SELECT account_id, tenant, trim(account_code) AS code, trim(parent_code) AS pcode FROM gl_accounts),
pc AS (SELECT tenant, code, min(account_id) AS pid FROM a GROUP BY tenant, code),
n AS (SELECT a.*, pc.pid FROM a LEFT JOIN pc ON pc.tenant = a.tenant AND pc.code = a.pcode),
walk(start, cur, depth, path) AS (
  SELECT account_id, account_id, 0, [account_id] FROM n
  UNION ALL
  SELECT w.start, n.pid, w.depth + 1, list_append(w.path, n.pid)
  FROM walk w JOIN n ON n.account_id = w.cur
  WHERE n.pid IS NOT NULL AND NOT list_contains(w.path, n.pid)),
last AS (SELECT start, arg_max(cur, depth) AS cur FROM walk GROUP BY start),
st AS (SELECT l.start AS account_id, e.pid IS NOT NULL AS is_cycle FROM last l
       JOIN n e ON e.account_id = l.cur),
own AS (SELECT n.account_id, coalesce(sum(t.amount), 0) AS own_amount
        FROM n LEFT JOIN txn_details t ON t.account_id = n.account_id GROUP BY n.account_id),
sub AS (SELECT w.cur AS account_id, sum(o.own_amount) AS subtree_amount
        FROM walk w JOIN st ON st.account_id = w.start AND NOT st.is_cycle
        JOIN own o ON o.account_id = w.start GROUP BY w.cur)
SELECT n.account_id, n.tenant, o.own_amount,
       CASE WHEN st.is_cycle THEN NULL ELSE coalesce(sub.subtree_amount, o.own_amount) END
           AS subtree_amount
FROM n JOIN own o USING (account_id) JOIN st USING (account_id)
LEFT JOIN sub USING (account_id)"""
