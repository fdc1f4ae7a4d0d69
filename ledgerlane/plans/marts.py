"""Reporting tables kept for analysts: transaction facts, balances, companies, orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.operators import orders as OR
from ledgerlane.operators import transactions as TX
from ledgerlane.operators.consolidation import consolidate
from ledgerlane.plans import DEFAULT_RUN_TS
from ledgerlane.plans.cleaning import load_raw, parse_sql
from ledgerlane.plans.erp import customer_current_upsert
from ledgerlane.session import scratch_path
from ledgerlane.sources import versioned
from ledgerlane.sources.tables import read_table

FACT_SCHEMA = ("ID bigint, tenant string, doc_date timestamp_ntz, amount double, currency string, "
               "customer_id bigint, customer_name string, customer_country string, "
               "snapshot_at timestamp_ntz, account_type string, root_code string, "
               "cost_center string")


def build_transaction_facts(spark: SparkSession, root: str,
                            target: str | None = None) -> DataFrame:
    """Write the transaction facts as the next version of the table at ``target``; return it."""
    target = target or scratch_path(spark, "transaction-facts")
    facts = TX.transaction_facts(*[read_table(spark, root, t) for t in (
        "txn_details", "customer_master", "gl_accounts", "txn_extras")])
    versioned.merge(spark, target, FACT_SCHEMA, facts, lambda old, new: new)
    return versioned.read_current(spark, target, FACT_SCHEMA)


def monthly_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance, movement and closing balance of every ledger account and month."""
    return TX.monthly_balances(read_table(spark, root, "txn_details"))


def consolidate_customers(spark: SparkSession, root: str) -> DataFrame:
    """One master record per company, over customers that share a name, VAT number or email."""
    return consolidate(customer_current_upsert(spark, root))


def merge_order_files(spark: SparkSession, target: str, raw: DataFrame,
                      run_ts: datetime = DEFAULT_RUN_TS) -> int:
    """Merge whole landed files into the order book at ``target``; returns the version written."""
    return versioned.merge(spark, target, OR.BOOK_SCHEMA, OR.file_entries(raw, run_ts),
                           OR.merge_entries)


def merge_order_book(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all landed order files into the order book at ``target`` and return its orders."""
    target = target or scratch_path(spark, "order-book")
    merge_order_files(spark, target, load_raw(spark, root))
    return OR.current_orders(versioned.read_current(spark, target, OR.BOOK_SCHEMA))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

BUILD_TRANSACTION_FACTS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT customer_id, tenant, extracted_at, name, country
                     FROM customer_master),
pick AS (SELECT t.ID, s.*, row_number() OVER (PARTITION BY t.ID ORDER BY
           s.extracted_at <= t.doc_date DESC,
           CASE WHEN s.extracted_at <= t.doc_date THEN s.extracted_at END DESC,
           s.extracted_at) AS rn
         FROM txn_details t JOIN s ON s.customer_id = t.customer_id AND s.tenant = t.tenant),
acc AS (SELECT account_id, tenant, trim(account_code) AS code, trim(parent_code) AS parent_code,
               upper(trim(account_type)) AS account_type FROM gl_accounts),
up AS (SELECT a.*, (SELECT min(p.account_id) FROM acc p
                    WHERE p.tenant = a.tenant AND p.code = a.parent_code) AS parent_id FROM acc a),
chain(account_id, root_code) AS (
  SELECT account_id, code FROM up WHERE parent_id IS NULL
  UNION ALL SELECT up.account_id, chain.root_code FROM up JOIN chain
            ON up.parent_id = chain.account_id),
cc AS (SELECT ID, cost_center, row_number() OVER (PARTITION BY ID
         ORDER BY updated_at DESC NULLS LAST, cost_center DESC) AS rn
       FROM txn_extras WHERE cost_center IS NOT NULL)
SELECT t.ID, t.tenant, t.doc_date, t.amount, upper(trim(t.currency)) AS currency, t.customer_id,
       p.name AS customer_name, p.country AS customer_country, p.extracted_at AS snapshot_at,
       a.account_type, c.root_code, cc.cost_center
FROM txn_details t LEFT JOIN pick p ON p.ID = t.ID AND p.rn = 1
LEFT JOIN acc a ON a.account_id = t.account_id LEFT JOIN chain c ON c.account_id = t.account_id
LEFT JOIN cc ON cc.ID = t.ID AND cc.rn = 1"""

MONTHLY_ACCOUNT_BALANCES_SQL = """
WITH t AS (SELECT tenant, account_id, upper(trim(currency)) AS currency,
                  CAST(date_trunc('month', doc_date) AS DATE) AS month,
                  CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount FROM txn_details),
m AS (SELECT DISTINCT tenant, month FROM t),
f AS (SELECT tenant, account_id, currency, min(month) AS first FROM t GROUP BY ALL),
g AS (SELECT f.tenant, f.account_id, f.currency, m.month, count(t.tenant) AS txns,
             coalesce(sum(t.amount), 0) AS movement
      FROM f JOIN m ON m.tenant = f.tenant AND m.month >= f.first
      LEFT JOIN t ON t.tenant = f.tenant AND t.account_id IS NOT DISTINCT FROM f.account_id
           AND t.currency IS NOT DISTINCT FROM f.currency AND t.month = m.month
      GROUP BY ALL),
c AS (SELECT *, sum(movement) OVER (PARTITION BY tenant, account_id, currency ORDER BY month)
             AS closing FROM g)
SELECT tenant, account_id, currency, month, txns, round(closing - movement, 2) AS opening,
       round(movement, 2) AS movement, round(closing, 2) AS closing FROM c"""

CONSOLIDATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC)
                 AS rn FROM customer_master) WHERE rn = 1),
k AS (SELECT customer_id, tenant, 'name' AS kind, name AS t FROM cur
      UNION ALL SELECT customer_id, tenant, 'vat', vat_number FROM cur
      UNION ALL SELECT customer_id, tenant, 'email', email FROM cur),
n AS (SELECT customer_id, tenant, kind, trim(regexp_replace(lower(t), '\s+', ' ', 'g')) AS t FROM k),
h AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY tenant, kind, t) AS b
      FROM n WHERE t <> '' AND tenant IS NOT NULL),
e AS (SELECT a, b FROM h WHERE a <> b UNION SELECT b, a FROM h WHERE a <> b),
reach(a, b) AS (SELECT customer_id, customer_id FROM cur
                UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
g AS (SELECT a AS customer_id, min(b) AS master_id FROM reach GROUP BY a),
c AS (SELECT g.master_id, cur.* FROM cur JOIN g USING (customer_id))
SELECT master_id, any_value(tenant) AS tenant, list(customer_id ORDER BY customer_id) AS customer_ids,
  first(name ORDER BY extracted_at DESC, customer_id) FILTER (name IS NOT NULL) AS name,
  first(vat_number ORDER BY extracted_at DESC, customer_id) FILTER (vat_number IS NOT NULL)
    AS vat_number,
  first(email ORDER BY extracted_at DESC, customer_id) FILTER (email IS NOT NULL) AS email,
  first(city ORDER BY extracted_at DESC, customer_id) FILTER (city IS NOT NULL) AS city,
  first(country ORDER BY extracted_at DESC, customer_id) FILTER (country IS NOT NULL) AS country
FROM c GROUP BY master_id"""

MERGE_ORDER_BOOK_SQL = """
WITH n AS (SELECT *, split_part(source_file, '/', 1) AS tenant,
                  row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn
           FROM order_amounts_raw),
p AS (SELECT DISTINCT tenant, source_file, line_no, landed_at, IDCOMMESSA, {v} AS v, {q} AS q
      FROM n WHERE rn > 1 AND IDCOMMESSA IS NOT NULL),
o AS (SELECT tenant, IDCOMMESSA, source_file, landed_at, count(*) AS lines,
             sum(CAST(v AS DOUBLE)) FILTER (isfinite(v)) AS order_value,
             sum(CAST(q AS DOUBLE)) FILTER (isfinite(q)) AS quoted_total
      FROM p WHERE coalesce(isnan(v) OR v > 0, false) GROUP BY ALL),
r AS (SELECT *, min(landed_at) OVER (PARTITION BY tenant, IDCOMMESSA) AS first_landed_at,
             row_number() OVER (PARTITION BY tenant, IDCOMMESSA
                                ORDER BY landed_at DESC, source_file DESC) AS k FROM o),
l AS (SELECT tenant, first(source_file ORDER BY landed_at DESC, source_file DESC) AS newest
      FROM n GROUP BY tenant)
SELECT r.tenant, IDCOMMESSA, source_file, landed_at, lines, order_value, quoted_total,
       first_landed_at, source_file = newest AS in_latest
FROM r JOIN l ON l.tenant = r.tenant WHERE k = 1
""".format(v=parse_sql("VALORE_ORDINE_RAW"), q=parse_sql("TOTALE_PREVENTIVO_COMMERCIALE_RAW"))
