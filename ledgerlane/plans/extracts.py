"""Extraction of source relations to CSV, and the extract dialect round trip.

An extract run writes every named relation to its own folder in the extract
dialect, inside a folder of its own, and reports one outcome row per
extract.  A failed extract (for example a relation that does not exist) is
recorded and the others still run; a failed connection stops the run before
anything is written.  Because each run writes into a fresh folder, a failed
extract never leaves an older file behind to be landed as new.  Row counts
are observed during the write, so counting costs no extra pass.
"""

from __future__ import annotations

import logging
import uuid
from typing import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlane.plans.erp import extract_joined_transactions
from ledgerlane.session import scratch_path
from ledgerlane.sources.csv_dialect import read_extract, write_extract
from ledgerlane.sources.tables import read_table

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "table_name string, rows bigint, ok boolean, error string, path string"

# The four named extracts of the client and the relations they read.
ERP_EXTRACTS = {
    "customer_masters": "customer_master",
    "finance_accounts": "gl_accounts",
    "transaction_details": "txn_details",
}
JOIN_EXTRACT = "complex_join_demo"


def extract_tables(spark: SparkSession, extracts: Mapping[str, Callable[[], DataFrame]],
                   out_dir: str, check_connection: Callable[[], None] | None = None,
                   owner_col: str | None = None) -> DataFrame:
    """Write each extract to ``{out_dir}/run-<id>/{name}`` and return the outcomes.

    ``path`` names the folder of a completed extract and is null for a failed one, so
    files of an earlier run are never taken for those of this run.  With ``owner_col``
    every extract is written apart by that column.

    ``extracts`` maps an extract name to a callable building its DataFrame
    (a JDBC scan, a query, a table read).  The loop runs on the driver over
    the named extracts only; every extract is itself a distributed write.
    """
    if check_connection is not None:
        check_connection()
    run = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    rows = []
    for name, build in extracts.items():
        try:
            obs = Observation(f"extract_{name}")
            df = build().observe(obs, F.count(F.lit(1)).alias("rows"))
            write_extract(df, f"{run}/{name}", owner_col=owner_col)
            rows.append((name, int(obs.get["rows"]), True, None, f"{run}/{name}"))
        except Exception as e:
            msg = f"{type(e).__name__}: {str(e).splitlines()[0] if str(e) else ''}"
            log.error("extract %s failed: %s", name, msg)
            rows.append((name, None, False, msg, None))
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def erp_extracts(spark: SparkSession, root: str) -> dict[str, Callable[[], DataFrame]]:
    """The four named extracts over the tables under ``root``."""
    out: dict[str, Callable[[], DataFrame]] = {
        name: (lambda rel=rel: read_table(spark, root, rel)) for name, rel in ERP_EXTRACTS.items()}
    out[JOIN_EXTRACT] = lambda: extract_joined_transactions(spark, root)
    return out


def extract_erp_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Extract the four named source relations to CSV folders; one outcome per extract."""
    out_dir = out_dir or scratch_path(spark, "erp-extracts")
    return extract_tables(spark, erp_extracts(spark, root), out_dir).drop("path")


def csv_extract_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write customer snapshots in the extract dialect and read them back typed."""
    cm = read_table(spark, root, "customer_master")
    path = out_dir or scratch_path(spark, "customer-extract")
    write_extract(cm, path)
    return read_extract(spark, path, schema=cm.schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

EXTRACT_ERP_TABLES_SQL = """
SELECT 'customer_masters' AS table_name, count(*) AS rows, true AS ok, CAST(NULL AS VARCHAR) AS error
FROM customer_master
UNION ALL SELECT 'finance_accounts', count(*), true, NULL FROM gl_accounts
UNION ALL SELECT 'transaction_details', count(*), true, NULL FROM txn_details
UNION ALL SELECT 'complex_join_demo', count(*), true, NULL
FROM txn_details a LEFT JOIN txn_extras b ON a.ID = b.ID"""

CSV_EXTRACT_ROUNDTRIP_SQL = """
SELECT customer_id, nullif(tenant, '') AS tenant, nullif(customer_code, '') AS customer_code,
       nullif(name, '') AS name, nullif(vat_number, '') AS vat_number, nullif(email, '') AS email,
       nullif(city, '') AS city, nullif(country, '') AS country, updated_at, extracted_at
FROM customer_master"""
