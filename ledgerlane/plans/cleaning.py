"""Cleaning jobs over the raw financial table ``order_amounts_raw``.

One row of the raw table is one line read from a staged ``;`` CSV file of a
tenant (``source_file`` = ``{tenant}/data_catalog/{table}/{file}``,
``line_no`` = line within the file).
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions import amounts as A
from ledgerlane.functions import keys as K
from ledgerlane.operators import cleaning as C
from ledgerlane.plans import DEFAULT_RUN_TS
from ledgerlane.session import (bounded_broadcast, checkpoint_root, scratch_path, side_by_side,
                                store, union_all)
from ledgerlane.sources import catalog
from ledgerlane.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_TABLE = "order_amounts_raw"
CATALOG_TABLE = "sales_and_accounting_raw"
RAW_COLUMNS = ("source_file", "line_no", *C.RAW_TEXT_COLUMNS, "landed_at")


def load_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw table with row identity and ``tenant``."""
    return C.with_tenant(C.with_row_identity(read_table(spark, root, RAW_TABLE)))


def clean_financials(spark: SparkSession, root: str,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean rows of every tenant: first row per tenant dropped, positive order values."""
    clean = C.clean_financials(load_raw(spark, root), run_ts)
    return clean.select(*C.CLEAN_COLUMNS)


def dq_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped per tenant, split into missing, unparseable, non-positive."""
    raw = C.drop_first_row(load_raw(spark, root), ["tenant"], ["source_file", "line_no"])
    return C.drop_report(raw)


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct amount text with its float value and the positive-value verdict."""
    texts = C.distinct_amount_texts(read_table(spark, root, RAW_TABLE))
    value = A.parse_amount("raw")
    return texts.select("raw", value.alias("value"),
                        A.is_positive_amount(value).alias("passes"))


def parse_amounts_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct amount text read exactly as decimal(18,2), grouping understood."""
    texts = C.distinct_amount_texts(read_table(spark, root, RAW_TABLE))
    return texts.select("raw", A.parse_amount_decimal("raw").alias("amount"))


def drop_first_row_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row except one copy of each file's first line."""
    raw = C.with_row_identity(read_table(spark, root, RAW_TABLE))
    return C.drop_first_row(raw, ["source_file"], ["line_no"]).select(*RAW_COLUMNS)


def header_rows_in_data(spark: SparkSession, root: str) -> DataFrame:
    """Header lines that were read as data."""
    return C.header_rows(read_table(spark, root, RAW_TABLE))


def duplicate_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """File lines read more than once."""
    return C.duplicate_lines(read_table(spark, root, RAW_TABLE))


def amount_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per tenant, amount column and format class."""
    return C.amount_profile(read_table(spark, root, RAW_TABLE))


def clean_totals_by_tenant(spark: SparkSession, root: str,
                           run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Finite order values and quoted totals summed per tenant."""
    return C.clean_totals(clean_financials(spark, root, run_ts))


def top_tenants_by_clean_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten tenants with the greatest clean order value."""
    return C.top_tenants(clean_totals_by_tenant(spark, root), k)


def duplicate_order_ids(spark: SparkSession, root: str,
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Order ids on two or more kept lines of a tenant."""
    kept = C.clean_financials(load_raw(spark, root), run_ts,
                              keep=("tenant", "source_file", "line_no"))
    return C.duplicate_order_ids(kept).select("tenant", "IDCOMMESSA", "lines", "files")


def approx_distinct_orders(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids per tenant among clean rows (HyperLogLog++)."""
    clean = clean_financials(spark, root)
    return (clean.groupBy(F.col("client_id_fk").alias("tenant"))
            .agg(F.approx_count_distinct("IDCOMMESSA", rsd).cast("double")
                 .alias("distinct_orders")))


def approx_order_value_quantiles(spark: SparkSession, root: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of finite clean order values per tenant."""
    clean = clean_financials(spark, root)
    v = F.col("VALORE_ORDINE")
    finite = clean.where(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (finite.groupBy(F.col("client_id_fk").alias("tenant")).agg(q.alias("q"))
            .select("tenant", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer codes per tenant of the raw table; 0 when none."""
    raw = read_table(spark, root, RAW_TABLE)
    code = A.strip_space("CODICE_CLIENTE")
    return (raw.groupBy(K.first_segment("source_file").alias("tenant"))
            .agg(F.approx_count_distinct(F.when(code != "", code), rsd).cast("double")
                 .alias("distinct_customers")))


def order_date_profile(spark: SparkSession, root: str) -> DataFrame:
    """Order-date formats per tenant: real dates, placeholders, impossible days."""
    return C.order_date_profile(read_table(spark, root, RAW_TABLE))


def latest_snapshot_clean(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS,
                          output_root: str | None = None) -> DataFrame:
    """Clean rows of each tenant's most recently landed file only.

    With ``output_root`` they also replace every tenant's clean output there.
    """
    raw = load_raw(spark, root)
    latest = bounded_broadcast(C.latest_files(raw))
    rows = raw.join(latest, "source_file", "left_semi")
    clean = C.clean_financials(rows, run_ts, first_row_scope="file", keep=("source_file",))
    clean = clean.select("source_file", *C.CLEAN_COLUMNS)
    if output_root is not None:
        checkpoint_root(spark)
        clean = clean.checkpoint()
        kept = {r[0] for r in clean.select("client_id_fk").distinct().collect()}
        every = {r.tenant for r in raw.select("tenant").distinct().collect()}
        write_clean(clean.select(*C.CLEAN_COLUMNS), output_root, kept, every - kept)
    return clean


# ---------------------------------------------------------------------------
# The cleaning job proper: catalog tables in, Parquet out, all tenants in one run.

# Clean rows that one task writes.
ROWS_PER_FILE = 1_000_000


def clean_output_path(output_root: str, tenant: str) -> str:
    """``{output_root}/clean_data/{lower tenant}``; case twins share it."""
    return f"{output_root.rstrip('/')}/{K.CLEAN_ZONE}/{tenant.lower()}"


def write_clean(clean: DataFrame, output_root: str, tenants: Iterable[str],
                emptied: Iterable[str] = (), batch_id: int | None = None) -> None:
    """Replace the clean output of all ``tenants`` in one Spark job.

    Every exact tenant owns the sub-folder ``tenant=<tenant>`` of its lower-cased folder,
    so case twins leave each other alone; the files keep every clean column.  With
    ``batch_id`` only that batch's folder inside it is replaced, which appends new batches.

    The rows go to a partitioned table made for the write, whose partitions lie in those
    folders.  Spark moves new files into place, and old ones away, when the job commits, so
    a job that fails or is killed before leaves the earlier output.  ``emptied`` names
    tenants without rows; a write replaces no partition that gets none.
    """
    spark = clean.sparkSession
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName

    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def folder(tenant: str) -> str:
        own = f"{clean_output_path(output_root, tenant)}/tenant={escape(tenant)}"
        return own if batch_id is None else f"{own}/batch={batch_id}"

    for tenant in emptied:
        spark.createDataFrame([], clean.schema).write.mode("overwrite").parquet(folder(tenant))
    places = " ".join(f"PARTITION (tenant = {text(t)}) LOCATION {text(folder(t))}"
                      for t in sorted(tenants))
    if not places:
        return
    table = f"clean_write_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in clean.schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, tenant string) USING parquet "
              f"OPTIONS (path {text(scratch_path(spark, 'clean-write'))}, "
              "partitionOverwriteMode 'dynamic') PARTITIONED BY (tenant)")
    try:
        spark.sql(f"ALTER TABLE {table} ADD {places}")
        # Spark names a file by its task, so no two tenants share one: files of equal names
        # would replace each other on the drive.  A large tenant is split over several tasks.
        tasks, first = 0, []
        for owner, rows in clean.groupBy("client_id_fk").count().collect():
            parts = -(-rows // ROWS_PER_FILE)
            first.append((owner, tasks, parts))
            tasks += parts
        numbered = spark.createDataFrame(first, "tenant string, first int, parts int")
        task = F.col("first") + F.pmod(F.xxhash64(*clean.columns), "parts").cast("int")
        (clean.join(F.broadcast(numbered), F.col("client_id_fk") == F.col("tenant"))
         .repartitionById(max(tasks, 1), task).select(*clean.columns, "tenant")
         .write.insertInto(table, overwrite=True))
    finally:
        # The table is external: only its entry in the catalog goes.
        spark.sql(f"DROP TABLE {table}")


def read_clean_folder(spark: SparkSession, path: str, schema: str = C.CLEAN_SCHEMA) -> DataFrame:
    """Read every clean Parquet file under ``path`` with the clean schema."""
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(path))


def read_clean(spark: SparkSession, output_root: str, tenant: str,
               amount_mode: str = "float") -> DataFrame:
    """Read one tenant's clean rows back (its case twins' rows are skipped).

    ``amount_mode`` is the one that the rows were written with.
    """
    schema = C.CLEAN_SCHEMA
    if amount_mode == "decimal":
        schema = schema.replace(" float", " decimal(18,2)")
    return (read_clean_folder(spark, clean_output_path(output_root, tenant), schema)
            .where(F.col("client_id_fk") == tenant).select(*C.CLEAN_COLUMNS))


def run_clean_job(spark: SparkSession, tenant: str, catalog_db: str, output_root: str,
                  run_ts: datetime, **options) -> dict:
    """Clean one tenant's catalog table; see :func:`run_clean_jobs`."""
    return run_clean_jobs(spark, {tenant: catalog_db}, output_root, run_ts, **options)[0]


def run_clean_jobs(spark: SparkSession, catalog_dbs: Mapping[str, str], output_root: str,
                   run_ts: datetime, table: str = CATALOG_TABLE, drop_first_row: bool = True,
                   amount_mode: str = "float") -> list[dict]:
    """Clean the catalog table of every tenant and write all of them as Parquet.

    ``catalog_dbs`` names each tenant's database.  The number of Spark jobs does not depend
    on the number of tenants.  Tables are read with every column as text.  When several
    tenants share a database (case twins), only rows from files staged under a tenant's own
    folder are its own.  The parsed rows are written once; the output and the report per
    tenant both come from there.  Dropped rows are logged as a warning and never fail the
    job.  ``amount_mode`` ``decimal`` writes exact decimal(18,2) amounts instead of 32-bit
    floats.
    """
    zone = f"/{K.CATALOG_ZONE}/"

    def narrow(src: DataFrame, tenant: Column) -> DataFrame:
        # The file's key as written: Spark reports paths URL-encoded.
        key = F.url_decode(F.replace(F.col(C.ROW_FILE), F.lit("+"), F.lit("%2B")))
        return src.withColumnsRenamed({"row_file": C.ROW_FILE, "row_pos": C.ROW_POS}).select(
            C.ORDER_ID, *C.AMOUNT_COLUMNS, *C.ROW_ID, key.alias("_key"), tenant.alias("tenant"))

    def rows_of(tenant: str) -> DataFrame:
        key = F.col("_key")
        return narrow(catalog.read_placed(spark, catalog_dbs[tenant], table), F.lit(tenant)).where(
            key.contains(f"/{tenant}{zone}") | ~key.contains(zone))

    def own_folder(tenant: str) -> tuple[str, tuple[str, str]] | None:
        """The tenant's own staged folder, if its table is made of such folders, and its layout."""
        found = catalog.layout(spark, catalog_dbs[tenant], table)
        root, _, end = found[0].rpartition(zone) if found else ("", "", "")
        root, _, owners = root.rpartition("/")
        folder = f"{root}/{tenant}{zone}{end}"
        if tenant not in owners.strip("{}").split(",") or "/" in end or re.search(r"[][{}*?\\]", folder):
            return None
        return folder, found[1]

    if not catalog_dbs:
        return []
    alone, together = [], defaultdict(dict)
    for tenant, own in zip(catalog_dbs, side_by_side(own_folder, catalog_dbs)):
        if own:
            together[own[1]][own[0]] = tenant
        else:
            alone.append(tenant)
    sources = []
    for (columns, multiline), owners in together.items():
        try:
            sources.append(narrow(catalog.read_folders(spark, owners, columns, multiline), F.col("owner")))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            # A folder is gone since its table was registered; by name, such a table is empty.
            alone.extend(owners.values())
    src = union_all([*sources, *side_by_side(rows_of, alone)])
    if drop_first_row:
        src = C.drop_first_row(src, ["tenant"], ["_key", C.ROW_POS],
                               identity=("tenant", *C.ROW_ID), method="single")
    value = F.col("VALORE_ORDINE")
    reason = (F.when(A.is_positive_amount(value), "kept")
              .when(F.col(C.VALUE_RAW).isNull(), "missing")
              .when(value.isNull(), "unparseable").otherwise("non_positive"))
    parsed = store(C.parsed_amounts(src, amount_mode).select(
        F.col(C.ORDER_ID).cast("string").alias("IDCOMMESSA"), "VALORE_ORDINE",
        "TOTALE_PREVENTIVO_COMMERCIALE", F.col("tenant").alias("client_id_fk"),
        F.lit(K.date_label(run_ts)).alias("processed_date"), reason.alias("reason")), "parsed")
    counts = {(r[0], r[1]): r[2] for r in
              parsed.groupBy("client_id_fk", "reason").count().collect()}
    reports = []
    for tenant in catalog_dbs:
        n = {c: counts.get((tenant, c), 0)
             for c in ("kept", "missing", "unparseable", "non_positive")}
        total = sum(n.values())
        reports.append({"tenant": tenant, "path": clean_output_path(output_root, tenant),
                        "input_rows": total, **n, "dropped": total - n["kept"]})
        if total > n["kept"]:
            log.warning("tenant %s: dropped %d of %d rows (missing %d, unparseable %d, "
                        "non-positive %d)", tenant, total - n["kept"], total, n["missing"],
                        n["unparseable"], n["non_positive"])
    write_clean(parsed.where("reason = 'kept'").drop("reason"), output_root,
                [r["tenant"] for r in reports if r["kept"]],
                [r["tenant"] for r in reports if not r["kept"]])
    return reports


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views), used by
# the tests to check the jobs above value for value.

_NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPECIAL_RE = r"[+-]?(NaN|Infinity)"


def parse_sql(col: str) -> str:
    """DuckDB form of :func:`ledgerlane.functions.amounts.parse_amount`."""
    s = f"regexp_replace(replace({col}, ',', '.'), '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({s}, '{_NUMBER_RE}') "
            f"OR regexp_full_match({s}, '{_SPECIAL_RE}') THEN TRY_CAST({s} AS FLOAT) END)")


_RAW_NUMBERED = """
WITH r AS (SELECT *, split_part(source_file, '/', 1) AS tenant FROM order_amounts_raw),
n AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY source_file, line_no) AS rn FROM r),
p AS (SELECT *, {v} AS v, {q} AS q FROM n WHERE rn > 1)
""".format(v=parse_sql("VALORE_ORDINE_RAW"), q=parse_sql("TOTALE_PREVENTIVO_COMMERCIALE_RAW"))

CLEAN_FINANCIALS_SQL = _RAW_NUMBERED + """
SELECT IDCOMMESSA, v AS VALORE_ORDINE, q AS TOTALE_PREVENTIVO_COMMERCIALE,
       tenant AS client_id_fk, '2024-03-05' AS processed_date
FROM p WHERE coalesce(isnan(v) OR v > 0, false)
"""

DQ_DROP_REPORT_SQL = _RAW_NUMBERED + """
SELECT tenant, count(*) AS input_rows,
       count(*) FILTER (WHERE coalesce(isnan(v) OR v > 0, false)) AS kept,
       count(*) FILTER (WHERE NOT coalesce(isnan(v) OR v > 0, false)) AS dropped,
       count(*) FILTER (WHERE VALORE_ORDINE_RAW IS NULL) AS missing,
       count(*) FILTER (WHERE VALORE_ORDINE_RAW IS NOT NULL AND v IS NULL) AS unparseable,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT (isnan(v) OR v > 0)) AS non_positive
FROM p GROUP BY tenant
"""

PARSE_AMOUNTS_SQL = """
WITH t AS (SELECT VALORE_ORDINE_RAW AS raw FROM order_amounts_raw
           UNION SELECT TOTALE_PREVENTIVO_COMMERCIALE_RAW FROM order_amounts_raw),
v AS (SELECT raw, {v} AS value FROM t WHERE raw IS NOT NULL)
SELECT raw, value, coalesce(isnan(value) OR value > 0, false) AS passes FROM v
""".format(v=parse_sql("raw"))

PARSE_AMOUNTS_DECIMAL_SQL = r"""
WITH t AS (SELECT VALORE_ORDINE_RAW AS raw FROM order_amounts_raw
           UNION SELECT TOTALE_PREVENTIVO_COMMERCIALE_RAW FROM order_amounts_raw),
s AS (SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s FROM t WHERE raw IS NOT NULL),
n AS (SELECT raw, CASE WHEN regexp_full_match(s, '[+-]?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?')
                       THEN replace(replace(s, '.', ''), ',', '.') ELSE replace(s, ',', '.') END AS n
      FROM s)
SELECT raw, CASE WHEN regexp_full_match(n, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(round(TRY_CAST(n AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount
FROM n
"""

DROP_FIRST_ROW_PER_FILE_SQL = """
SELECT source_file, line_no, IDCOMMESSA, VALORE_ORDINE_RAW, TOTALE_PREVENTIVO_COMMERCIALE_RAW,
       DATA_ORDINE, CODICE_CLIENTE, STATO, DESCRIZIONE, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn
      FROM order_amounts_raw) WHERE rn > 1
"""

HEADER_ROWS_IN_DATA_SQL = r"""
WITH f AS (SELECT source_file, min(line_no) AS m FROM order_amounts_raw GROUP BY source_file)
SELECT split_part(o.source_file, '/', 1) AS tenant, o.source_file, o.line_no,
       o.line_no = f.m AS is_first_line, count(*) AS copies
FROM order_amounts_raw o JOIN f USING (source_file)
WHERE upper(regexp_replace(o.IDCOMMESSA, '^\s+|\s+$', '', 'g')) = 'IDCOMMESSA'
GROUP BY ALL
"""

DUPLICATE_RAW_LINES_SQL = """
SELECT source_file, line_no, split_part(source_file, '/', 1) AS tenant, count(*) AS copies
FROM order_amounts_raw GROUP BY source_file, line_no HAVING count(*) > 1
"""

AMOUNT_FORMAT_PROFILE_SQL = r"""
WITH c AS (SELECT split_part(source_file, '/', 1) AS tenant, 'VALORE_ORDINE_RAW' AS column_name,
                  VALORE_ORDINE_RAW AS x FROM order_amounts_raw
           UNION ALL
           SELECT split_part(source_file, '/', 1), 'TOTALE_PREVENTIVO_COMMERCIALE_RAW',
                  TOTALE_PREVENTIVO_COMMERCIALE_RAW FROM order_amounts_raw),
s AS (SELECT tenant, column_name, x, regexp_replace(x, '^\s+|\s+$', '', 'g') AS s FROM c)
SELECT tenant, column_name,
       CASE WHEN x IS NULL THEN 'missing' WHEN s = '' THEN 'blank'
            WHEN starts_with(s, '-') THEN 'negative'
            WHEN regexp_full_match(s, '[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?') THEN 'grouped'
            WHEN regexp_full_match(s, '[0-9]+,[0-9]+') THEN 'comma_decimal'
            WHEN regexp_full_match(s, '[0-9]+\.[0-9]+') THEN 'dot_decimal'
            WHEN regexp_full_match(s, '[0-9]+') THEN 'integer' ELSE 'other' END AS format_class,
       count(*) AS rows
FROM s GROUP BY ALL
"""

CLEAN_TOTALS_BY_TENANT_SQL = "WITH clean AS (" + CLEAN_FINANCIALS_SQL + """)
SELECT client_id_fk, count(*) AS rows,
       count(*) FILTER (WHERE isfinite(VALORE_ORDINE)) AS finite_rows,
       coalesce(sum(CAST(VALORE_ORDINE AS DOUBLE)) FILTER (WHERE isfinite(VALORE_ORDINE)), 0)
           AS order_value,
       count(*) FILTER (WHERE isfinite(TOTALE_PREVENTIVO_COMMERCIALE)) AS quoted_rows,
       coalesce(sum(CAST(TOTALE_PREVENTIVO_COMMERCIALE AS DOUBLE))
                FILTER (WHERE isfinite(TOTALE_PREVENTIVO_COMMERCIALE)), 0) AS quoted_total
FROM clean GROUP BY client_id_fk
"""

TOP_TENANTS_BY_CLEAN_VALUE_SQL = "WITH t AS (" + CLEAN_TOTALS_BY_TENANT_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY order_value DESC, client_id_fk) AS INTEGER) AS rank,
       client_id_fk AS tenant, order_value
FROM t ORDER BY order_value DESC, client_id_fk LIMIT 10
"""

DUPLICATE_ORDER_IDS_SQL = _RAW_NUMBERED + """
, k AS (SELECT DISTINCT tenant, IDCOMMESSA, source_file, line_no FROM p
        WHERE coalesce(isnan(v) OR v > 0, false) AND IDCOMMESSA IS NOT NULL)
SELECT tenant, IDCOMMESSA, count(*) AS lines, count(DISTINCT source_file) AS files
FROM k GROUP BY tenant, IDCOMMESSA HAVING count(*) >= 2
"""

LATEST_SNAPSHOT_CLEAN_SQL = """
WITH r AS (SELECT *, split_part(source_file, '/', 1) AS tenant FROM order_amounts_raw),
l AS (SELECT tenant, arg_max(source_file, (landed_at, source_file)) AS source_file
      FROM r GROUP BY tenant),
n AS (SELECT r.*, row_number() OVER (PARTITION BY r.source_file ORDER BY line_no) AS rn
      FROM r JOIN l USING (source_file)),
p AS (SELECT *, {v} AS v, {q} AS q FROM n WHERE rn > 1)
SELECT source_file, IDCOMMESSA, v AS VALORE_ORDINE, q AS TOTALE_PREVENTIVO_COMMERCIALE,
       tenant AS client_id_fk, '2024-03-05' AS processed_date
FROM p WHERE coalesce(isnan(v) OR v > 0, false)
""".format(v=parse_sql("VALORE_ORDINE_RAW"), q=parse_sql("TOTALE_PREVENTIVO_COMMERCIALE_RAW"))

ORDER_DATE_PROFILE_SQL = r"""
WITH s AS (SELECT split_part(source_file, '/', 1) AS tenant, DATA_ORDINE AS d,
                  regexp_replace(DATA_ORDINE, '^\s+|\s+$', '', 'g') AS s, landed_at
           FROM order_amounts_raw),
c AS (SELECT tenant, landed_at,
             CASE WHEN d IS NULL OR s = '' THEN 'missing'
                  WHEN s = '00/00/0000' THEN 'placeholder'
                  WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       AND try_strptime(s, '%d/%m/%Y') IS NOT NULL THEN 'dmy'
                  WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(s, '%Y-%m-%d') IS NOT NULL THEN 'iso'
                  WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       OR regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'impossible'
                  ELSE 'other' END AS date_class, s FROM s),
p AS (SELECT *, CASE WHEN date_class = 'dmy' THEN CAST(strptime(s, '%d/%m/%Y') AS DATE)
                     WHEN date_class = 'iso' THEN CAST(strptime(s, '%Y-%m-%d') AS DATE) END
                AS order_date FROM c)
SELECT tenant, date_class, count(*) AS rows,
       count(*) FILTER (WHERE order_date > CAST(landed_at AS DATE)) AS after_landing,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM p GROUP BY ALL"""
