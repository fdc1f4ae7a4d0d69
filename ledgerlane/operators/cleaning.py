"""Cleaning of the raw financial table.

The raw table holds one row per line read from the staged ``;`` CSV files of a
tenant.  Cleaning drops the first row (a header or a real line, whatever it
holds), parses the two locale amounts, keeps rows whose order value is above
zero and stamps the tenant and run date.  All of it is one scan, a filter and a
projection; removing the first row adds one small aggregate whose result (one
row per group) is broadcast after a size check.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import amounts as A
from ledgerlane.functions import keys as K
from ledgerlane.session import bounded_broadcast, settle

VALUE_RAW = "VALORE_ORDINE_RAW"
QUOTE_RAW = "TOTALE_PREVENTIVO_COMMERCIALE_RAW"
ORDER_ID = "IDCOMMESSA"
AMOUNT_COLUMNS = (VALUE_RAW, QUOTE_RAW)

# Text columns of a staged sales file, in file order.
RAW_TEXT_COLUMNS = ("IDCOMMESSA", "VALORE_ORDINE_RAW", "TOTALE_PREVENTIVO_COMMERCIALE_RAW",
                    "DATA_ORDINE", "CODICE_CLIENTE", "STATO", "DESCRIZIONE")

# Columns of the clean table, in order.
CLEAN_COLUMNS = ("IDCOMMESSA", "VALORE_ORDINE", "TOTALE_PREVENTIVO_COMMERCIALE",
                 "client_id_fk", "processed_date")
CLEAN_SCHEMA = ("IDCOMMESSA string, VALORE_ORDINE float, TOTALE_PREVENTIVO_COMMERCIALE float, "
                "client_id_fk string, processed_date string")

# Hidden row-identity columns added at the scan.
ROW_FILE = "_row_file"
ROW_POS = "_row_pos"
ROW_ID = (ROW_FILE, ROW_POS)


def with_row_identity(scan: DataFrame) -> DataFrame:
    """Add a stable identity to every row of a Parquet scan: its file and index there.

    The columns must be taken directly on the scan, before any shuffle.
    """
    return scan.withColumn(ROW_FILE, F.col("_metadata.file_path")).withColumn(
        ROW_POS, F.col("_metadata.row_index"))


def with_tenant(raw: DataFrame, source_col: str = "source_file") -> DataFrame:
    """``tenant`` = text before the first ``/`` of the staged key, case kept."""
    return raw.withColumn("tenant", K.first_segment(source_col))


def drop_first_row(df: DataFrame, by: Sequence[str], order: Sequence[str],
                   identity: Sequence[str] = ROW_ID, method: str = "lookup") -> DataFrame:
    """Remove exactly one row per group ``by``: the smallest by ``order``.

    Copies of the first row are told apart by the row identity, so one copy
    goes and the others stay.  The work avoids sorting the data:

    1. a hash aggregate takes the minimum of the last order column per
       (group, leading order columns) - one row per file for the usual
       ``(source_file, line_no)`` order;
    2. the group's first key is the minimum over that small result;
    3. the rows holding a first key (the first line and its copies) are
       found with a broadcast join, and the smallest identity among them is
       the one row removed by a broadcast anti join.

    The first keys are measured before they are broadcast (one per group);
    the removed rows, one per group too, follow the same verdict.  Beyond
    the bound both joins shuffle instead.

    That reads the (narrow) key columns three times, which columnar input
    makes cheap.  For text input, where every read parses the whole file,
    ``method="single"`` finds the first rows with one partially aggregated
    minimum over (order, identity) instead: one extra read, at the price of
    a sort-based aggregate.
    """
    by, order, identity = list(by), list(order), list(identity)
    if method == "single":
        ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
        ids = [F.col(c).alias(f"_i{i}") for i, c in enumerate(identity)]
        firsts = (df.groupBy(*by)
                  .agg(F.min(F.struct(*ordering, *ids)).alias("_first"))
                  .select(*[F.col(f"_first._i{i}").alias(c) for i, c in enumerate(identity)]))
        return df.join(bounded_broadcast(firsts), identity, "left_anti")
    if method != "lookup":
        raise ValueError(f"unknown method {method!r}")
    lead, last = order[:-1], order[-1]
    per_lead = df.groupBy(*by, *lead).agg(F.min(last).alias(last))
    if lead:
        ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
        first_keys = (per_lead.groupBy(*by)
                      .agg(F.min(F.struct(*ordering)).alias("_k"))
                      .select(*by, *[F.col(f"_k._o{i}").alias(c) for i, c in enumerate(order)]))
    else:
        first_keys = per_lead
    keys = [*by, *order]
    first_keys, small = settle(first_keys)
    candidates = df.select(*keys, *identity).join(
        F.broadcast(first_keys) if small else first_keys, keys)
    ids = [F.col(c).alias(f"_i{i}") for i, c in enumerate(identity)]
    firsts = (candidates.groupBy(*by)
              .agg(F.min(F.struct(*ids)).alias("_first"))
              .select(*[F.col(f"_first._i{i}").alias(c) for i, c in enumerate(identity)]))
    # One identity per group, so no more rows than the first keys just measured.
    return df.join(F.broadcast(firsts) if small else firsts, identity, "left_anti")


def parsed_amounts(df: DataFrame, amount_mode: str = "float") -> DataFrame:
    """Add ``VALORE_ORDINE`` and ``TOTALE_PREVENTIVO_COMMERCIALE`` parsed.

    ``amount_mode`` ``float`` reads a decimal comma into a 32-bit float;
    ``decimal`` reads exact cents as decimal(18,2) and understands European
    thousands grouping (``1.234,56``).
    """
    if amount_mode == "float":
        parse = A.parse_amount
    elif amount_mode == "decimal":
        parse = A.parse_amount_decimal
    else:
        raise ValueError(f"unknown amount_mode {amount_mode!r}")
    return df.withColumns({"VALORE_ORDINE": parse(VALUE_RAW),
                           "TOTALE_PREVENTIVO_COMMERCIALE": parse(QUOTE_RAW)})


def clean_rows(df: DataFrame, run_ts: datetime, tenant_col: str = "tenant",
               keep: Sequence[str] = (), amount_mode: str = "float") -> DataFrame:
    """Parse, keep positive order values, and project the clean columns.

    ``keep`` names extra input columns to carry in front of the clean ones.
    """
    parsed = parsed_amounts(df, amount_mode)
    return (parsed.where(A.is_positive_amount("VALORE_ORDINE"))
            .select(*keep,
                    F.col(ORDER_ID).cast("string").alias("IDCOMMESSA"),
                    "VALORE_ORDINE", "TOTALE_PREVENTIVO_COMMERCIALE",
                    F.col(tenant_col).alias("client_id_fk"),
                    F.lit(K.date_label(run_ts)).alias("processed_date")))


def clean_financials(raw: DataFrame, run_ts: datetime, first_row_scope: str = "tenant",
                     keep: Sequence[str] = (), amount_mode: str = "float") -> DataFrame:
    """The cleaning job over a raw table with row identity and ``tenant``.

    ``first_row_scope`` is ``tenant`` (one row per tenant's table, smallest
    ``(source_file, line_no)``), ``file`` (one per staged file) or ``none``.
    """
    if first_row_scope == "tenant":
        raw = drop_first_row(raw, ["tenant"], ["source_file", "line_no"])
    elif first_row_scope == "file":
        raw = drop_first_row(raw, ["source_file"], ["line_no"])
    elif first_row_scope != "none":
        raise ValueError(f"unknown first_row_scope {first_row_scope!r}")
    return clean_rows(raw, run_ts, keep=keep, amount_mode=amount_mode)


def drop_report(rows: DataFrame, by: Sequence[str] = ("tenant",)) -> DataFrame:
    """Rows kept and dropped per group, split by reason.

    ``missing``: order value NULL; ``unparseable``: text that parses to NULL;
    ``non_positive``: zero, negative zero or below.  input_rows = kept + dropped.
    """
    raw = F.col(VALUE_RAW)
    value = A.parse_amount(raw)
    positive = A.is_positive_amount(value)
    out = (rows.groupBy(*by)
           .agg(F.count(F.lit(1)).alias("input_rows"),
                F.count_if(positive).alias("kept"),
                F.count_if(raw.isNull()).alias("missing"),
                F.count_if(raw.isNotNull() & value.isNull()).alias("unparseable"),
                F.count_if(value.isNotNull() & ~positive).alias("non_positive")))
    return out.select(*by, "input_rows", "kept",
                      (F.col("missing") + F.col("unparseable") + F.col("non_positive"))
                      .alias("dropped"),
                      "missing", "unparseable", "non_positive")


def clean_totals(clean: DataFrame) -> DataFrame:
    """Rows, finite order value and quoted totals per tenant of clean rows."""
    v = F.col("VALORE_ORDINE")
    q = F.col("TOTALE_PREVENTIVO_COMMERCIALE")
    finite_v = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    finite_q = q.isNotNull() & ~F.isnan(q) & (F.abs(q) != F.lit(float("inf")))
    return (clean.groupBy("client_id_fk")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(finite_v).alias("finite_rows"),
                 F.coalesce(F.sum(F.when(finite_v, v.cast("double"))), F.lit(0.0))
                 .alias("order_value"),
                 F.count_if(finite_q).alias("quoted_rows"),
                 F.coalesce(F.sum(F.when(finite_q, q.cast("double"))), F.lit(0.0))
                 .alias("quoted_total")))


def top_tenants(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k tenants with the greatest order value; ties by tenant ascending.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    its own top k and only those reach the final merge.
    """
    top = totals.orderBy(F.col("order_value").desc(), F.col("client_id_fk").asc()).limit(k)
    from pyspark.sql import Window
    return (top.select(F.row_number().over(
                Window.orderBy(F.col("order_value").desc(), F.col("client_id_fk").asc()))
                .cast("int").alias("rank"),
                F.col("client_id_fk").alias("tenant"), "order_value"))


def duplicate_order_ids(kept: DataFrame) -> DataFrame:
    """Order ids found on two or more distinct kept lines of a tenant."""
    lines = (kept.where(F.col(ORDER_ID).isNotNull())
             .select("tenant", ORDER_ID, "source_file", "line_no").distinct())
    return (lines.groupBy("tenant", ORDER_ID)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("source_file").alias("files"))
            .where(F.col("lines") >= 2))


def header_rows(raw: DataFrame) -> DataFrame:
    """Lines whose order id reads ``IDCOMMESSA``: a header taken for data."""
    per_line = (raw.where(F.upper(A.strip_space(ORDER_ID)) == ORDER_ID)
                .groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies")))
    firsts = raw.groupBy("source_file").agg(F.min("line_no").alias("_min_line"))
    return (per_line.join(firsts, "source_file")
            .select(K.first_segment("source_file").alias("tenant"), "source_file", "line_no",
                    (F.col("line_no") == F.col("_min_line")).alias("is_first_line"), "copies"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """File lines read more than once."""
    return (raw.groupBy("source_file", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("source_file", "line_no", K.first_segment("source_file").alias("tenant"),
                    "copies"))


def amount_profile(raw: DataFrame) -> DataFrame:
    """Rows per (tenant, amount column, format class)."""
    cells = raw.select(
        K.first_segment("source_file").alias("tenant"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     A.amount_format_class(c).alias("format_class"))
                            for c in AMOUNT_COLUMNS])).alias("cell"))
    return (cells.groupBy("tenant", "cell.column_name", "cell.format_class")
            .agg(F.count(F.lit(1)).alias("rows")))


def distinct_amount_texts(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL text of both amount columns, as ``raw``."""
    cells = raw.select(F.explode(F.array(*[F.col(c) for c in AMOUNT_COLUMNS])).alias("raw"))
    return cells.where(F.col("raw").isNotNull()).distinct()


def latest_files(raw: DataFrame) -> DataFrame:
    """Each tenant's most recently landed file (greatest landed_at, then source_file)."""
    return (raw.groupBy("tenant")
            .agg(F.max(F.struct("landed_at", "source_file")).alias("_l"))
            .select(F.col("_l.source_file").alias("source_file")))


# Order-date classes of the date profile.
DATE_CLASSES = ("missing", "placeholder", "dmy", "iso", "impossible", "other")


def order_dates(raw: DataFrame) -> DataFrame:
    """Classify each raw order-date text and parse it where it is a real date.

    ``dmy`` is ``dd/mm/yyyy`` and ``iso`` is ``yyyy-mm-dd``, both real
    calendar dates; ``placeholder`` is ``00/00/0000``; ``impossible`` has
    one of the two shapes but no such day exists; ``missing`` is NULL or
    blank; anything else is ``other``.
    """
    s = A.strip_space("DATA_ORDINE")
    dmy = F.try_to_timestamp(s, F.lit("dd/MM/yyyy")).cast("date")
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date")
    shaped = s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") | s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    cls = (F.when(F.col("DATA_ORDINE").isNull() | (s == ""), "missing")
            .when(s == "00/00/0000", "placeholder")
            .when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & dmy.isNotNull(), "dmy")
            .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & iso.isNotNull(), "iso")
            .when(shaped, "impossible")
            .otherwise("other"))
    return raw.withColumn("date_class", cls).withColumn(
        "order_date", F.when(cls == "dmy", dmy).when(cls == "iso", iso))


def order_date_profile(raw: DataFrame) -> DataFrame:
    """Rows per tenant and date class, with the dates that lie after landing."""
    dated = order_dates(raw)
    return (dated.groupBy(K.first_segment("source_file").alias("tenant"), "date_class")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("order_date") > F.to_date("landed_at")).alias("after_landing"),
                 F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")))
