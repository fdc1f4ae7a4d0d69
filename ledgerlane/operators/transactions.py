"""Transactions with their surroundings, and account balances over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.operators.ledger import account_rollup
from ledgerlane.session import bounded_broadcast, checkpoint_root

FACT_COLUMNS = ("ID", "tenant", "doc_date", "amount", "currency", "customer_id", "customer_name",
                "customer_country", "snapshot_at", "account_type", "root_code", "cost_center")


def label(c: str) -> Column:
    """A code such as a currency without surrounding spaces, in upper case."""
    return F.upper(F.trim(c))


def finite(c: str) -> Column:
    """The value, or null where it is NaN or infinite."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c))


def with_snapshots(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``s``: the customer's last snapshot up to the document date, or else its first.

    Snapshots and transactions are put into one order by customer and time and cut into
    ranges, so a busy customer spans several.  The last snapshot is carried forward within
    a range; one row per customer and range holds what the ranges before it end with.
    """
    checkpoint_root(txns.sparkSession)
    customer = ["customer_id", "tenant"]
    snapshot = F.struct("extracted_at", "name", "country")
    seen = (customers.where(F.col("customer_id").isNotNull() & F.col("tenant").isNotNull())
            .select(*customer, snapshot.alias("_s")).distinct()
            .withColumn("_at", F.col("_s.extracted_at")).withColumn("_order", F.xxhash64("_s")))
    rows = txns.select("*", F.col("doc_date").alias("_at"), F.xxhash64("ID").alias("_order"),
                       F.lit(True).alias("_txn"))
    order = ["_at", F.col("_txn").asc_nulls_first(), "_order"]
    parts = int(txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the ranges are written once.
    ranged = (rows.unionByName(seen, allowMissingColumns=True)
              .repartitionByRange(parts, *customer, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    dated = F.when(F.col("_s.extracted_at").isNotNull(), F.col("_s"))
    ranges = Window.partitionBy(*customer).orderBy("_range")
    ends = (ranged.where("_s is not null").groupBy(*customer, "_range")
            .agg(F.max(dated).alias("_last"), F.min("_s").alias("_first")))
    # Every range of a customer needs a row, also one without snapshots.
    ends = (ranged.where("customer_id is not null and tenant is not null")
            .select(*customer, "_range").distinct().join(ends, [*customer, "_range"], "left")
            .select(*customer, "_range",
                    F.max("_last").over(ranges.rowsBetween(Window.unboundedPreceding, -1))
                    .alias("_before"),
                    F.min("_first").over(Window.partitionBy(*customer)).alias("_first")))
    within = (Window.partitionBy("_range", *customer).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.withColumn("_within", F.max(dated).over(within)).where("_txn").drop("_s")
            .join(bounded_broadcast(ends), [*customer, "_range"], "left")
            .withColumn("s", F.when(F.col("_at").isNotNull(), F.coalesce("_within", "_before")))
            .withColumn("s", F.coalesce("s", "_first"))
            .select(*txns.columns, "s"))


def transaction_facts(txns: DataFrame, customers: DataFrame, accounts: DataFrame,
                      extras: DataFrame) -> DataFrame:
    """Each transaction with the customer as known on its date, its account and cost centre.

    That is its last snapshot up to the document date, or the first when all are later.
    """
    chart = bounded_broadcast(
        accounts.select("account_id", label("account_type").alias("account_type"))
        .join(account_rollup(accounts).select("account_id", "root_code"), "account_id"))
    centres = (extras.where(F.col("cost_center").isNotNull()).groupBy("ID")
               .agg(F.max(F.struct("updated_at", "cost_center")).alias("centre")))
    rows = txns.select("ID", "tenant", "doc_date", "amount", label("currency").alias("currency"),
                       "customer_id", "account_id")
    return (with_snapshots(rows, customers)
            .join(chart, "account_id", "left")
            .join(centres, "ID", "left")
            .select("ID", "tenant", "doc_date", "amount", "currency", "customer_id",
                    F.col("s.name").alias("customer_name"),
                    F.col("s.country").alias("customer_country"),
                    F.col("s.extracted_at").alias("snapshot_at"), "account_type", "root_code",
                    F.col("centre.cost_center").alias("cost_center")))


def monthly_balances(txns: DataFrame) -> DataFrame:
    """Opening balance, movement and closing balance per account, currency and month.

    Transactions are summed per month first, so the running sums go over as many
    rows as there are months, however busy an account is.  A balance appears in every
    month in which its tenant has a transaction, from its own first month on.
    """
    balance = ["tenant", "account_id", "currency"]
    moved = (txns.groupBy("tenant", "account_id", label("currency").alias("currency"),
                          F.trunc("doc_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("txns"),
                  F.coalesce(F.sum(finite("amount")), F.lit(0.0)).alias("movement")))
    months = bounded_broadcast(txns.select("tenant", F.trunc("doc_date", "month").alias("month"))
                               .distinct())
    first = moved.groupBy(*balance).agg(F.min("month").alias("first"))
    quiet = (first.join(months, "tenant").where("month >= first")
             .select(*balance, "month", F.lit(0).cast("long").alias("txns"),
                     F.lit(0.0).alias("movement")))
    rows = (moved.unionByName(quiet).groupBy(*balance, "month")
            .agg(F.sum("txns").alias("txns"), F.sum("movement").alias("movement")))
    order = Window.partitionBy(*balance).orderBy("month")
    closing = F.sum("movement").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("closing", closing)
    return rows.select(*balance, "month", "txns",
                       F.round(F.coalesce(F.lag("closing").over(order), F.lit(0.0)), 2)
                       .alias("opening"),
                       F.round("movement", 2).alias("movement"),
                       F.round("closing", 2).alias("closing"))
