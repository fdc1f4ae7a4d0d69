"""One master record per company from customer records that denote the same one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions.amounts import strip_space
from ledgerlane.operators.components import connected_components

MATCHED = ("name", "vat_number", "email")
MASTER_COLUMNS = ("name", "vat_number", "email", "city", "country")


def comparable(c: str) -> Column:
    """Lower-cased text with single spaces inside and none around it."""
    return strip_space(F.regexp_replace(F.lower(c), r"\s+", " "))


def same_company_links(customers: DataFrame) -> DataFrame:
    """Link each customer to the smallest id of its tenant that shares a name, VAT number or email.

    One link per customer and shared text, so a text that very many customers
    share costs a row each, not a row per pair.
    """
    texts = customers.select("customer_id", "tenant", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), comparable(c).alias("text")) for c in MATCHED])).alias("t"))
    texts = texts.select("customer_id", "tenant", "t.kind", "t.text").where("text <> ''")
    hubs = (texts.groupBy("tenant", "kind", "text")
            .agg(F.min("customer_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return (texts.join(hubs, ["tenant", "kind", "text"])
            .select(F.col("customer_id").alias("a"), F.col("hub").alias("b")))


def consolidate(customers: DataFrame) -> DataFrame:
    """One row per group of linked customers; each attribute is its newest known value.

    ``customers`` holds one row per ``customer_id``.  Values come from the customer
    extracted last among those that have one, ties to the smallest id.
    """
    groups = connected_components(same_company_links(customers))
    member = customers.join(groups.withColumnRenamed("vertex", "customer_id"), "customer_id", "left")
    newest = [F.max(F.when(F.col(c).isNotNull(),
                           F.struct("extracted_at", (-F.col("customer_id")).alias("i"), c)))
              .alias(c) for c in MASTER_COLUMNS]
    return (member.groupBy(F.coalesce("component", "customer_id").alias("master_id"))
            .agg(F.max("tenant").alias("tenant"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"), *newest)
            .select("master_id", "tenant", "customer_ids",
                    *[F.col(f"{c}.{c}").alias(c) for c in MASTER_COLUMNS]))
