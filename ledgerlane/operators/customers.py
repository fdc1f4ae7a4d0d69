"""Customer master snapshots: current state, change log and history.

Each extract of the customer master is a full snapshot stamped with
``extracted_at``.  A customer and a snapshot time fix the whole row, so
repeated rows of a rerun extract collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.operators.sequences import rank_within, with_previous

CUSTOMER_COLUMNS = ("customer_id", "tenant", "customer_code", "name", "vat_number", "email",
                    "city", "country", "updated_at", "extracted_at")
TRACKED = ("name", "vat_number", "email", "city", "country")


def latest_per_customer(snapshots: DataFrame) -> DataFrame:
    """One row per customer: the row of its greatest ``extracted_at``.

    A partially aggregated max over a struct led by ``extracted_at``; the
    result does not depend on the order in which snapshots arrive, and
    applying a snapshot twice changes nothing.
    """
    rest = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "extracted_at")]
    return (snapshots.groupBy("customer_id")
            .agg(F.max(F.struct("extracted_at", *rest)).alias("r"))
            .select("customer_id", *[F.col(f"r.{c}").alias(c) for c in rest],
                    F.col("r.extracted_at").alias("extracted_at"))
            .select(*CUSTOMER_COLUMNS))


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``target``: an older row never replaces a newer one."""
    return latest_per_customer(target.select(*CUSTOMER_COLUMNS)
                               .unionByName(updates.select(*CUSTOMER_COLUMNS)))


def _with_previous(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots with the previous snapshot's tracked attributes.

    Snapshots are ranked per customer by time (range-partitioned, so one
    customer with very many snapshots spans several partitions) and joined
    to their predecessor on (customer, rank).
    """
    distinct = snapshots.dropDuplicates(["customer_id", "extracted_at"])
    ranked = rank_within(distinct, ["customer_id"], ["extracted_at"], "_k")
    return with_previous(ranked, ["customer_id"], "_k", TRACKED, prefix="_p_")


def change_log(snapshots: DataFrame) -> DataFrame:
    """Snapshots after the first whose tracked attributes differ from the previous one."""
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in TRACKED]))
    return (_with_previous(snapshots)
            .where(F.col("_p__exists").isNotNull())
            .select("customer_id", "extracted_at", changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def history_intervals(snapshots: DataFrame) -> DataFrame:
    """Validity intervals, one per run of unchanged tracked attributes."""
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    starts = (_with_previous(snapshots)
              .where(F.col("_p__exists").isNull() | ~same)
              .select("customer_id", "extracted_at", "tenant", *TRACKED))
    ranked = rank_within(starts, ["customer_id"], ["extracted_at"], "_r")
    nxt = with_previous(ranked, ["customer_id"], "_r", ["extracted_at"], prefix="_n_",
                        offset=-1)
    return nxt.select("customer_id", F.col("extracted_at").alias("valid_from"),
                      F.col("_n_extracted_at").alias("valid_to"),
                      F.col("_n_extracted_at").isNull().alias("is_current"),
                      "tenant", *TRACKED)


def dangling_refs(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose customer is unknown (missing) or another tenant's (other_tenant).

    The customer side is reduced to one row per customer id with its tenants
    before the join, so a transaction meets exactly one row.
    """
    owners = customers.groupBy("customer_id").agg(F.collect_set("tenant").alias("_owners"))
    j = txns.where(F.col("customer_id").isNotNull()).join(owners, "customer_id", "left")
    return (j.where(F.col("_owners").isNull() | ~F.array_contains("_owners", F.col("tenant")))
            .select("ID", "tenant", "customer_id",
                    F.when(F.col("_owners").isNull(), "missing").otherwise("other_tenant")
                    .alias("reason")))
