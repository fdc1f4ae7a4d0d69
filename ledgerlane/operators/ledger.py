"""Chart-of-accounts hierarchy and ledger totals.

An account's parent is the account of the same tenant whose (trimmed) code
equals its parent code, the smallest account id winning when codes repeat.
Chains are resolved by pointer jumping: every round each unresolved account
jumps to its current ancestor's ancestor, so a chain of length d resolves in
about log2(d) rounds, each a join of the account table with itself.  A round
that resolves nothing proves the rest lead into cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.session import bounded_broadcast, checkpoint_root


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_parents(accounts: DataFrame) -> DataFrame:
    """Accounts with trimmed ``code``, trimmed ``parent_code`` and ``parent_id``."""
    acc = accounts.select("account_id", "tenant", F.trim("account_code").alias("code"),
                          F.trim("parent_code").alias("parent_code"))
    by_code = (acc.groupBy("tenant", "code").agg(F.min("account_id").alias("parent_id"))
               .withColumnRenamed("code", "parent_code"))
    return acc.join(by_code, ["tenant", "parent_code"], "left")


def resolve_chains(accounts: DataFrame) -> DataFrame:
    """Top-level ancestor, depth and status (ok, dangling, cycle) of each account."""
    nodes = with_parents(accounts)
    terminal = F.col("parent_code").isNull() | F.col("parent_id").isNull()
    state = nodes.select(
        "account_id", "tenant", "code", "parent_id",
        F.when(terminal, F.col("account_id")).otherwise(F.col("parent_id")).alias("anc"),
        F.when(terminal, 0).otherwise(1).alias("dist"),
        terminal.alias("done"),
        F.when(terminal, F.col("code")).alias("root_code"),
        F.when(F.col("parent_code").isNull(), "ok").when(terminal, "dangling").alias("status"))
    state = _checkpointed(state)
    resolved = state.where("done").count()
    while resolved < state.count():
        a = state.select(F.col("account_id").alias("anc"), F.col("anc").alias("a_anc"),
                         F.col("dist").alias("a_dist"), F.col("done").alias("a_done"),
                         F.col("root_code").alias("a_root"), F.col("status").alias("a_status"))
        j = state.join(a, "anc", "left")
        step = ~F.col("done")
        hit = step & F.col("a_done")
        state = _checkpointed(j.select(
            "account_id", "tenant", "code", "parent_id",
            F.when(step & ~F.col("a_done"), F.col("a_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(step, F.col("dist") + F.col("a_dist")).otherwise(F.col("dist")).alias("dist"),
            (F.col("done") | hit).alias("done"),
            F.when(hit, F.col("a_root")).otherwise(F.col("root_code")).alias("root_code"),
            F.when(hit, F.col("a_status")).otherwise(F.col("status")).alias("status")))
        now = state.where("done").count()
        if now == resolved:
            break
        resolved = now
    return state.select(
        "account_id", "tenant", F.col("code").alias("account_code"),
        F.when(F.col("done"), F.col("root_code")).alias("root_code"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("status")).otherwise("cycle").alias("status"),
        "parent_id")


def account_rollup(accounts: DataFrame) -> DataFrame:
    return resolve_chains(accounts).drop("parent_id")


def balance_rollup(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Own and subtree amounts per account; subtree is NULL for cycle accounts.

    Subtrees are summed by pointer jumping: before a round every account holds the sum
    of its subtree's nearest levels and points to the ancestor just above those.  Each
    round adds the sums held by the accounts that point here, which doubles the levels.
    """
    chains = resolve_chains(accounts)
    own = (txns.where(F.col("account_id").isNotNull())
           .groupBy("account_id").agg(F.sum("amount").alias("own")))
    nodes = _checkpointed(
        chains.join(own, "account_id", "left")
        .withColumn("own_amount", F.coalesce("own", F.lit(0.0))).drop("own"))
    sums = nodes.where(F.col("status") != "cycle").select(
        "account_id", F.col("parent_id").alias("above"), F.col("own_amount").alias("subtree_amount"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for _ in range(deepest.bit_length()):
        below = (sums.where(F.col("above").isNotNull()).groupBy("above")
                 .agg(F.sum("subtree_amount").alias("more"))
                 .withColumnRenamed("above", "account_id"))
        higher = sums.select(F.col("account_id").alias("above"), F.col("above").alias("next"))
        sums = _checkpointed(
            sums.join(below, "account_id", "left").join(higher, "above", "left").select(
                "account_id", F.col("next").alias("above"),
                (F.col("subtree_amount") + F.coalesce("more", F.lit(0.0))).alias("subtree_amount")))
    return (nodes.select("account_id", "tenant", "own_amount")
            .join(sums.drop("above"), "account_id", "left"))


def totals_by_account_type(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions and amounts per (tenant, account type, currency).

    The chart of accounts is broadcast after a size check.
    """
    types = accounts.select("account_id", F.upper(F.trim("account_type")).alias("account_type"))
    return (txns.join(bounded_broadcast(types), "account_id", "left")
            .groupBy("tenant", "account_type",
                     F.upper(F.trim("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("txns"), F.count("amount").alias("amount_rows"),
                 F.sum("amount").alias("total_amount")))
