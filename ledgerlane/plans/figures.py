"""Rolling order figures from one small summary per file.

A summary holds a file's line count, a HyperLogLog sketch of its order ids and a KLL sketch
of its order values.  Sketches merge, so the figures of any days come from the summaries
alone, and a new file is the only one that is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.operators import cleaning as C
from ledgerlane.plans import DEFAULT_RUN_TS
from ledgerlane.plans.cleaning import load_raw
from ledgerlane.session import bounded_broadcast, scratch_path
from ledgerlane.streaming.runner import read_sink

DAYS = 30
# Standard error of 0.4% for distinct ids and a rank error under 0.5% for quantiles.
HLL_BITS = 16
KLL_SIZE = 1000
SUMMARY_SCHEMA = ("source_file string, tenant string, day date, lines bigint, orders binary, "
                  "amounts binary")


def summarise_files(raw: DataFrame) -> DataFrame:
    """One row per file of ``raw`` (rows with identity and ``tenant``), also without clean rows.

    The lines are those that the incremental cleaning keeps; a line read twice counts once.
    """
    clean = C.clean_financials(raw, DEFAULT_RUN_TS, first_row_scope="file",
                               keep=("source_file", "line_no"))
    value = F.col("VALORE_ORDINE")
    finite = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
    kept = (clean.dropDuplicates(["source_file", "line_no"]).groupBy("source_file")
            .agg(F.count("*").alias("lines"),
                 F.hll_sketch_agg("IDCOMMESSA", HLL_BITS).alias("orders"),
                 F.kll_sketch_agg_float(finite, F.lit(KLL_SIZE)).alias("amounts")))
    files = raw.groupBy("source_file", "tenant").agg(F.to_date(F.max("landed_at")).alias("day"))
    return files.join(kept, "source_file", "left").withColumn(
        "lines", F.coalesce("lines", F.lit(0)))


def rolling_figures(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """Figures per tenant and landing day over that day and the ``days - 1`` before.

    Each day's summaries are merged first, so what is repeated for the days after it does not
    grow with the number of files.
    """
    # Merging no sketch at all gives one of Spark's default size, which fits no other.
    orders = F.when(F.count("orders") > 0, F.hll_union_agg("orders"))
    merged = (F.sum("lines").alias("lines"), orders.alias("orders"),
              F.kll_merge_agg_float("amounts", F.lit(KLL_SIZE)).alias("amounts"))
    daily = summaries.groupBy("tenant", "day").agg(*merged)
    reached = daily.withColumn("day", F.explode(F.sequence(
        "day", F.date_add("day", days - 1), F.expr("INTERVAL 1 DAY"))))
    figures = (reached.join(daily.select("tenant", "day"), ["tenant", "day"])
               .groupBy("tenant", "day").agg(*merged))

    def quantile(share: float) -> Column:
        return F.when(F.kll_sketch_get_n_float("amounts") > 0,
                      F.kll_sketch_get_quantile_float("amounts", F.lit(share)))

    distinct = F.coalesce(F.hll_sketch_estimate("orders"), F.lit(0)).cast("double")
    return figures.select(
        "tenant", "day", "lines", distinct.alias("distinct_orders"),
        quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def rolling_order_figures(spark: SparkSession, root: str,
                          summaries: str | None = None) -> DataFrame:
    """Lines, distinct orders and value quantiles per tenant over 30 days up to each landing day.

    ``summaries`` names the folder that keeps the file summaries; only files that have none
    there yet are read.  By default a fresh folder is taken.
    """
    folder = summaries or scratch_path(spark, "file-summaries")
    raw = load_raw(spark, root)
    known = read_sink(spark, folder, SUMMARY_SCHEMA).select("source_file")
    new = raw.join(bounded_broadcast(known), "source_file", "left_anti")
    summarise_files(new).write.mode("append").parquet(folder)
    return rolling_figures(read_sink(spark, folder, SUMMARY_SCHEMA))
