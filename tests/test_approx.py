"""Approximate queries against exact answers computed by brute force."""

from pyspark.sql import functions as F

from ledgerlane.functions import amounts as A
from ledgerlane.plans import cleaning as J


def test_distinct_orders_within_five_percent(spark, root):
    clean = J.clean_financials(spark, root)
    exact = {r.client_id_fk: r.n for r in clean.groupBy("client_id_fk")
             .agg(F.count_distinct("IDCOMMESSA").alias("n")).collect()}
    got = {r.tenant: r.distinct_orders for r in J.approx_distinct_orders(spark, root).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.05 * n, (t, got[t], n)


def test_distinct_customers_within_five_percent(spark, root):
    raw = J.read_table(spark, root, J.RAW_TABLE)
    code = A.strip_space("CODICE_CLIENTE")
    exact = {r.t: r.n for r in raw.groupBy(F.substring_index("source_file", "/", 1).alias("t"))
             .agg(F.count_distinct(F.when(code != "", code)).alias("n")).collect()}
    got = {r.tenant: r.distinct_customers
           for r in J.approx_distinct_customers(spark, root).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.05 * max(n, 1), (t, got[t], n)


def test_quantiles_within_one_percent_rank(spark, root):
    clean = J.clean_financials(spark, root).where(
        ~F.isnan("VALORE_ORDINE") & (F.abs("VALORE_ORDINE") != float("inf")))
    values: dict[str, list[float]] = {}
    for r in clean.select("client_id_fk", "VALORE_ORDINE").collect():
        values.setdefault(r.client_id_fk, []).append(r.VALORE_ORDINE)
    got = {r.tenant: r for r in J.approx_order_value_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        vs.sort()
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[t], name)
            at_or_below = sum(1 for x in vs if x <= v) / len(vs)
            below = sum(1 for x in vs if x < v) / len(vs)
            assert below - 0.01 <= q <= at_or_below + 0.01, (t, name, v)
