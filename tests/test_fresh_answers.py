"""Jobs called twice in one session must see files that arrived in between."""

from datetime import datetime

import pytest

from ledgerlane.plans import cleaning, objects
from ledgerlane.session import settle


def _rows(df):
    return sorted(map(repr, df.collect()))


def _raw(spark, source_file, *ids):
    cols = ("source_file string, line_no long, IDCOMMESSA string, VALORE_ORDINE_RAW string, "
            "TOTALE_PREVENTIVO_COMMERCIALE_RAW string, DATA_ORDINE string, "
            "CODICE_CLIENTE string, STATO string, DESCRIZIONE string, landed_at timestamp")
    return spark.createDataFrame(
        [(source_file, n, i, "10,00", "5,00", "01/02/2024", "C1", "open", "x",
          datetime(2024, 2, 1)) for n, i in enumerate(ids, 1)], cols)


@pytest.mark.parametrize("job", ["clean_financials", "dq_drop_report", "drop_first_row_per_file",
                                 "clean_totals_by_tenant", "latest_snapshot_clean"])
def test_cleaning_sees_a_new_first_file(spark, workdir, job):
    table = f"{workdir}/order_amounts_raw.parquet"
    run = getattr(cleaning, job)
    _raw(spark, "T/data_catalog/t/b.csv", "b1", "b2").write.parquet(table)
    _rows(run(spark, workdir))
    _raw(spark, "T/data_catalog/t/a.csv", "a1", "a2").write.mode("append").parquet(table)
    second = _rows(run(spark, workdir))
    spark.catalog.clearCache()
    assert second == _rows(run(spark, workdir))
    if job == "clean_financials":
        kept = {r.IDCOMMESSA for r in run(spark, workdir).collect()}
        assert kept == {"a2", "b1", "b2"}


def test_new_tenant_is_listed(spark, workdir):
    registry = "tenant string, active boolean"
    spark.createDataFrame([("A", True)], registry).write.parquet(
        f"{workdir}/tenant_registry.parquet")
    spark.createDataFrame(
        [(f"{t}/raw_data/s/f.csv", "v" + t, 5, datetime(2024, 1, 1), "e", False) for t in "AB"],
        "key string, version_id string, size long, modified timestamp, etag string, "
        "is_delete_marker boolean").write.parquet(f"{workdir}/object_inventory.parquet")
    assert {r.tenant for r in objects.batch_file_count(spark, workdir).collect()} == {"A"}
    spark.createDataFrame([("B", True)], registry).write.mode("append").parquet(
        f"{workdir}/tenant_registry.parquet")
    assert {r.tenant for r in objects.batch_file_count(spark, workdir).collect()} == {"A", "B"}


def test_size_is_judged_by_bytes(spark):
    few_but_long = spark.range(4).selectExpr("id", "repeat('x', 1000) AS text")
    assert settle(few_but_long, max_bytes=10_000)[1]
    assert not settle(few_but_long, max_bytes=3_000)[1]
    assert settle(few_but_long.limit(0), max_bytes=0)[1]
