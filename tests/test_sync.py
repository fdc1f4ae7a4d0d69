"""A copy that catches up with its source, on rows made up for the test."""

import os
from datetime import datetime

from ledgerlane.operators import sync

SCHEMA = "ID long, a string, b string, v double"


def _files(path):
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n))
            for d, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_only_changed_ranges_are_written(spark, workdir):
    copy = f"{workdir}/copy"
    was = {i: (i, f"t{i}", None, float("nan")) for i in range(-20, 60)}
    now = {**was, 5: (5, None, "t5", float("nan")), 7: (7, "T7", None, 1.0), 75: (75, "x", "y", 0.0)}
    for i in (6, *range(40, 50)):
        del now[i]
    sync.write_copy(spark.createDataFrame(list(was.values()), SCHEMA), copy, "ID", width=10)
    before = _files(copy)
    source = spark.createDataFrame(list(now.values()), SCHEMA)
    changes = {r.ID: r.change for r in sync.sync_copy(source, copy, "ID", width=10).collect()}
    assert changes == {5: "update", 7: "update", 75: "insert", 6: "delete",
                       **{i: "delete" for i in range(40, 50)}}
    same = {f for f in _files(copy) if f in before}
    assert {f.split("key_range=")[1].split("/")[0] for f in same} == {"-2", "-1", "1", "2", "3", "5"}
    rows = sync.read_copy(spark, copy, SCHEMA).drop(sync.SPAN)
    assert rows.exceptAll(source).isEmpty() and source.exceptAll(rows).isEmpty()
    assert sync.sync_copy(source, copy, "ID", width=10).isEmpty()


def test_small_ranges_share_folders(spark, workdir):
    copy = f"{workdir}/copy"
    rows = [(i, f"t{i}", None, 1.0) for i in range(3000)]
    sync.write_copy(spark.createDataFrame(rows, SCHEMA), copy, "ID", width=1000)
    before = _files(copy)
    source = spark.createDataFrame([(i, "new" if i == 5 else a, b, v) for i, a, b, v in rows
                                    if not 2000 <= i and i != 17], SCHEMA)
    changes = {r.ID: r.change for r in sync.sync_copy(source, copy, "ID", width=1000, step=10).collect()}
    assert changes == {5: "update", 17: "delete", **{i: "delete" for i in range(2000, 3000)}}
    assert {f.split("key_range=")[1].split("/")[0] for f in _files(copy) if f in before} == {"1"}
    found = sync.read_copy(spark, copy, SCHEMA).drop(sync.SPAN)
    assert found.exceptAll(source).isEmpty() and source.exceptAll(found).isEmpty()
    assert sync.sync_copy(source, copy, "ID", width=1000, step=10).isEmpty()


def _landed(spark, folder, day, files):
    """Files of one order line per value, with a header line that reads as data."""
    rows = [(f"{tenant}/data_catalog/s/{day}-{k}.csv", line, order, value, None, None, None, None, None,
             datetime(2024, 1, 1 + day))
            for k, (tenant, lines) in enumerate(files)
            for line, (order, value) in enumerate([("IDCOMMESSA", "VALORE"), *lines], 1)]
    names = ("source_file string, line_no long, IDCOMMESSA string, VALORE_ORDINE_RAW string, "
             "TOTALE_PREVENTIVO_COMMERCIALE_RAW string, DATA_ORDINE string, CODICE_CLIENTE string, "
             "STATO string, DESCRIZIONE string, landed_at timestamp_ntz")
    spark.createDataFrame([*rows, rows[-1]], names).write.mode("append").parquet(
        f"{folder}/order_amounts_raw.parquet")


def test_new_files_update_the_figures_without_rereading_others(spark, workdir):
    from ledgerlane.plans.figures import SUMMARY_SCHEMA, rolling_order_figures
    kept = f"{workdir}/summaries"
    _landed(spark, workdir, 0, [("A", [(str(i % 500), str(i + 1)) for i in range(1000)]), ("B", [])])
    rolling_order_figures(spark, workdir, kept).collect()
    first = _files(kept)
    _landed(spark, workdir, 20, [("A", [("x", "NaN"), (None, "5000,5"), ("y", "-1")])])
    _landed(spark, workdir, 30, [("A", [("z", "7")])])
    found = {(r.tenant, r.day.day): r for r in rolling_order_figures(spark, workdir, kept).collect()}
    assert first.items() <= _files(kept).items()
    assert spark.read.schema(SUMMARY_SCHEMA).parquet(kept).count() == 4
    assert {k: r.lines for k, r in found.items()} == {("A", 1): 1000, ("B", 1): 0, ("A", 21): 1002, ("A", 31): 3}
    one, two, last = found["A", 1], found["A", 21], found["A", 31]
    assert abs(one.distinct_orders - 500) <= 10 and abs(two.distinct_orders - 501) <= 10
    assert abs(one.p50 - 500) <= 10 and abs(one.p90 - 900) <= 10
    assert (last.distinct_orders, last.p50, last.p90) == (2.0, 7.0, 5000.5)
    assert (found["B", 1].distinct_orders, found["B", 1].p50) == (0.0, None)


def test_figures_cover_days_with_and_without_clean_lines(spark, workdir):
    from ledgerlane.plans.figures import rolling_order_figures
    _landed(spark, workdir, 0, [("A", [])])
    _landed(spark, workdir, 2, [("A", [(str(i), "10") for i in range(1000)])])
    _landed(spark, workdir, 4, [("A", [])])
    found = {r.day.day: r for r in rolling_order_figures(spark, workdir).collect()}
    assert {day: r.lines for day, r in found.items()} == {1: 0, 3: 1000, 5: 1000}
    assert found[1].distinct_orders == 0 and abs(found[5].distinct_orders - 1000) <= 20
