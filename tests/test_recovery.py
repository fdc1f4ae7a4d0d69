"""Late arrivals, broken-off runs and many small files."""

import os
from datetime import datetime

from ledgerlane.operators.transfer import copy_objects
from ledgerlane.session import scratch_path
from ledgerlane.sources import objects, versioned
from ledgerlane.streaming.requests import release_batches_stream, validate_requests_stream

REQUESTS = ("request_id long, ts timestamp_ntz, s3 string, file_name string, gestionale string, "
            "last_file string, upload_status int")


def _arrive(spark, folder, order, *rows):
    (spark.createDataFrame([(i, datetime(2024, 1, 1), "T", "f.csv", None, last, 204)
                            for i, last in rows], REQUESTS)
     .coalesce(1).write.mode("append").parquet(f"{folder}/upload_requests.parquet"))
    for name in os.listdir(f"{folder}/upload_requests.parquet"):
        path = f"{folder}/upload_requests.parquet/{name}"
        if name.endswith(".parquet") and os.path.getmtime(path) > 1_600_000_000:
            os.utime(path, (1_500_000_000 + order, 1_500_000_000 + order))


def test_late_sparse_and_wide_ids_are_kept(spark, workdir):
    _arrive(spark, workdir, 1, (5_000_000_000, None), (2**60, None))
    _arrive(spark, workdir, 2, (7, None), (2**60, None), (2**60 + 1, "True"))
    released = release_batches_stream(spark, workdir, max_files_per_trigger=1).collect()
    assert [(r.batch_no, r.n_files) for r in released] == [(1, 4)]
    seen = validate_requests_stream(spark, workdir, max_files_per_trigger=1).collect()
    assert sorted(r.request_id for r in seen) == [7, 5_000_000_000, 2**60, 2**60 + 1]


def test_merge_goes_on_after_one_that_broke_off(spark, workdir):
    union = lambda old, new: old.union(new)
    rows = spark.range(2)
    assert versioned.merge(spark, workdir, "id long", rows, union) == 1
    os.makedirs(f"{workdir}/version=2")
    assert versioned.merge(spark, workdir, "id long", rows, union) == 3
    assert versioned.read_current(spark, workdir, "id long").count() == 4


def test_copies_use_many_tasks(spark, workdir):
    os.makedirs(f"{workdir}/a")
    for i in range(100):
        with open(f"{workdir}/a/{i}", "w") as f:
            f.write(str(i))
    routes = spark.createDataFrame([(f"a/{i}", f"b/{i}") for i in range(100)],
                                   "key string, dest_key string").coalesce(1)
    out = copy_objects(routes, workdir)
    assert out.rdd.getNumPartitions() == 7
    assert out.where("ok").count() == 100 == len(os.listdir(f"{workdir}/b"))


def test_s3a_addresses_reach_the_s3_store(monkeypatch):
    from pyarrow import fs
    asked = []
    monkeypatch.setattr(fs, "FileSystem", type("Store", (), {
        "from_uri": staticmethod(lambda uri: asked.append(uri) or (None, "bucket/x/"))}))
    assert objects.filesystem("s3a://bucket/x/") == (None, "bucket/x")
    assert asked == ["s3://bucket/x/"]


def test_a_rerun_that_keeps_nothing_leaves_nothing(spark, workdir):
    from ledgerlane.operators import cleaning as C
    from ledgerlane.plans.cleaning import read_clean, run_clean_job
    spark.sql("CREATE DATABASE IF NOT EXISTS db_rerun")
    spark.sql("DROP TABLE IF EXISTS db_rerun.orders")
    columns = ", ".join(f"{c} string" for c in C.RAW_TEXT_COLUMNS)
    for value, kept in (("10,00", 2), ("-1", 0)):
        path = scratch_path(spark, "orders")
        spark.createDataFrame([[value] * len(C.RAW_TEXT_COLUMNS)] * 3, columns).coalesce(1) \
            .write.csv(path, sep=";", header=False)
        spark.sql(f"CREATE TABLE db_rerun.orders ({columns}) USING csv "
                  f"OPTIONS (path '{path}', sep ';')")
        run_clean_job(spark, "A b", "db_rerun", workdir, datetime(2024, 1, 1), table="orders")
        assert read_clean(spark, workdir, "A b").count() == kept
        spark.sql("DROP TABLE db_rerun.orders")


def test_archive_stream_goes_on_past_replaced_and_vanished_versions(spark, workdir):
    from ledgerlane.streaming.objects import archive_new_versions_stream
    day = lambda d: datetime(2024, 1, d)
    versions = [("T/raw_data/e/a.csv", "v1", 3, day(1), "x", False),
                ("T/raw_data/e/a.csv", "v2", 3, day(2), "y", False),
                ("T/raw_data/e/gone.csv", "v3", 3, day(2), "z", False)]
    spark.createDataFrame(versions, "key string, version_id string, size long, modified "
                          "timestamp_ntz, etag string, is_delete_marker boolean") \
        .write.parquet(f"{workdir}/object_inventory.parquet")
    os.makedirs(f"{workdir}/store/T/raw_data/e")
    with open(f"{workdir}/store/T/raw_data/e/a.csv", "w") as f:
        f.write("new")
    out = archive_new_versions_stream(spark, workdir, store_root=f"{workdir}/store",
                                      folders=(f"{workdir}/sink", f"{workdir}/ckpt"))
    assert out.count() == 3
    done = spark.read.parquet(f"{workdir}/sink-outcomes").collect()
    assert sorted((r.dest_key.split("/", 2)[2], r.ok) for r in done) == [
        ("2024_01_01_00/a.csv", False), ("2024_01_02_00/a.csv", True),
        ("2024_01_02_00/gone.csv", False)]


def test_latest_snapshot_replaces_the_clean_output(spark, root, workdir):
    from ledgerlane.plans.cleaning import latest_snapshot_clean, read_clean
    for _ in range(2):
        clean = latest_snapshot_clean(spark, root, output_root=workdir)
    tenants = [r[0] for r in clean.select("client_id_fk").distinct().collect()]
    assert sum(read_clean(spark, workdir, t).count() for t in tenants) == clean.count() > 0
