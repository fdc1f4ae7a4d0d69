"""Listing, copying and delivering real files in a folder built by the test."""

import hashlib
import io
import os
import sys
from datetime import datetime

import pytest

from ledgerlane.operators.transfer import copy_objects, deliver, folder_put
from ledgerlane.sources.objects import (list_objects, object_checksums, s3_versions,
                                        version_folder)
from ledgerlane.streaming.objects import archive_new_versions_stream

# File names and bodies made up for the test, odd ones included.
FILES = {
    "Acme/raw_data/erp/sales.csv": b"IDCOMMESSA;VALORE\n1;10,5\n",
    "Acme/raw_data/erp/empty.csv": b"",
    "Acme/raw_data/erp/_u.csv": b"underscore",
    "Acme/raw_data/erp/.env": b"SECRET=made-up",
    "Acme/raw_data/erp/with space è.csv": "accented ü".encode(),
    "Acme/raw_data/erp/a.tar.gz": b"not really gzip",
    "Acme2/raw_data/erp/sales.csv": b"look-alike tenant",
}


@pytest.fixture()
def store(workdir):
    for key, body in FILES.items():
        path = os.path.join(workdir, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body)
    os.makedirs(os.path.join(workdir, "Acme/raw_data/empty_folder"))
    return workdir


def test_listing_sees_every_file(spark, store):
    rows = {r.key: r.size for r in list_objects(spark, store, ["Acme/raw_data/"]).collect()}
    for key, body in FILES.items():
        if key.startswith("Acme/"):
            assert rows[key] == len(body)
    assert "Acme/raw_data/empty_folder/" in rows
    assert not any(k.startswith("Acme2/") for k in rows)


def test_copy_is_byte_exact_and_keeps_source(spark, store):
    keys = [k for k in FILES if k.startswith("Acme/")]
    routes = spark.createDataFrame([(k, "Acme/historical_raw_data/h/" + k.rsplit("/", 1)[1])
                                    for k in keys], "key string, dest_key string")
    out = copy_objects(routes, store).collect()
    assert all(r.ok for r in out)
    for k in keys:
        with open(os.path.join(store, "Acme/historical_raw_data/h", k.rsplit("/", 1)[1]),
                  "rb") as f:
            assert f.read() == FILES[k]
        assert os.path.exists(os.path.join(store, k))
    sums = {r.key: r.md5 for r in object_checksums(routes.select("key"), store).collect()}
    assert sums == {k: hashlib.md5(FILES[k]).hexdigest() for k in keys}


def test_copy_failure_policies(spark, store):
    routes = spark.createDataFrame([("Acme/raw_data/erp/sales.csv", "out/a.csv"),
                                    ("Acme/raw_data/erp/missing.csv", "out/b.csv")],
                                   "key string, dest_key string")
    rows = {r.key: r for r in copy_objects(routes, store, on_error="continue").collect()}
    assert rows["Acme/raw_data/erp/sales.csv"].ok is True
    assert rows["Acme/raw_data/erp/missing.csv"].ok is False
    assert rows["Acme/raw_data/erp/missing.csv"].error
    with pytest.raises(Exception):
        copy_objects(routes.coalesce(1), store, on_error="raise").collect()


def test_delivery_outcomes(spark, store, workdir):
    """A made-up drive answering 200, 201, 204 and 500 and raising once."""
    answers = {"sales.csv": 200, "empty.csv": 201, "_u.csv": 204, ".env": 500}

    def put(token, name, stream):
        assert token == "token"
        if name not in answers:
            raise ConnectionError("drive dropped the call")
        stream.read()
        return answers[name]

    files = spark.createDataFrame(
        [(k, k.rsplit("/", 1)[1]) for k in FILES if k.startswith("Acme/")],
        "key string, dest_name string")
    out = {r.dest_key: r for r in deliver(files, store, lambda: "token", put).collect()}
    assert {n for n, r in out.items() if r.ok} == {"sales.csv", "empty.csv"}
    assert out["_u.csv"].status == 204 and not out["_u.csv"].ok
    assert out["a.tar.gz"].status is None and out["a.tar.gz"].error


def test_failed_authentication_sends_nothing(spark, store, workdir):
    calls = []

    def login():
        raise PermissionError("bad credentials")

    files = spark.createDataFrame([("Acme/raw_data/erp/sales.csv", "sales.csv")],
                                  "key string, dest_name string")
    with pytest.raises(PermissionError):
        deliver(files, store, login, lambda t, n, s: calls.append(n) or 200)
    assert calls == []


def test_folder_put_writes_bytes(spark, store, workdir):
    drive = os.path.join(workdir, "drive")
    files = spark.createDataFrame([("Acme/raw_data/erp/a.tar.gz", "a.tar.gz")],
                                  "key string, dest_name string")
    out = deliver(files, store, lambda: None, folder_put(drive)).collect()
    assert out[0].ok and out[0].status == 201
    with open(os.path.join(drive, "a.tar.gz"), "rb") as f:
        assert f.read() == FILES["Acme/raw_data/erp/a.tar.gz"]


def test_binary_source_skips_what_the_listing_keeps(spark, store):
    from ledgerlane.sources.objects import read_binary
    seen = {r.path.rsplit("/", 1)[1] for r in read_binary(spark, f"{store}/Acme/raw_data").collect()}
    assert "sales.csv" in seen and "a.tar.gz" in seen
    assert "_u.csv" not in seen and ".env" not in seen


def test_unsafe_destinations_are_refused(spark, store, workdir):
    routes = spark.createDataFrame([("Acme/raw_data/erp/sales.csv", "../escape.csv"),
                                    ("Acme/raw_data/erp/sales.csv", "/abs.csv"),
                                    ("Acme/raw_data/erp/sales.csv", "ok/fine.csv")],
                                   "key string, dest_key string")
    rows = {r.dest_key: r.ok for r in copy_objects(routes, store, on_error="continue").collect()}
    assert rows == {"../escape.csv": False, "/abs.csv": False, "ok/fine.csv": True}
    assert not os.path.exists(os.path.join(os.path.dirname(store), "escape.csv"))


def test_one_large_folder_tree_is_listed_by_many_tasks(spark, workdir):
    want = set()
    for i in range(60):
        folder = f"T/raw_data/{i % 4}/{i}/"
        os.makedirs(f"{workdir}/{folder}")
        want |= {folder, f"T/raw_data/{i % 4}/"} | {f"{folder}{k}.csv" for k in range(5)}
        for k in range(5):
            open(f"{workdir}/{folder}{k}.csv", "w").close()
    listing = list_objects(spark, workdir, ["T/raw_data/"], share=6)
    keys = [r.key for r in listing.collect()]
    assert set(keys) == want and len(keys) == len(want)
    folders = {f.rsplit("/", 2)[1] for f in listing.inputFiles()}
    assert len(folders) > 2 and len(listing.inputFiles()) > 10
    assert sorted(keys) == sorted(r.key for r in list_objects(spark, workdir, ["T/raw_data"]).collect())


VERSIONS = ("key string, version_id string, size long, modified timestamp_ntz, etag string, "
            "is_delete_marker boolean")


def _version(key, day, hour, body, folder, deleted=False):
    """One inventory row; the bytes lie at key/version in ``folder``."""
    name = f"v{day}.{hour}"
    if not deleted:
        os.makedirs(f"{folder}/{key}", exist_ok=True)
        with open(f"{folder}/{key}/{name}", "w") as f:
            f.write(body)
    return (key, name, len(body), datetime(2024, 3, day, hour), None, deleted)


def _bodies(root):
    return {os.path.relpath(os.path.join(d, n), root): open(os.path.join(d, n)).read()
            for d, _, names in os.walk(root) for n in names if not n.startswith(".")}


def test_archive_stream_copies_versions_that_were_replaced_early(spark, workdir):
    kept, store = f"{workdir}/versions", f"{workdir}/store"
    key = "T/raw_data/e/a.csv"
    rows = [_version(key, 1, 5, "first", kept), _version(key, 2, 5, "second", kept),
            _version(key, 3, 5, "", kept, deleted=True)]
    late = (key, "v2.5b", 5, datetime(2024, 3, 2, 5, 30), None, False)
    with open(f"{kept}/{key}/v2.5b", "w") as f:
        f.write("third")
    spark.createDataFrame([*rows, late], VERSIONS).write.parquet(f"{workdir}/object_inventory.parquet")
    out = archive_new_versions_stream(spark, workdir, store_root=store, open_version=version_folder(kept),
                                      folders=(f"{workdir}/sink", f"{workdir}/ckpt"))
    assert sorted(r.version_id for r in out.collect()) == ["v1.5", "v2.5", "v2.5b"]
    done = spark.read.parquet(f"{workdir}/sink-outcomes").collect()
    assert len(done) == 3 and all(r.ok for r in done)
    assert _bodies(store) == {"T/historical_raw_data/2024_03_01_05/a.csv": "first",
                              "T/historical_raw_data/2024_03_02_05/a.csv": "third"}


def test_s3_versions_are_asked_for_by_id(monkeypatch):
    asked = []

    class Client:
        def get_object(self, **what):
            asked.append(what)
            return {"Body": io.BytesIO(b"old")}

    module = type(sys)("boto3")
    module.client = lambda name, **options: Client()
    monkeypatch.setitem(sys.modules, "boto3", module)
    assert s3_versions("store")("a/b.csv", "v1").read() == b"old"
    assert asked == [{"Bucket": "store", "Key": "a/b.csv", "VersionId": "v1"}]
