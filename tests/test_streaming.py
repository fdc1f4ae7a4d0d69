"""Streams equal their batch forms, also when split into many micro-batches and
stopped and restarted in between."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlane.streaming import cleaning as SC
from ledgerlane.streaming import objects as SO
from ledgerlane.streaming import requests as SR
from tests.oracle import assert_matches_sql


def _write_chunks(folder: str, name: str, chunks: list[pa.Table], start: int = 0) -> None:
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    for i, chunk in enumerate(chunks, start=start):
        f = os.path.join(path, f"part-{i:05d}.parquet")
        pq.write_table(chunk, f)
        os.utime(f, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _split_requests(root: str, parts: int) -> list[pa.Table]:
    """Split the request log into chunks in arrival order; each repeated
    request's second copy goes into the next chunk."""
    t = pq.read_table(os.path.join(root, "upload_requests.parquet"))
    t = t.sort_by("request_id")
    ids = t.column("request_id").to_pylist()
    seen, first, again = set(), [], []
    for i, rid in enumerate(ids):
        (again if rid in seen else first).append(i)
        seen.add(rid)
    base = t.take(first)
    copies = t.take(again)
    n = base.num_rows
    bounds = [n * k // parts for k in range(parts + 1)]
    chunks = []
    for k in range(parts):
        chunk = base.slice(bounds[k], bounds[k + 1] - bounds[k])
        if k > 0:
            lo, hi = bounds[k - 1], bounds[k]
            prev_ids = set(base.column("request_id").to_pylist()[lo:hi])
            mask = pa.array([r in prev_ids for r in copies.column("request_id").to_pylist()])
            chunk = pa.concat_tables([chunk, copies.filter(mask)])
        chunks.append(chunk)
    return chunks


def _split_raw(root: str, parts: int) -> list[pa.Table]:
    """Split the raw table into chunks of whole files, in landing order."""
    t = pq.read_table(os.path.join(root, "order_amounts_raw.parquet"))
    files = (t.group_by("source_file").aggregate([("landed_at", "min")])
             .sort_by([("landed_at_min", "ascending"), ("source_file", "ascending")])
             .column("source_file").to_pylist())
    bounds = [len(files) * k // parts for k in range(parts + 1)]
    return [t.filter(pc.is_in(t.column("source_file"),
                              value_set=pa.array(files[bounds[k]:bounds[k + 1]])))
            for k in range(parts)]


def _split_inventory(root: str, parts: int) -> list[pa.Table]:
    t = pq.read_table(os.path.join(root, "object_inventory.parquet")).sort_by("modified")
    n = t.num_rows
    return [t.slice(n * k // parts, n * (k + 1) // parts - n * k // parts) for k in range(parts)]


CASES = {
    "validate": (SR.validate_requests_stream, SR.VALIDATE_REQUESTS_STREAM_SQL, "upload_requests",
                 _split_requests),
    "release": (SR.release_batches_stream, SR.RELEASE_BATCHES_STREAM_SQL, "upload_requests",
                _split_requests),
    "incremental": (SC.incremental_clean_load, SC.INCREMENTAL_CLEAN_LOAD_SQL,
                    "order_amounts_raw", _split_raw),
    "archive": (SO.archive_new_versions_stream, SO.ARCHIVE_NEW_VERSIONS_STREAM_SQL,
                "object_inventory", _split_inventory),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_whole_table_matches_batch_form(spark, root, con, case):
    job, sql, _, _ = CASES[case]
    assert_matches_sql(job(spark, root), sql, con)


@pytest.mark.parametrize("case", sorted(CASES))
def test_split_stream_with_restart_matches_batch_form(spark, root, con, case):
    job, sql, table, split = CASES[case]
    chunks = split(root, 6)
    folder = tempfile.mkdtemp(prefix="ledgerlane-stream-src-")
    run = tempfile.mkdtemp(prefix="ledgerlane-stream-run-")
    folders = (os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    _write_chunks(folder, table, chunks[:2])
    first = job(spark, folder, max_files_per_trigger=1, folders=folders)
    first_rows = first.count()
    _write_chunks(folder, table, chunks[2:], start=2)
    final = job(spark, folder, max_files_per_trigger=1, folders=folders)
    assert final.count() >= first_rows
    assert_matches_sql(final, sql, con)


def test_release_signal_names_each_batch(spark, root):
    seen = []
    out = SR.release_batches_stream(spark, root, on_release=seen.extend)
    assert sorted((r["tenant"], r["batch_no"]) for r in seen) == \
        sorted((r.tenant, r.batch_no) for r in out.collect())


def test_a_tenants_requests_are_summed_without_gathering_them(spark):
    flags = spark.range(3000).selectExpr(
        "id AS request_id", "timestamp_ntz'2024-01-01 00:00:00' AS ts", "'t' AS tenant",
        "id % 2 = 0 AS is_member", "id IN (998, 1998) AS is_marker")
    opened = spark.createDataFrame([("t", 4, 5, 6), ("u", 2, 1, 1)], SR.OPEN_SCHEMA)
    batches = SR.close_batches(flags, opened)
    assert "Pandas" not in batches._jdf.queryExecution().toString()
    assert sorted(tuple(r)[:4] + (r.closed,) for r in batches.collect()) == [
        ("t", 4, 505, 1005, True), ("t", 5, 500, 1000, True), ("t", 6, 500, 1001, False),
        ("u", 2, 1, 1, False)]
    assert sorted(map(tuple, SR.open_batches(batches.where("batch_no < 6")).collect())) == [
        ("t", 6, 0, 0), ("u", 2, 1, 1)]
