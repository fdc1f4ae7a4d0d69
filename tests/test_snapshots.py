"""Archived snapshots of files made up for the test: text, random bytes, runs, nothing."""

import glob
import hashlib
import io
import os
import random

from ledgerlane.operators import snapshots as S


def test_a_changed_line_costs_one_chunk_and_all_files_come_back(spark, workdir):
    draw = random.Random(2)
    text = "".join(f"{i};{draw.random()};note\n" for i in range(40_000)).encode()
    first = {"a/text.csv": text, "a/random": draw.randbytes(300_000), "empty": b"", "b/ü run": b"x" * 200_000}
    edited = text[:500_000] + b"one more line\n" + text[500_000:]
    second = {**first, "a/text.csv": edited, "copy": text}
    del second["empty"]
    for number, files in ((1, first), (2, second), (2, second)):
        for key, body in files.items():
            path = f"{workdir}/{number}/{key}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as f:
                f.write(body)
        keys = spark.createDataFrame([(k,) for k in files], "key string")
        added = {r.key: (r.bytes, r.added_bytes) for r in S.archive_snapshot(
            keys, f"{workdir}/{number}", f"{workdir}/archive", number).collect()}
        assert {k: v[0] for k, v in added.items()} == {k: len(v) for k, v in files.items()}
    assert 0 < added["a/text.csv"][1] <= 2 * S.LONGEST
    assert {k: v[1] for k, v in added.items() if k != "a/text.csv"} == {"a/random": 0, "b/ü run": 0, "copy": 0}
    for number, files in ((1, first), (2, second)):
        back = f"{workdir}/back{number}"
        done = {r.key: r.sha256 for r in S.restore_snapshot(
            spark, f"{workdir}/archive", number, back).collect()}
        assert done == {k: hashlib.sha256(v).hexdigest() for k, v in files.items()}
        assert all(open(f"{back}/{k}", "rb").read() == v for k, v in files.items())


def test_spark_handles_places_not_contents(spark, workdir):
    os.makedirs(f"{workdir}/files")
    with open(f"{workdir}/files/random", "wb") as f:
        f.write(random.Random(5).randbytes(4_000_000))
    keys = spark.createDataFrame([("random",)], "key string")
    S.archive_snapshot(keys, f"{workdir}/files", f"{workdir}/archive", 1).collect()
    tables = glob.glob(f"{workdir}/archive/**/*.parquet", recursive=True)
    assert 0 < sum(map(os.path.getsize, tables)) < 400_000


def test_cuts_do_not_depend_on_how_a_file_is_read(monkeypatch):
    data = random.Random(3).randbytes(200_000)
    whole = list(S.chunks_of(io.BytesIO(data)))
    monkeypatch.setattr(S, "CHUNK", 777)
    assert list(S.chunks_of(io.BytesIO(data))) == whole and b"".join(whole) == data
