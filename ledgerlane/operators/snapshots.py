"""Snapshots of whole files that store shared content once.

Files are cut into chunks where their content says so, so an inserted line moves no later
cut.  A chunk that any snapshot holds already is not stored again.  Each snapshot keeps a
list of its files' chunks, from which every file comes back byte for byte.

The bytes of many chunks lie in one pack, and a table says where.  Spark joins and sorts only
such places; the tasks that write a file read its bytes straight from the packs.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import BinaryIO, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.session import store
from ledgerlane.sources.objects import CHUNK, filesystem, spread

# A cut falls after one byte in 4096 on average; no chunk is longer than the limit.
CUT_BITS = 12
LONGEST = 32 << 10
CHUNKS_AT_ONCE = 1000
CODEC = "zstd"
# Packs that one task holds open.
OPEN_PACKS = 32
# Bytes that decide whether a cut follows them.
REACH = 64
LIST_SCHEMA = "key string, seq int, start bigint, length int, sha256 string"
PLACE_SCHEMA = "sha256 string, pack string, place bigint, packed int"


def _scores(data: bytes) -> np.ndarray:
    """A hash of the last 64 bytes at every byte, each byte shifted by its distance."""
    table = np.random.default_rng(0).integers(0, 2**64, 256, dtype="uint64")
    score = table[np.frombuffer(data, "uint8")]
    for half in (1, 2, 4, 8, 16, 32):
        if len(score) > half:
            score[half:] += score[:-half] << np.uint64(half)
    return score


def chunks_of(stream: BinaryIO) -> Iterator[bytes]:
    """The chunks of a file, read block by block; an empty file has one empty chunk."""
    before = pending = b""
    cut = False
    while block := bytes(stream.read(CHUNK)):
        score = _scores(before + block)[len(before):]
        ends = np.flatnonzero(score >> np.uint64(64 - CUT_BITS) == 0) + 1
        before, start = (before + block)[-REACH:], 0
        for end in [*ends.tolist(), None]:
            pending += block[start:end]
            start = end
            while len(pending) > LONGEST or (pending and end is not None):
                yield pending[:LONGEST]
                pending, cut = pending[LONGEST:], True
    if pending or not cut:
        yield pending


def _list_chunks(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, base = filesystem(root)
        for batch in batches:
            for key in batch["key"]:
                rows, at = [], 0
                with f.open_input_stream(f"{base}/{key}", compression=None) as s:
                    for i, data in enumerate(chunks_of(s)):
                        rows.append((key, i, at, len(data), hashlib.sha256(data).hexdigest()))
                        at += len(data)
                yield pd.DataFrame(rows, columns=["key", "seq", "start", "length", "sha256"])
    return run


def _pack_chunks(root: str, archive: str, folder: str):
    """Put chunks into a pack of the task's own; a repeated task starts another one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, base = filesystem(root)
        to, top = filesystem(archive)
        pack, out, at = f"{folder}/{uuid.uuid4().hex}", None, 0
        for batch in batches:
            if out is None:
                to.create_dir(f"{top}/{folder}", recursive=True)
                out = to.open_output_stream(f"{top}/{pack}", compression=None)
            for key, part in batch.groupby("key", sort=False):
                with f.open_input_file(f"{base}/{key}") as s:
                    for i in range(0, len(part), CHUNKS_AT_ONCE):
                        rows = []
                        some = part.iloc[i:i + CHUNKS_AT_ONCE]
                        for sha, start, length in zip(some["sha256"], some["start"], some["length"]):
                            data = pa.compress(s.read_at(length, start), CODEC, asbytes=True)
                            out.write(data)
                            rows.append((sha, pack, at, len(data)))
                            at += len(data)
                        yield pd.DataFrame(rows, columns=["sha256", "pack", "place", "packed"])
        if out is not None:
            out.close()
    return run


def _runs(chunks: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Chunks of one file in order, cut into runs that one read takes from a pack."""
    end = chunks["place"] + chunks["packed"]
    apart = (chunks["pack"] != chunks["pack"].shift()) | (chunks["place"] != end.shift())
    for _, run in chunks.groupby(apart.cumsum(), sort=False):
        # Chunks are short, so some hundreds of them are a read of a few megabytes at most.
        for i in range(0, len(run), CHUNKS_AT_ONCE // 4):
            yield run.iloc[i:i + CHUNKS_AT_ONCE // 4]


def _write_files(archive: str, root: str):
    """Write files from their chunks' places in order; a few chunks are in memory at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, base = filesystem(root)
        store, top = filesystem(archive)
        current = out = None
        packs = {}

        def finish() -> pd.DataFrame:
            out.close()
            f.move(temporary, f"{base}/{current}")
            return pd.DataFrame({"key": [current], "bytes": [size], "sha256": [digest.hexdigest()]})

        def read(pack: str, place: int, length: int) -> memoryview:
            if pack not in packs:
                if len(packs) == OPEN_PACKS:
                    packs.pop(next(iter(packs))).close()
                packs[pack] = store.open_input_file(f"{top}/{pack}")
            return memoryview(packs[pack].read_at(length, place))

        for batch in batches:
            for key, chunks in batch.groupby("key", sort=False):
                if key != current:
                    if out:
                        yield finish()
                    folder = f"{base}/{key}".rsplit("/", 1)[0]
                    f.create_dir(folder, recursive=True)
                    temporary = f"{folder}/.tmp-{uuid.uuid4().hex}"
                    out = f.open_output_stream(temporary, compression=None)
                    current, size, digest = key, 0, hashlib.sha256()
                for some in _runs(chunks):
                    packed = read(some["pack"].iloc[0], int(some["place"].iloc[0]), int(some["packed"].sum()))
                    for n, length in zip(some["packed"], some["length"]):
                        data = pa.decompress(packed[:n], int(length), CODEC, asbytes=True)
                        packed = packed[n:]
                        out.write(data)
                        size += len(data)
                        digest.update(data)
        if out:
            yield finish()
        for pack in packs.values():
            pack.close()
    return run


def _stored(spark: SparkSession, archive: str, kind: str, schema: str) -> DataFrame:
    """What the archive holds of all snapshots, with their number as ``snapshot``."""
    f, base = filesystem(f"{archive}/{kind}")
    schema += ", snapshot int"
    if f.get_file_info(base).type.name != "Directory":
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{archive}/{kind}")


def archive_snapshot(files: DataFrame, source_root: str, archive: str, number: int) -> DataFrame:
    """Archive every ``key`` of ``files`` under ``source_root`` as snapshot ``number``.

    Returns ``key``, ``bytes`` and ``added_bytes``: what had to be stored anew for the file.
    Content new to several files counts for the smallest key.  The files must stay as they
    are while they are archived.  A run that broke off can be repeated under its number; packs
    that it left are not read.
    """
    spark = files.sparkSession
    listed = f"{archive}/lists/snapshot={number}"
    spread(files.select("key").distinct()).mapInPandas(_list_chunks(source_root), LIST_SCHEMA) \
        .write.mode("overwrite").parquet(listed)
    chunks = spark.read.schema(LIST_SCHEMA).parquet(listed)
    known = _stored(spark, archive, "places", PLACE_SCHEMA).where(F.col("snapshot") != number)
    new = store(chunks.groupBy("sha256").agg(F.min(F.struct("key", "start", "length")).alias("c"))
                .join(known.select("sha256"), "sha256", "left_anti").select("sha256", "c.*"), "new-chunks")
    (new.repartitionByRange("key", "start").sortWithinPartitions("key", "start")
     .mapInPandas(_pack_chunks(source_root, archive, f"packs/snapshot={number}"), PLACE_SCHEMA)
     .write.mode("overwrite").parquet(f"{archive}/places/snapshot={number}"))
    added = new.groupBy("key").agg(F.sum("length").alias("added_bytes"))
    return (chunks.groupBy("key").agg(F.sum("length").alias("bytes")).join(added, "key", "left")
            .withColumn("added_bytes", F.coalesce("added_bytes", F.lit(0))))


def restore_snapshot(spark: SparkSession, archive: str, number: int, dest_root: str) -> DataFrame:
    """Write every file of snapshot ``number`` to its key under ``dest_root``.

    Returns ``key``, ``bytes`` and ``sha256`` of the written files.
    """
    files = _stored(spark, archive, "lists", LIST_SCHEMA).where(F.col("snapshot") == number)
    places = _stored(spark, archive, "places", PLACE_SCHEMA).drop("snapshot")
    ordered = (files.select("key", "seq", "length", "sha256").join(places, "sha256").drop("sha256")
               .repartition("key").sortWithinPartitions("key", "seq"))
    return store(ordered.mapInPandas(
        _write_files(archive, dest_root), "key string, bytes bigint, sha256 string"), "restored-files")
