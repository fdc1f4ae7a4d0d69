"""Object listings and object bytes, read on executors.

Listing goes through ``pyarrow.fs``, which, unlike Spark's ``binaryFile``
source, also reports empty files and names starting with ``_`` or ``.``.  A
task lists folders until it has seen its share and hands back the rest, so one
large prefix spreads over the cluster.  Hashes are computed in chunks, so no
object is held in memory whole.
"""

from __future__ import annotations

import hashlib
from typing import BinaryIO, Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerlane.session import scratch_path

LISTING_SCHEMA = "key string, size bigint, modified timestamp_ntz"
CHECKSUM_SCHEMA = "key string, size bigint, md5 string, error string"
CHUNK = 8 << 20
# Files that one task hashes, copies or sends.
FILES_PER_TASK = 16
# Most tasks of one transfer or listing, per core of the cluster.
TASKS_PER_CORE = 8
# Entries that a task lists before it hands back the folders it has left.
LISTING_SHARE = 10_000

# Opens the bytes of one version of an object, given its key and version id.
OpenVersion = Callable[[str, str], BinaryIO]


def filesystem(root: str):
    """The pyarrow filesystem and base path of a store root URI or path."""
    from pyarrow import fs as pafs
    # Hadoop's names of the S3 connector; the store and its addresses are the same.
    for scheme in ("s3a://", "s3n://"):
        if root.startswith(scheme):
            root = "s3://" + root[len(scheme):]
    if "://" in root or root.startswith("file:"):
        f, base = pafs.FileSystem.from_uri(root)
    else:
        f, base = pafs.LocalFileSystem(), root
    return f, base.rstrip("/")


def version_folder(root: str) -> OpenVersion:
    """Versions kept as files ``{root}/{key}/{version_id}``."""
    def open_version(key: str, version_id: str) -> BinaryIO:
        f, base = filesystem(root)
        return f.open_input_stream(f"{base}/{key}/{version_id}", compression=None)
    return open_version


def s3_versions(bucket: str, **client_options) -> OpenVersion:
    """Versions that a versioned S3 bucket keeps itself; executors need ``boto3``."""
    def open_version(key: str, version_id: str) -> BinaryIO:
        import boto3
        client = boto3.client("s3", **client_options)
        return client.get_object(Bucket=bucket, Key=key, VersionId=version_id)["Body"]
    return open_version


def spread(files: DataFrame, per_task: int = FILES_PER_TASK) -> DataFrame:
    """Deal a list of files out to enough tasks, however few partitions it came in.

    A long list gets a number of tasks that the cluster can run, each with more files.
    """
    most = TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, min(most, -(-files.count() // per_task))))


def list_objects(spark: SparkSession, root: str, prefixes: Sequence[str] = ("",),
                 share: int = LISTING_SHARE) -> DataFrame:
    """Every object under each prefix of the store at ``root``, recursively.

    Directories appear as folder markers (keys ending in ``/``).  A task lists folder by
    folder until it has seen ``share`` entries.  The folders it has left are dealt out anew
    to all tasks, whose share doubles each time, until none is left.  The result is stored,
    so all that reads it sees the same objects.
    """
    def lister(entries: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pyarrow import fs as pafs
            f, base = filesystem(root)
            left, seen = [], 0
            for batch in batches:
                left.extend(batch["key"])
                while left and seen < entries:
                    start = f"{base}/{left.pop()}".rstrip("/")
                    rows = []
                    for info in f.get_file_info(pafs.FileSelector(start, allow_not_found=True)):
                        rel = info.path[len(base) + 1:]
                        if info.type == pafs.FileType.Directory:
                            rows.append((rel + "/", 0, info.mtime_ns, False))
                            left.append(rel + "/")
                        elif info.type == pafs.FileType.File:
                            rows.append((rel, info.size, info.mtime_ns, False))
                    seen += len(rows)
                    yield frame(rows)
            yield frame([(folder, 0, None, True) for folder in left])
        return run

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["key", "size", "modified", "unlisted"])
        out["modified"] = pd.to_datetime(out["modified"].astype("Int64") // 1000, unit="us")
        return out

    path = scratch_path(spark, "listing")
    schema = f"{LISTING_SCHEMA}, unlisted boolean"
    folders = spark.createDataFrame([(p,) for p in prefixes], "key string")
    parts = []
    while not folders.isEmpty():
        parts.append(f"{path}/{len(parts)}")
        found = spread(folders, 1).mapInPandas(lister(share << len(parts) - 1), schema)
        found.write.parquet(parts[-1])
        folders = spark.read.schema(schema).parquet(parts[-1]).where("unlisted").select("key")
    if not parts:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return spark.read.schema(schema).parquet(*parts).where("NOT unlisted").drop("unlisted")


def object_checksums(keys: DataFrame, root: str) -> DataFrame:
    """MD5 and byte count of each object ``key`` under ``root``, hashed in chunks."""
    def hasher(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, base = filesystem(root)
        for batch in batches:
            rows = []
            for key in batch["key"]:
                try:
                    h = hashlib.md5()
                    n = 0
                    with f.open_input_stream(f"{base}/{key}", compression=None) as s:
                        while True:
                            chunk = s.read(CHUNK)
                            if not chunk:
                                break
                            h.update(chunk)
                            n += len(chunk)
                    rows.append((key, n, h.hexdigest(), None))
                except OSError as e:
                    rows.append((key, None, None, str(e)))
            yield pd.DataFrame(rows, columns=["key", "size", "md5", "error"])

    return spread(keys.select("key")).mapInPandas(hasher, CHECKSUM_SCHEMA)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """Spark's binary file source over a folder tree (skips empty and hidden files)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))
