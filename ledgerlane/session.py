"""Session-level helpers: scratch locations and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast a computed side only when its values take at most this many bytes.
BROADCAST_BYTES = 64 << 20
# Independent jobs submitted at the same time.
CONCURRENT_JOBS = 8


def side_by_side(job: Callable, items: Iterable) -> list:
    """Run one Spark job per item, a few at a time, and return their results in order."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        return list(pool.map(job, items))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """The rows of all frames, by position.

    Unions are paired up, so that the plan stays shallow and quick to build for thousands.
    """
    frames = list(frames)
    while len(frames) > 1:
        frames = [reduce(DataFrame.union, frames[i:i + 2]) for i in range(0, len(frames), 2)]
    return frames[0]


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    When neither is set and Spark runs in local mode, a fresh local folder is
    taken and registered; on a cluster an unset folder is an error, because a
    machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example on HDFS or an object store)")
        root = tempfile.mkdtemp(prefix="ledgerlane-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/ledgerlane/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later steps read the files, so they neither repeat the work nor depend on
    the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _value_bytes(name: str, kind: T.DataType) -> Column:
    """Approximate bytes that one value of a column takes in a hashed relation."""
    col = F.col(f"`{name}`")
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)) + 8
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0)) + 16
    return F.lit(8)


def settle(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Write ``df`` to the checkpoint folder once; say whether it is small.

    The rows are computed anew on every call, so files that arrive during a
    session are seen, and nothing stays behind in Spark's cache.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    row = sum((_value_bytes(f.name, f.dataType) for f in df.schema.fields), F.lit(16))
    total = df.agg(F.sum(row)).first()[0] or 0
    return df, total <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only when its rows take at most ``max_bytes``.

    Beyond the bound the DataFrame is returned unhinted, and Spark shuffles
    both sides.
    """
    df, small = settle(df, max_bytes)
    return F.broadcast(df) if small else df
