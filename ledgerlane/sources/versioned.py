"""Versioned Parquet tables for merges.

A merge reads the current version of a table and writes the merged result
as the next version, so a table is never overwritten while it is read.  A
version counts once Spark's commit has written its ``_SUCCESS`` flag;
readers take the greatest committed version.  Older versions stay for
audit; nothing here deletes them.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.sources.objects import filesystem

PREFIX = "version="


def versions_of(root: str, committed: bool = True) -> list[int]:
    """Version numbers in ascending order; all folders, or only committed ones."""
    from pyarrow import fs as pafs
    f, base = filesystem(root)
    if f.get_file_info(base).type != pafs.FileType.Directory:
        return []
    out = []
    for info in f.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        name = info.path.rsplit("/", 1)[-1]
        if info.type == pafs.FileType.Directory and name.startswith(PREFIX) \
                and name[len(PREFIX):].isdigit() \
                and (not committed or f.get_file_info(
                    f"{info.path}/_SUCCESS").type == pafs.FileType.File):
            out.append(int(name[len(PREFIX):]))
    return sorted(out)


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The greatest committed version; an empty table when there is none."""
    versions = versions_of(root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{PREFIX}{versions[-1]}")


def merge(spark: SparkSession, root: str, schema: str, updates: DataFrame,
          combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Write ``combine(current, updates)`` as the next version; returns its number.

    A merge that broke off leaves a folder without a commit; its number is skipped.
    """
    versions = versions_of(root, committed=False)
    current = read_current(spark, root, schema)
    nxt = (versions[-1] + 1) if versions else 1
    combine(current, updates).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/{PREFIX}{nxt}")
    return nxt
