"""Byte-for-byte transfers carried out on executors.

A transfer takes a routing DataFrame ``(key, dest_key)`` and returns one
outcome row per route.  Copies stream in chunks through ``pyarrow.fs`` to a
temporary name next to the destination and are then renamed, so a retried
task never leaves a half-written object under the final name.  The failure
policy is explicit: ``raise`` stops the job at the first failed copy (earlier
copies remain), ``stop`` records it and leaves out the rest of its task, and
``continue`` records the error and goes on.
"""

from __future__ import annotations

import uuid
from contextlib import closing
from typing import BinaryIO, Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ledgerlane.sources.objects import CHUNK, OpenVersion, filesystem, spread

OUTCOME_SCHEMA = ("key string, dest_key string, action string, ok boolean, status int, "
                  "bytes bigint, error string")


class UnsafeKey(ValueError):
    """A key that would lead out of its root."""


def safe_key(key: str) -> bool:
    """A relative key without ``..`` segments, so it stays inside its root."""
    return bool(key) and not key.startswith("/") and ".." not in key.split("/")


def _copy_one(source: BinaryIO, dst_fs, dst_path: str) -> int:
    parent = dst_path.rsplit("/", 1)[0]
    dst_fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
    n = 0
    with closing(source) as s, dst_fs.open_output_stream(tmp, compression=None) as d:
        while True:
            chunk = s.read(CHUNK)
            if not chunk:
                break
            d.write(chunk)
            n += len(chunk)
    dst_fs.move(tmp, dst_path)
    return n


def copy_objects(routes: DataFrame, source_root: str, dest_root: str | None = None,
                 action: str = "copy", on_error: str = "raise",
                 record_missing: bool = False,
                 open_version: OpenVersion | None = None) -> DataFrame:
    """Copy every ``key`` under ``source_root`` to ``dest_key`` under ``dest_root``.

    With ``open_version`` the bytes are those of each route's ``version_id``, which may
    have been replaced or deleted since.  The source stays in place.  Keys with a ``..``
    segment or a leading ``/`` are refused, so no copy leaves its root.  With
    ``record_missing`` a refused key or a source that no longer exists gives a failed
    outcome and never stops the job.  Returns the outcomes; write them once before reading them, since
    Spark may recompute a DataFrame.
    """
    if on_error not in ("raise", "stop", "continue"):
        raise ValueError(on_error)
    dest_root = dest_root or source_root

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sfs, sbase = filesystem(source_root)
        dfs, dbase = filesystem(dest_root)
        stopped = False
        for batch in batches:
            rows = []
            for key, dest, *version in batch.itertuples(index=False, name=None):
                try:
                    if not (safe_key(key) and safe_key(dest)):
                        raise UnsafeKey("unsafe key: a '..' segment or an absolute path")
                    source = (open_version(key, *version) if open_version else
                              sfs.open_input_stream(f"{sbase}/{key}", compression=None))
                    n = _copy_one(source, dfs, f"{dbase}/{dest}")
                    rows.append((key, dest, action, True, None, n, None))
                except Exception as e:
                    missing = record_missing and isinstance(e, (FileNotFoundError, UnsafeKey))
                    if on_error == "raise" and not missing:
                        raise RuntimeError(f"{action} of {key} to {dest} failed: {e}") from e
                    rows.append((key, dest, action, False, None, None, str(e)))
                    stopped = on_error == "stop" and not missing
                    if stopped:
                        break
            yield pd.DataFrame(rows, columns=["key", "dest_key", "action", "ok", "status",
                                              "bytes", "error"])
            if stopped:
                return

    columns = ["key", "dest_key", *(["version_id"] if open_version else [])]
    return spread(routes.select(*columns)).mapInPandas(run, OUTCOME_SCHEMA)


def delete_files(keys: DataFrame, root: str) -> int:
    """Delete the files ``key`` under ``root`` on executors; returns how many were named.

    A file that is already gone counts as deleted, so a repeated task does no harm.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, base = filesystem(root)
        for batch in batches:
            for key in batch["key"]:
                try:
                    f.delete_file(f"{base}/{key}")
                except FileNotFoundError:
                    pass
            yield pd.DataFrame({"n": [len(batch)]})

    return spread(keys.select("key")).mapInPandas(run, "n long").agg({"n": "sum"}).first()[0] or 0


Put = Callable[[object, str, object], int]


def deliver(files: DataFrame, source_root: str, authenticate: Callable[[], object], put: Put,
            ok_codes=(200, 201)) -> DataFrame:
    """Send each file to an external target under ``dest_name``.

    ``authenticate`` runs once on the driver, before any file is sent; when
    it fails the run stops.  ``put(token, name, stream) -> status`` runs on
    executors, one call per file; a raising call or a status outside
    ``ok_codes`` fails that file only.
    """
    token = authenticate()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sfs, sbase = filesystem(source_root)
        for batch in batches:
            rows = []
            for key, name in zip(batch["key"], batch["dest_name"]):
                try:
                    with sfs.open_input_stream(f"{sbase}/{key}", compression=None) as s:
                        status = int(put(token, name, s))
                    rows.append((key, name, "deliver", status in ok_codes, status, None, None))
                except Exception as e:
                    rows.append((key, name, "deliver", False, None, None, str(e)))
            yield pd.DataFrame(rows, columns=["key", "dest_key", "action", "ok", "status",
                                              "bytes", "error"])

    return spread(files.select("key", "dest_name")).mapInPandas(run, OUTCOME_SCHEMA)


def folder_put(target_root: str) -> Put:
    """A ``put`` that stores files in a folder (a drive mounted locally)."""
    def put(token, name: str, stream) -> int:
        f, base = filesystem(target_root)
        f.create_dir(base, recursive=True)
        tmp = f"{base}/.tmp-{uuid.uuid4().hex}"
        with f.open_output_stream(tmp, compression=None) as d:
            while True:
                chunk = stream.read(CHUNK)
                if not chunk:
                    break
                d.write(chunk)
        f.move(tmp, f"{base}/{name}")
        return 201
    return put
