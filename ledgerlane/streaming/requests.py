"""Upload requests as a stream: continuous validation and the batch gate.

Arrival order is ``request_id``.  A request logged twice may arrive in two
micro-batches, any time apart, so both streams remember every id they have
seen and drop its copies; nothing else is ever dropped.  For a long log, keep
that state in Spark's RocksDB state store.  The gate holds, per tenant, only
its batch number and open counts.  A late request joins the batch that is
open when it arrives.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.operators import requests as Q
from ledgerlane.operators.sequences import prefix_aggregate
from ledgerlane.plans.requests import RELEASED_BATCHES_SQL, VALIDATE_UPLOAD_REQUESTS_SQL
from ledgerlane.session import bounded_broadcast, store
from ledgerlane.streaming.runner import new_run_folders, read_sink, read_stream, sink_batches

VALIDATED_SCHEMA = ("request_id bigint, tenant string, source string, file_name string, "
                    "last_file string, status int, landing_key string, releases boolean")
RELEASE_SCHEMA = ("tenant string, batch_no int, n_files int, n_requested int, "
                  "released_at timestamp_ntz")
OPEN_SCHEMA = "tenant string, batch_no int, n_files int, n_requested int"


def validated_stream(stream: DataFrame) -> DataFrame:
    return Q.validate(Q.distinct_requests(stream))


def validate_requests_stream(spark: SparkSession, root: str,
                             max_files_per_trigger: int | None = None,
                             folders: tuple[str, str] | None = None) -> DataFrame:
    """Validate requests as they arrive; the final result equals the batch validation.

    ``folders`` = (sink, checkpoint) resumes an earlier run; by default a
    fresh pair is taken under the checkpoint folder.
    """
    sink, ckpt = folders or new_run_folders(spark, "validate-requests")
    src = read_stream(spark, root, "upload_requests",
                      max_files_per_trigger=max_files_per_trigger)
    sink_batches(validated_stream(src), sink, ckpt)
    return read_sink(spark, sink, VALIDATED_SCHEMA)


def close_batches(flags: DataFrame, opened: DataFrame) -> DataFrame:
    """Each tenant's batches after the requests ``flags``, closed ones and the open one.

    ``opened`` holds the batch that each tenant had open before.  Requests are numbered
    by the markers before them and summed per batch, so no task holds all of a tenant's.
    """
    numbered = prefix_aggregate(flags, ["tenant"], "request_id", F.col("is_marker").cast("long"),
                                "sum", "later")
    parts = numbered.groupBy("tenant", "later").agg(
        F.count_if("is_member").alias("n_files"), F.count(F.lit(1)).alias("n_requested"),
        F.max(F.when(F.col("is_marker"), F.col("ts"))).alias("released_at"),
        F.max("is_marker").alias("closed"))
    before = opened.select("tenant", F.lit(0).alias("later"), "n_files", "n_requested",
                           F.lit(None).cast("timestamp_ntz").alias("released_at"),
                           F.lit(False).alias("closed"))
    first = opened.select("tenant", F.col("batch_no").alias("first"))
    return (parts.unionByName(before).groupBy("tenant", "later")
            .agg(F.sum("n_files").cast("int").alias("n_files"),
                 F.sum("n_requested").cast("int").alias("n_requested"),
                 F.max("released_at").alias("released_at"), F.max("closed").alias("closed"))
            .join(bounded_broadcast(first), "tenant", "left")
            .select("tenant", (F.coalesce("first", F.lit(1)) + F.col("later")).cast("int")
                    .alias("batch_no"), "n_files", "n_requested", "released_at", "closed"))


def open_batches(batches: DataFrame) -> DataFrame:
    """The open batch of each tenant; an empty one where the last is closed."""
    last = batches.groupBy("tenant").agg(F.max(F.struct(
        "batch_no", "closed", "n_files", "n_requested")).alias("last"))
    closed = F.col("last.closed")
    return last.select("tenant", (F.col("last.batch_no") + closed.cast("int")).alias("batch_no"),
                       *[F.when(closed, 0).otherwise(F.col(f"last.{c}")).alias(c)
                         for c in ("n_files", "n_requested")])


def release_batches_stream(spark: SparkSession, root: str,
                           on_release: Callable[[list[dict]], None] | None = None,
                           max_files_per_trigger: int | None = None,
                           folders: tuple[str, str] | None = None) -> DataFrame:
    """Release each tenant's batch when its stored last-file marker arrives.

    ``on_release`` receives the releases of each micro-batch (a few rows per
    tenant) to start the tenants' processing runs.  A micro-batch replayed
    after a failure writes the same rows again; the pair (tenant, batch_no)
    identifies a release, so the callee can ignore a repeated signal.  The open
    batches after each micro-batch are kept beside the stream's checkpoint, so a
    replay starts from the same ones.
    """
    sink, ckpt = folders or new_run_folders(spark, "release-batches")
    src = read_stream(spark, root, "upload_requests",
                      max_files_per_trigger=max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        kept = f"{ckpt}/open-batches/batch_id="
        opened = (session.read.schema(OPEN_SCHEMA).parquet(f"{kept}{batch_id - 1}") if batch_id
                  else session.createDataFrame([], OPEN_SCHEMA))
        batches = store(close_batches(store(batch, "requests"), opened), "batches")
        open_batches(batches).write.mode("overwrite").parquet(f"{kept}{batch_id}")
        released = batches.where("closed").drop("closed")
        released.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if on_release is not None:
            rows = [r.asDict() for r in released.collect()]
            if rows:
                on_release(rows)

    sink_batches(Q.gate_flags(Q.distinct_requests(src)), sink, ckpt, process=each)
    return read_sink(spark, sink, RELEASE_SCHEMA)


# Reference SQL (DuckDB): the streams' final results equal the batch forms.
RELEASE_BATCHES_STREAM_SQL = RELEASED_BATCHES_SQL
VALIDATE_REQUESTS_STREAM_SQL = VALIDATE_UPLOAD_REQUESTS_SQL
