"""Upload batches whose last-file marker does not come in time, as a stream.

Time is the log's own: the latest stamp of any request so far, so a late stamp never turns
it back and a quiet tenant's batch still runs out while others upload.  A batch is reported
in the micro-batch in which its time runs out, without waiting for its marker.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.operators import requests as Q
from ledgerlane.operators.sequences import prefix_aggregate
from ledgerlane.session import bounded_broadcast, store
from ledgerlane.streaming.runner import new_run_folders, read_sink, read_stream, sink_batches

OVERDUE_SCHEMA = ("tenant string, batch_no int, first_request_id bigint, opened_at timestamp_ntz, "
                  "n_files int")
# Closed batches so far and, where one is open, what is known of it.
STATE_SCHEMA = ("tenant string, closed int, first_request_id bigint, opened_at timestamp_ntz, "
                "n_files int, reported boolean, log_time timestamp_ntz")
WAIT_HOURS = 24


def advance(requests: DataFrame, state: DataFrame, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """The tenants' batches after ``requests``, which come after those behind ``state``.

    One row per batch that was open at any time: the columns of ``OVERDUE_SCHEMA``, ``done``
    (its marker came), ``overdue``, ``reported`` (before) and ``log_time`` at the end.
    No task holds all requests of a tenant.
    """
    requests = store(requests, "requests")
    clock = state.agg(F.max("log_time").alias("t")).union(
        requests.agg(F.max("ts").alias("t"))).collect()
    start, now = clock[0].t, max((r.t for r in clock if r.t), default=None)

    def stamp(value):
        return F.lit(value.isoformat() if value else None).cast("timestamp_ntz")

    timed = prefix_aggregate(requests, [], "request_id", F.col("ts"), "max", "_before").withColumn(
        "at", F.greatest("_before", "ts", stamp(start)))
    members = Q.gate_flags(timed).where("is_member").join(
        timed.select("request_id", "at"), "request_id")
    members = store(prefix_aggregate(members, ["tenant"], "request_id",
                                     F.col("is_marker").cast("long"), "sum", "later"), "members")
    first = F.struct("request_id", "at")
    known = state.where("first_request_id IS NOT NULL").select(
        "tenant", F.lit(0).cast("long").alias("later"),
        F.struct(F.col("first_request_id").alias("request_id"), F.col("opened_at").alias("at"))
        .alias("first"))
    opened = store(members.groupBy("tenant", "later").agg(F.min(first).alias("first"))
                   .union(known).groupBy("tenant", "later").agg(F.min("first").alias("first")),
                   "opened")
    end = F.col("first.at") + F.make_dt_interval(hours=F.lit(wait_hours))
    counted = members.join(bounded_broadcast(opened), ["tenant", "later"]).groupBy(
        "tenant", "later").agg(F.count_if(F.col("at") <= end).alias("new_files"),
                               F.max(F.when(F.col("is_marker"), F.col("at"))).alias("closed_at"))
    batches = opened.join(counted, ["tenant", "later"], "left").join(
        state.select("tenant", "closed", "n_files", "reported"), "tenant", "left")
    held = F.col("later") == 0
    return batches.select(
        "tenant", (F.coalesce("closed", F.lit(0)) + F.col("later") + 1).cast("int").alias("batch_no"),
        F.col("first.request_id").alias("first_request_id"), F.col("first.at").alias("opened_at"),
        (F.coalesce("new_files", F.lit(0)) + F.when(held, F.coalesce("n_files", F.lit(0)))
         .otherwise(0)).cast("int").alias("n_files"),
        F.isnotnull("closed_at").alias("done"),
        (F.coalesce("closed_at", stamp(now)) > end).alias("overdue"),
        (held & F.coalesce("reported", F.lit(False))).alias("reported"),
        stamp(now).alias("log_time"))


def next_state(batches: DataFrame, state: DataFrame) -> DataFrame:
    """What the next micro-batch has to know; tenants without new requests keep theirs."""
    last = batches.groupBy("tenant").agg(F.max(F.struct(
        "batch_no", "done", "first_request_id", "opened_at", "n_files",
        (F.col("reported") | F.col("overdue")).alias("reported"), "log_time")).alias("b"))
    open_ = ~F.col("b.done")
    new = last.select("tenant", (F.col("b.batch_no") - open_.cast("int")).alias("closed"),
                      *[F.when(open_, F.col(f"b.{c}")).alias(c) for c in
                        ("first_request_id", "opened_at", "n_files", "reported")], "b.log_time")
    return new.unionByName(state.join(last, "tenant", "left_anti"))


def overdue_batches_stream(spark: SparkSession, root: str, wait_hours: int = WAIT_HOURS,
                           on_overdue: Callable[[DataFrame], None] | None = None,
                           max_files_per_trigger: int | None = None,
                           folders: tuple[str, str] | None = None) -> DataFrame:
    """Report each batch that is still open ``wait_hours`` after its first file, once.

    ``n_files`` counts the files that came in time.  ``on_overdue`` receives the overdue
    batches of each micro-batch.  The state after each micro-batch lies beside the stream's
    checkpoint, so a replay reports the same batches again under the same (tenant, batch_no)
    and a restart reports none twice.  Requests arrive in order of their ids.
    """
    sink, ckpt = folders or new_run_folders(spark, "overdue-batches")
    src = read_stream(spark, root, "upload_requests", max_files_per_trigger=max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> DataFrame:
        session = batch.sparkSession
        kept = f"{ckpt}/open-batches/batch_id="
        state = (session.read.schema(STATE_SCHEMA).parquet(f"{kept}{batch_id - 1}") if batch_id
                 else session.createDataFrame([], STATE_SCHEMA))
        batches = store(advance(batch, state, wait_hours), "batches")
        next_state(batches, state).write.mode("overwrite").parquet(f"{kept}{batch_id}")
        overdue = batches.where("overdue AND NOT reported").drop(
            "done", "overdue", "reported", "log_time")
        if on_overdue is not None:
            on_overdue(overdue)
        return overdue

    sink_batches(Q.distinct_requests(src), sink, ckpt, process=each)
    return read_sink(spark, sink, OVERDUE_SCHEMA)


# Reference SQL (DuckDB).
OVERDUE_BATCHES_STREAM_SQL = """
WITH u AS (SELECT DISTINCT ON (request_id) * FROM upload_requests),
r AS (SELECT *, coalesce(s3, 'CLIENT_ID_MISSING') AS tenant,
             max(ts) OVER (ORDER BY request_id) AS log_time
      FROM u),
m AS (SELECT *, CAST(last_file IS NOT DISTINCT FROM 'True' AS INTEGER) AS marker FROM r
      WHERE file_name <> '' AND upload_status = 204),
b AS (SELECT *, 1 + sum(marker) OVER (PARTITION BY tenant ORDER BY request_id) - marker AS batch_no
      FROM m),
o AS (SELECT tenant, batch_no, min(request_id) AS first_request_id, min(log_time) AS opened_at,
             coalesce(max(log_time) FILTER (WHERE marker = 1), (SELECT max(ts) FROM u)) AS closed_at
      FROM b GROUP BY ALL)
SELECT tenant, CAST(batch_no AS INTEGER) AS batch_no, first_request_id, opened_at,
       CAST(count(*) FILTER (WHERE log_time <= opened_at + INTERVAL 24 HOUR) AS INTEGER) AS n_files
FROM o JOIN b USING (tenant, batch_no)
WHERE closed_at > opened_at + INTERVAL 24 HOUR GROUP BY ALL"""
