"""Upload requests: validation, landing decisions and the batch-complete gate.

A client uploads a tenant's extracts one request at a time; the request whose
``last_file`` is exactly ``'True'`` closes the tenant's batch and starts its
processing run.  Arrival order is ``request_id``; a request logged twice
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.functions.status import UPLOAD_OK
from ledgerlane.operators.sequences import prefix_aggregate, rank_within
from ledgerlane.session import bounded_broadcast


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (copies of a request are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def validate(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply defaults, accept (200) or reject (400) and build the landing key.

    Values are kept exactly: no trimming or case change.  Only ``'True'``
    releases a batch; ``'true'`` and ``'TRUE'`` do not.  ``keep`` names input
    columns carried after the validated ones.
    """
    tenant = F.coalesce("s3", F.lit(K.MISSING_TENANT))
    source = F.coalesce("gestionale", F.lit(K.DEFAULT_SOURCE))
    last = F.coalesce("last_file", F.lit(K.DEFAULT_LAST_FILE))
    accepted = F.col("file_name").isNotNull() & (F.col("file_name") != "")
    return requests.select(
        "request_id",
        tenant.alias("tenant"), source.alias("source"), "file_name", last.alias("last_file"),
        F.when(accepted, 200).otherwise(400).alias("status"),
        F.when(accepted, K.landing_key(tenant, source, F.col("file_name"))).alias("landing_key"),
        (accepted & (last == "True")).alias("releases"),
        *keep)


def landing_actions(requests: DataFrame) -> DataFrame:
    """What happens to each accepted request's extract.

    ``rejected`` when the key is unsafe (empty tenant, a ``..`` segment or a
    leading ``/``), ``landed`` when the upload was stored (204), else ``kept``;
    only a landed file's local source may be deleted.
    """
    v = validate(distinct_requests(requests), keep=("upload_status",)) \
        .where(F.col("status") == 200)
    action = (F.when(K.is_unsafe_key("tenant", "landing_key"), "rejected")
               .when(F.coalesce(F.col("upload_status").isin(list(UPLOAD_OK)), F.lit(False)),
                     "landed")
               .otherwise("kept"))
    return (v.select("request_id", "landing_key", action.alias("action"))
            .withColumn("delete_source", F.col("action") == "landed"))


def gate_flags(requests: DataFrame) -> DataFrame:
    """Tenant and the member/marker flags of each distinct requested upload.

    Requested: a non-empty file name.  Member: requested and stored (204).
    Marker: a member whose last_file is exactly ``'True'``.
    """
    tenant = F.coalesce("s3", F.lit(K.MISSING_TENANT))
    requested = F.col("file_name").isNotNull() & (F.col("file_name") != "")
    member = requested & F.coalesce(F.col("upload_status").isin(list(UPLOAD_OK)), F.lit(False))
    marker = member & F.coalesce(F.col("last_file") == "True", F.lit(False))
    return (requests.where(requested)
            .select("request_id", "ts", tenant.alias("tenant"),
                    member.alias("is_member"), marker.alias("is_marker")))


def with_batch_no(flags: DataFrame) -> DataFrame:
    """batch_no = 1 + the tenant's markers with a smaller request_id."""
    out = prefix_aggregate(flags, ["tenant"], "request_id",
                           F.col("is_marker").cast("long"), "sum", "_markers_before")
    return out.withColumn("batch_no", (F.col("_markers_before") + 1).cast("int")) \
              .drop("_markers_before")


def assign_batches(requests: DataFrame) -> DataFrame:
    """Every completed upload with its tenant's batch number and release state."""
    flags = gate_flags(distinct_requests(requests))
    members = with_batch_no(flags.where("is_member"))
    last_marker = (flags.where("is_marker").groupBy("tenant")
                   .agg(F.max("request_id").alias("_last_marker")))
    return (members.join(bounded_broadcast(last_marker), "tenant", "left")
            .select("request_id", "tenant", "batch_no", "is_marker",
                    F.coalesce(F.col("request_id") <= F.col("_last_marker"), F.lit(False))
                    .alias("released")))


def released_batches(requests: DataFrame) -> DataFrame:
    """One row per closed batch: files stored, files requested and release time."""
    flags = with_batch_no(gate_flags(distinct_requests(requests)))
    return (flags.groupBy("tenant", "batch_no")
            .agg(F.count_if("is_member").cast("int").alias("n_files"),
                 F.count(F.lit(1)).cast("int").alias("n_requested"),
                 F.max(F.when(F.col("is_marker"), F.col("ts"))).alias("released_at"),
                 F.max("is_marker").alias("_closed"))
            .where("_closed")
            .drop("_closed"))


def short_batches(batches: DataFrame) -> DataFrame:
    """Released batches in which fewer uploads completed than were requested."""
    return (batches.where(F.col("n_files") < F.col("n_requested"))
            .select("tenant", "batch_no", "n_files", "n_requested",
                    (F.col("n_requested") - F.col("n_files")).cast("int").alias("missing")))


def unreleased_uploads(requests: DataFrame) -> DataFrame:
    """Per tenant, completed uploads with no marker at or after them."""
    flags = gate_flags(distinct_requests(requests))
    last_marker = (flags.where("is_marker").groupBy("tenant")
                   .agg(F.max("request_id").alias("_last_marker")))
    return (flags.where("is_member")
            .join(bounded_broadcast(last_marker), "tenant", "left")
            .where(F.col("_last_marker").isNull() | (F.col("request_id") > F.col("_last_marker")))
            .groupBy("tenant")
            .agg(F.count(F.lit(1)).alias("n_files"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def late_requests(requests: DataFrame) -> DataFrame:
    """Requests stamped earlier than some request that arrived before them.

    Requests are numbered first, so the blocks of the running maximum hold equally
    many rows however sparse the ids are.
    """
    reqs = rank_within(distinct_requests(requests).select("request_id", "ts"), [], ["request_id"],
                       "arrival")
    out = prefix_aggregate(reqs, [], "arrival", F.col("ts"), "max", "_prev_max")
    return (out.where(F.col("ts") < F.col("_prev_max"))
            .select("request_id", "ts",
                    F.timestamp_diff("SECOND", F.col("ts"), F.col("_prev_max"))
                    .cast("bigint").alias("lateness_seconds")))


def landing_reconciliation(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Whether every accepted, stored upload has a current object at its key."""
    v = (validate(distinct_requests(requests), keep=("upload_status",))
         .where((F.col("status") == 200) & F.col("upload_status").isin(list(UPLOAD_OK))))
    objs = current.select(F.col("key").alias("landing_key"), "size")
    return (v.join(objs, "landing_key", "left")
            .select("request_id", "landing_key", F.col("size").isNotNull().alias("present"),
                    "size"))
