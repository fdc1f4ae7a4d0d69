"""Object-store inventory operators.

The store is described by a versioned listing (one row per object version:
``key, version_id, size, modified, etag, is_delete_marker``).  Everything the
file jobs route, archive or audit starts from the *current* version of each
key, found with one partially aggregated ``groupBy(key)``: a hot key costs one
row per map task after the map-side combine, not a skewed sort.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.operators.sequences import rank_within, with_previous
from ledgerlane.session import bounded_broadcast


def current_objects(inventory: DataFrame, keep_markers_of_deletes: bool = False) -> DataFrame:
    """The live version of each key: greatest ``modified``, ties to greatest ``version_id``.

    Keys whose current version is a delete marker are absent.  Folder markers
    (keys ending in ``/``) and empty files stay.
    """
    latest = (inventory
              .groupBy("key")
              .agg(F.max(F.struct("modified", "version_id", "is_delete_marker", "size", "etag"))
                   .alias("v")))
    if not keep_markers_of_deletes:
        latest = latest.where(~F.col("v.is_delete_marker"))
    return latest.select("key", "v.version_id", "v.size", "v.modified", "v.etag")


def current_files(inventory: DataFrame) -> DataFrame:
    """Current keys that are files, not folder markers."""
    return current_objects(inventory).where(~K.is_folder_marker("key"))


def landing_files(current: DataFrame) -> DataFrame:
    """Current keys whose second segment is ``raw_data``, with ``tenant`` = first segment."""
    return (current
            .where((K.segment("key", 2) == K.LANDING_ZONE) & ~K.is_folder_marker("key"))
            .withColumn("tenant", K.first_segment("key")))


def registered_landing_files(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Keys in a registered tenant's landing zone: starting with ``T/raw_data/`` exactly.

    The match is on whole path segments, so ``T2`` and ``T/raw_data_old`` do
    not belong to ``T``.  The registry is broadcast after a size check.
    """
    tenants = bounded_broadcast(registry.select("tenant").distinct())
    return (current
            .where(~K.is_folder_marker("key"))
            .withColumn("tenant", K.first_segment("key"))
            .join(tenants, "tenant")
            .where(F.col("key").startswith(F.concat(F.col("tenant"), F.lit(f"/{K.LANDING_ZONE}/")))))


def flag_last_file(landing: DataFrame) -> DataFrame:
    """Number each tenant's landing files by key and flag exactly the last.

    Ranks come from :func:`ledgerlane.operators.sequences.rank_within`, so a
    tenant owning most of the files is spread over many partitions; the
    tenant's count comes from a partially aggregated count.
    """
    ranked = rank_within(landing.select("key", "tenant"), ["tenant"], ["key"], "file_no")
    counts = landing.groupBy("tenant").agg(F.count(F.lit(1)).alias("n_files"))
    return (ranked.join(bounded_broadcast(counts), "tenant")
            .select("key", "tenant", F.col("file_no").cast("int").alias("file_no"),
                    F.col("n_files").cast("int").alias("n_files"))
            .withColumn("last_file", F.when(F.col("file_no") == F.col("n_files"), "True")
                        .otherwise("False")))


def batch_file_count(registry: DataFrame, tenant_files: DataFrame) -> DataFrame:
    """Files and bytes per registered tenant; a tenant with none gets zeros."""
    per_tenant = tenant_files.groupBy("tenant").agg(F.count(F.lit(1)).alias("files"),
                                                    F.sum("size").alias("bytes"))
    return (registry.select("tenant").distinct()
            .join(per_tenant, "tenant", "left")
            .select("tenant",
                    F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))


def storage_by_tenant_zone(current: DataFrame) -> DataFrame:
    """Files and bytes per (tenant, zone) of the current, non-marker keys."""
    first = K.first_segment("key")
    second = K.segment("key", 2)
    clean_side = first.isin(K.CLEAN_ZONE, K.CLEAN_HISTORY_ZONE)
    return (current
            .where(~K.is_folder_marker("key"))
            .select(F.when(clean_side, second).otherwise(first).alias("tenant"),
                    F.when(clean_side, first).otherwise(second).alias("zone"),
                    "size")
            .groupBy("tenant", "zone")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes")))


def unchanged_reuploads(inventory: DataFrame) -> DataFrame:
    """Versions whose etag repeats the immediately preceding version of the same key.

    Versions are ranked per key by (modified, version_id) and joined to
    their predecessor on (key, rank), so a key with very many versions is
    not sorted in one task.  A delete marker in between breaks the chain.
    """
    ranked = rank_within(inventory.select("key", "version_id", "modified", "etag",
                                          "is_delete_marker"),
                         ["key"], ["modified", "version_id"], "_v")
    j = with_previous(ranked, ["key"], "_v", ["etag", "is_delete_marker"])
    return (j.where(~F.col("is_delete_marker") & F.col("etag").isNotNull()
                    & ~F.col("prev_is_delete_marker")
                    & (F.col("prev_etag") == F.col("etag")))
            .select("key", "version_id", "modified"))


def table_names(current: DataFrame) -> DataFrame:
    """Base name and table name of every current file key."""
    return (current.where(~K.is_folder_marker("key"))
            .select("key", K.basename("key").alias("basename"))
            .withColumn("table_name", K.table_name("basename")))


def prefix_leaks(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Keys a slash-less tenant prefix would wrongly give to a tenant.

    Raw prefix ``T/raw_data``, clean prefix ``clean_data/lower(T)``; a key
    leaks when it starts with the prefix but not with the prefix plus ``/``.
    Both sides are equi-joins: raw candidates on the key's first segment,
    clean candidates on the leading characters of the key's second segment,
    cut at each distinct length of a lower-cased tenant name (a handful of
    numbers read from the registry).
    """
    files = current.where(~K.is_folder_marker("key")).select("key")
    tenants = registry.select("tenant").distinct()

    raw_prefix = F.concat(F.col("tenant"), F.lit(f"/{K.LANDING_ZONE}"))
    raw = (files.withColumn("tenant", K.first_segment("key"))
           .join(bounded_broadcast(tenants), "tenant")
           .where(F.col("key").startswith(raw_prefix)
                  & ~F.col("key").startswith(F.concat(raw_prefix, F.lit("/"))))
           .select("tenant", "key", F.lit("raw").alias("zone")))

    lowered = tenants.withColumn("cut", F.lower("tenant"))
    lengths = sorted(r[0] for r in lowered.select(F.length("cut")).distinct().collect()
                     if r[0] is not None)
    if not lengths:
        return raw
    seg = K.segment("key", 2)
    cand = (files.where(F.col("key").startswith(f"{K.CLEAN_ZONE}/"))
            .withColumn("_len", F.explode(F.array(*[F.lit(n) for n in lengths])))
            .where(F.length(seg) >= F.col("_len"))
            .withColumn("cut", F.substring(seg, 1, F.col("_len")))
            .join(bounded_broadcast(lowered), "cut"))
    prefix = F.concat(F.lit(f"{K.CLEAN_ZONE}/"), F.col("cut"))
    clean = (cand.where(~F.col("key").startswith(F.concat(prefix, F.lit("/"))))
             .select("tenant", "key", F.lit("clean").alias("zone")))
    return raw.unionByName(clean)


def file_audit_trail(current: DataFrame) -> DataFrame:
    """Whether each landing file has an identical copy in raw history and in staging.

    Copies are matched on (tenant, basename, etag), an equi-join, so no
    landing file is compared with every archived file of its tenant.
    """
    landing = landing_files(current).withColumn("basename", K.basename("key"))
    zone = K.segment("key", 2)
    copies = (current
              .where(~K.is_folder_marker("key") & F.col("etag").isNotNull()
                     & zone.isin(K.RAW_HISTORY_ZONE, K.CATALOG_ZONE)
                     & (F.size(F.split("key", "/")) >= 4))
              .select(K.first_segment("key").alias("tenant"),
                      K.basename("key").alias("basename"),
                      "etag", zone.alias("zone"))
              .groupBy("tenant", "basename", "etag")
              .agg(F.count(F.when(F.col("zone") == K.RAW_HISTORY_ZONE, 1)).alias("n_hist"),
                   F.count(F.when(F.col("zone") == K.CATALOG_ZONE, 1)).alias("n_cat")))
    joined = landing.join(copies, ["tenant", "basename", "etag"], "left")
    return joined.select(
        "key", "tenant",
        (F.coalesce("n_hist", F.lit(0)) > 0).alias("archived"),
        (F.coalesce("n_cat", F.lit(0)) > 0).alias("staged"),
        (F.coalesce("n_hist", F.lit(0)) + F.coalesce("n_cat", F.lit(0))).cast("int").alias("copies"))


def restore_plan(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """What brings each landing file back to its state at ``as_of``: keep, restore or remove.

    One partially aggregated pass finds a key's version at that time and its current
    one.  Equal content hashes count as the same content.
    """
    version = F.struct("modified", "version_id", "is_delete_marker", "size", "etag")
    # As text, since a Python datetime would be shifted by the session's time zone.
    until = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    keys = (inventory
            .where((K.segment("key", 2) == K.LANDING_ZONE) & ~K.is_folder_marker("key"))
            .groupBy("key")
            .agg(F.max(F.when(F.col("modified") <= until, version)).alias("old"),
                 F.max(version).alias("now")))
    was = F.coalesce(~F.col("old.is_delete_marker"), F.lit(False))
    present = ~F.col("now.is_delete_marker")
    same = ((F.col("old.version_id") == F.col("now.version_id"))
            | (present & F.coalesce(F.col("old.etag") == F.col("now.etag"), F.lit(False))))
    return (keys.where(was | present)
            .select("key", K.first_segment("key").alias("tenant"),
                    F.when(~was, "remove").when(same, "keep").otherwise("restore").alias("action"),
                    *[F.when(was, F.col(f"old.{c}")).alias(c)
                      for c in ("version_id", "size", "etag")]))
