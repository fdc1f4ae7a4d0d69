"""Incremental cleaning: clean staged files as they land, each file once.

Each micro-batch holds whole files, so the first line of every file is
removed within the batch.  Clean rows are appended to each tenant's clean
folder under a sub-folder named by the batch id, written with dynamic
partition overwrite: a replayed micro-batch replaces its own rows and never
duplicates them.  The checkpoint records which files were taken, so a
restart neither repeats nor skips a file.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions import keys as K
from ledgerlane.operators import cleaning as C
from ledgerlane.plans import DEFAULT_RUN_TS
from ledgerlane.plans.cleaning import RAW_TABLE, parse_sql, write_clean
from ledgerlane.session import scratch_path, store
from ledgerlane.streaming.runner import read_sink, read_stream, sink_batches

INCREMENTAL_SCHEMA = ("source_file string, IDCOMMESSA string, VALORE_ORDINE float, "
                      "TOTALE_PREVENTIVO_COMMERCIALE float, client_id_fk string, "
                      "processed_date string")
INCREMENTAL_COLUMNS = ("source_file", *C.CLEAN_COLUMNS)


def clean_batch(batch: DataFrame, run_ts: datetime) -> DataFrame:
    """Clean one micro-batch of whole files (first line of each file removed)."""
    rows = C.with_tenant(batch)
    kept = C.clean_financials(rows, run_ts, first_row_scope="file", keep=("source_file",))
    return kept.select(*INCREMENTAL_COLUMNS)


def write_incremental(clean: DataFrame, output_root: str, batch_id: int) -> None:
    """Append a micro-batch to each tenant's clean folder.

    Rows go to ``{output_root}/clean_data/{lower tenant}/tenant=<tenant>/batch=<id>``,
    the batch job's layout plus a folder per micro-batch, so a replayed micro-batch
    replaces only its own folders.  All tenants are written in one job, from rows stored
    once.
    """
    clean = store(clean, "clean-batch")
    tenants = [r[0] for r in clean.select("client_id_fk").distinct().collect()]
    write_clean(clean, output_root, tenants, batch_id=batch_id)


def incremental_clean_load(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS,
                           max_files_per_trigger: int | None = None,
                           folders: tuple[str, str] | None = None) -> DataFrame:
    """Clean newly landed files as a stream and return everything cleaned so far.

    ``folders`` = (output root, checkpoint) resumes an earlier run; clean
    rows land under ``{output root}/clean_data/``.
    """
    if folders is None:
        base = scratch_path(spark, "incremental-clean")
        folders = (base, f"{base}/checkpoint")
    output_root, ckpt = folders
    src = read_stream(spark, root, RAW_TABLE, max_files_per_trigger=max_files_per_trigger)
    src = C.with_row_identity(src)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_incremental(clean_batch(batch, run_ts), output_root, batch_id)
        return None

    clean_root = f"{output_root.rstrip('/')}/{K.CLEAN_ZONE}"
    sink_batches(src, clean_root, ckpt, process=each)
    return read_sink(spark, clean_root, INCREMENTAL_SCHEMA).select(*INCREMENTAL_COLUMNS)


# Reference SQL (DuckDB).

INCREMENTAL_CLEAN_LOAD_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn
           FROM order_amounts_raw),
p AS (SELECT *, {v} AS v, {q} AS q FROM n WHERE rn > 1)
SELECT source_file, IDCOMMESSA, v AS VALORE_ORDINE, q AS TOTALE_PREVENTIVO_COMMERCIALE,
       split_part(source_file, '/', 1) AS client_id_fk, '2024-03-05' AS processed_date
FROM p WHERE coalesce(isnan(v) OR v > 0, false)
""".format(v=parse_sql("VALORE_ORDINE_RAW"), q=parse_sql("TOTALE_PREVENTIVO_COMMERCIALE_RAW"))
