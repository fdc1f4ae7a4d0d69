"""Overdue upload batches while the log arrives in pieces and the stream restarts."""

import os

from pyspark.sql import functions as F

from ledgerlane.sources.tables import read_table
from ledgerlane.streaming.overdue import OVERDUE_BATCHES_STREAM_SQL, overdue_batches_stream
from tests.oracle import assert_matches_sql


def test_any_split_of_the_log_reports_each_batch_once(spark, root, con, workdir):
    log = read_table(spark, root, "upload_requests")
    ids = log.agg(F.min("request_id"), F.max("request_id")).first()
    step = (ids[1] - ids[0]) // 3 + 1
    folders = (f"{workdir}/sink", f"{workdir}/ckpt")
    reported = []
    for part in range(3):
        low = ids[0] + part * step
        log.where(F.col("request_id").between(low, low + step - 1)).coalesce(1) \
            .write.mode("append").parquet(f"{workdir}/upload_requests.parquet")
        found = overdue_batches_stream(spark, workdir, folders=folders)
        reported.append(found.count())
    assert 0 < reported[0] < reported[2] and len(os.listdir(folders[0])) == 3
    assert_matches_sql(found, OVERDUE_BATCHES_STREAM_SQL, con)
