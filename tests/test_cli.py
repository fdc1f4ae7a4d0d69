import os

from ledgerlane.__main__ import job_names, main


def test_query_jobs_are_listed():
    names = job_names()
    assert {"clean_financials", "dq_drop_report", "list_current_objects",
            "assign_batches", "gl_account_rollup", "tenant_activity_summary"} <= set(names)
    assert "run_clean_job" not in names


def test_job_command_writes_parquet(spark, root, workdir):
    out = os.path.join(workdir, "report")
    assert main(["job", "dq_drop_report", "--root", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
