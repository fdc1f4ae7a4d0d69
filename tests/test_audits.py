import pytest

from ledgerlane.plans import audits
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job", ["extract_row_reconciliation", "stale_landing_files"])
def test_audit_matches_reference_sql(spark, root, con, job):
    assert_matches_sql(getattr(audits, job)(spark, root), getattr(audits, f"{job.upper()}_SQL"), con)


def test_reconciliation_statuses(spark):
    log = spark.createDataFrame(
        [(i, "T", None, "t", f"f{i}", n, ok) for i, n, ok in
         [(1, 1, True), (2, 2, True), (3, 1, True), (4, None, False), (5, 0, True), (5, 0, True)]],
        "extract_id long, tenant string, source string, table_name string, file_name string, "
        "rows_reported long, ok boolean")
    lines = [(f"T/{zone}/f{i}", n) for i in (1, 2, 3, 4) for zone in ("raw_data/DEFAULT_SOURCE", "data_catalog/t")
             for n in (0, 1, 1) if not (i == 3 and zone.startswith("data"))]
    got = audits.reconcile_extracts(log, spark.createDataFrame(lines, "key string, row_no long"))
    assert {r.extract_id: r.status for r in got.collect()} == {
        1: "match", 2: "landing_differs", 3: "staging_differs", 4: "failed", 5: "match"}
    assert got.count() == 5
