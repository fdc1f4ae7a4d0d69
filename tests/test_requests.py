import pytest

from ledgerlane.plans import requests as J
from tests.oracle import assert_matches_sql

CASES = [
    ("validate_upload_requests", J.validate_upload_requests, J.VALIDATE_UPLOAD_REQUESTS_SQL),
    ("land_extracts", J.land_extracts, J.LAND_EXTRACTS_SQL),
    ("assign_batches", J.assign_batches, J.ASSIGN_BATCHES_SQL),
    ("released_batches", J.released_batches, J.RELEASED_BATCHES_SQL),
    ("short_batches", J.short_batches, J.SHORT_BATCHES_SQL),
    ("unreleased_uploads", J.unreleased_uploads, J.UNRELEASED_UPLOADS_SQL),
    ("late_requests", J.late_requests, J.LATE_REQUESTS_SQL),
    ("request_landing_reconciliation", J.request_landing_reconciliation,
     J.REQUEST_LANDING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, job, sql):
    assert_matches_sql(job(spark, root), sql, con)


def test_batches_do_not_depend_on_block_width(spark, root):
    from pyspark.sql import functions as F
    from ledgerlane.operators import requests as Q
    from ledgerlane.operators import sequences as S
    reqs = J.requests(spark, root)
    flags = Q.gate_flags(Q.distinct_requests(reqs))
    wide = S.prefix_aggregate(flags, ["tenant"], "request_id",
                              F.col("is_marker").cast("long"), "sum", "n")
    narrow = S.prefix_aggregate(flags, ["tenant"], "request_id",
                                F.col("is_marker").cast("long"), "sum", "n", block=7)
    a = sorted(tuple(r) for r in wide.select("request_id", "n").collect())
    b = sorted(tuple(r) for r in narrow.select("request_id", "n").collect())
    assert a == b
