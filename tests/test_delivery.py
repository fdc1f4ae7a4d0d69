import pytest

from ledgerlane.plans import delivery as J
from tests.oracle import assert_matches_sql

CASES = [
    ("deliver_clean_files", J.deliver_clean_files, J.DELIVER_CLEAN_FILES_SQL),
    ("transfer_status", J.transfer_status, J.TRANSFER_STATUS_SQL),
    ("archive_delivered", J.archive_delivered, J.ARCHIVE_DELIVERED_SQL),
    ("delivery_retry_queue", J.delivery_retry_queue, J.DELIVERY_RETRY_QUEUE_SQL),
    ("delivery_success_by_tenant", J.delivery_success_by_tenant,
     J.DELIVERY_SUCCESS_BY_TENANT_SQL),
    ("verify_clean_archive", J.verify_clean_archive, J.VERIFY_CLEAN_ARCHIVE_SQL),
    ("clean_delivery_run", J.clean_delivery_run, J.CLEAN_DELIVERY_RUN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, job, sql):
    assert_matches_sql(job(spark, root), sql, con)
