import pytest

from ledgerlane.plans import erp as J
from tests.oracle import assert_matches_sql

CASES = [
    ("customer_current_upsert", J.customer_current_upsert, J.CUSTOMER_CURRENT_UPSERT_SQL),
    ("customer_change_log", J.customer_change_log, J.CUSTOMER_CHANGE_LOG_SQL),
    ("customer_history_intervals", J.customer_history_intervals,
     J.CUSTOMER_HISTORY_INTERVALS_SQL),
    ("dangling_customer_refs", J.dangling_customer_refs, J.DANGLING_CUSTOMER_REFS_SQL),
    ("extract_joined_transactions", J.extract_joined_transactions,
     J.EXTRACT_JOINED_TRANSACTIONS_SQL),
    ("join_fanout_report", J.join_fanout_report, J.JOIN_FANOUT_REPORT_SQL),
    ("transactions_by_account_type", J.transactions_by_account_type,
     J.TRANSACTIONS_BY_ACCOUNT_TYPE_SQL),
    ("tenant_case_collisions", J.tenant_case_collisions, J.TENANT_CASE_COLLISIONS_SQL),
    ("row_count_by_table", J.row_count_by_table, J.ROW_COUNT_BY_TABLE_SQL),
    ("gl_account_rollup", J.gl_account_rollup, J.GL_ACCOUNT_ROLLUP_SQL),
    ("gl_balance_rollup", J.gl_balance_rollup, J.GL_BALANCE_ROLLUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, job, sql):
    assert_matches_sql(job(spark, root), sql, con)
