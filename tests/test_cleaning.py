import pytest

from ledgerlane.plans import cleaning as J
from tests.oracle import assert_matches_sql

CASES = [
    ("clean_financials", J.clean_financials, J.CLEAN_FINANCIALS_SQL),
    ("dq_drop_report", J.dq_drop_report, J.DQ_DROP_REPORT_SQL),
    ("parse_amounts", J.parse_amounts, J.PARSE_AMOUNTS_SQL),
    ("parse_amounts_decimal", J.parse_amounts_decimal, J.PARSE_AMOUNTS_DECIMAL_SQL),
    ("drop_first_row_per_file", J.drop_first_row_per_file, J.DROP_FIRST_ROW_PER_FILE_SQL),
    ("header_rows_in_data", J.header_rows_in_data, J.HEADER_ROWS_IN_DATA_SQL),
    ("duplicate_raw_lines", J.duplicate_raw_lines, J.DUPLICATE_RAW_LINES_SQL),
    ("amount_format_profile", J.amount_format_profile, J.AMOUNT_FORMAT_PROFILE_SQL),
    ("clean_totals_by_tenant", J.clean_totals_by_tenant, J.CLEAN_TOTALS_BY_TENANT_SQL),
    ("top_tenants_by_clean_value", J.top_tenants_by_clean_value,
     J.TOP_TENANTS_BY_CLEAN_VALUE_SQL),
    ("duplicate_order_ids", J.duplicate_order_ids, J.DUPLICATE_ORDER_IDS_SQL),
    ("latest_snapshot_clean", J.latest_snapshot_clean, J.LATEST_SNAPSHOT_CLEAN_SQL),
    ("order_date_profile", J.order_date_profile, J.ORDER_DATE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, job, sql):
    assert_matches_sql(job(spark, root), sql, con)
