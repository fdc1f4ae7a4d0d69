import pytest

from ledgerlane.plans import reports as J
from tests.oracle import assert_matches_sql

CASES = [
    ("customer_vat_conflicts", J.customer_vat_conflicts, J.CUSTOMER_VAT_CONFLICTS_SQL),
    ("tenant_activity_summary", J.tenant_activity_summary, J.TENANT_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, job, sql):
    assert_matches_sql(job(spark, root), sql, con)


def test_vat_conflicts_found_on_made_up_customers(spark, workdir):
    """Customers made up for the test: two share a padded VAT number, one is stale."""
    import os
    from datetime import datetime

    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = [(1, "T", "C000001", "A", "01234567890", None, None, None, None, t1),
            (2, "T", "C000002", "B", " 01234567890 ", None, None, None, None, t1),
            (3, "T", "C000003", "C", "01234567890", None, None, None, None, t1),
            (3, "T", "C000003", "C", "99999999999", None, None, None, None, t2),
            (4, "U", "C000004", "D", "01234567890", None, None, None, None, t1)]
    schema = ("customer_id long, tenant string, customer_code string, name string, "
              "vat_number string, email string, city string, country string, "
              "updated_at timestamp_ntz, extracted_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(workdir,
                                                                   "customer_master.parquet"))
    out = [tuple(r) for r in J.customer_vat_conflicts(spark, workdir).collect()]
    assert out == [("T", "01234567890", 2, "C000001", "C000002")]
