import pytest

from ledgerlane.plans import objects as J
from tests.oracle import assert_matches_sql

CASES = [
    ("list_current_objects", J.list_current_objects, J.LIST_CURRENT_OBJECTS_SQL),
    ("filter_tenant_objects", J.filter_tenant_objects, J.FILTER_TENANT_OBJECTS_SQL),
    ("flag_last_file", J.flag_last_file, J.FLAG_LAST_FILE_SQL),
    ("batch_file_count", J.batch_file_count, J.BATCH_FILE_COUNT_SQL),
    ("storage_by_tenant_zone", J.storage_by_tenant_zone, J.STORAGE_BY_TENANT_ZONE_SQL),
    ("unchanged_reuploads", J.unchanged_reuploads, J.UNCHANGED_REUPLOADS_SQL),
    ("table_name_from_key", J.table_name_from_key, J.TABLE_NAME_FROM_KEY_SQL),
    ("prefix_leak_report", J.prefix_leak_report, J.PREFIX_LEAK_REPORT_SQL),
    ("file_audit_trail", J.file_audit_trail, J.FILE_AUDIT_TRAIL_SQL),
    ("archive_raw_snapshot", J.archive_raw_snapshot, J.ARCHIVE_RAW_SNAPSHOT_SQL),
    ("stage_by_table", J.stage_by_table, J.STAGE_BY_TABLE_SQL),
    ("dest_key_collisions", J.dest_key_collisions, J.DEST_KEY_COLLISIONS_SQL),
    ("raw_landing_management", J.raw_landing_management, J.RAW_LANDING_MANAGEMENT_SQL),
    ("staged_table_inventory", J.staged_table_inventory, J.STAGED_TABLE_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, job, sql):
    assert_matches_sql(job(spark, root), sql, con)
