from ledgerlane.plans import extracts as J
from ledgerlane.sources.csv_dialect import read_extract
from ledgerlane.sources.tables import read_table
from tests.oracle import assert_matches_sql


def test_csv_roundtrip_matches(spark, root, con):
    assert_matches_sql(J.csv_extract_roundtrip(spark, root), J.CSV_EXTRACT_ROUNDTRIP_SQL, con)


def test_extract_outcomes_and_folders(spark, root, con, workdir):
    out = J.extract_erp_tables(spark, root, out_dir=workdir)
    assert_matches_sql(out, J.EXTRACT_ERP_TABLES_SQL, con)
    joined = read_table(spark, root, "txn_details")
    back = read_extract(spark, f"{workdir}/*/transaction_details", schema=joined.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        (tuple(None if v == "" else v for v in r) for r in joined.collect()), key=repr)


def test_missing_relation_fails_alone(spark, root, workdir):
    extracts = J.erp_extracts(spark, root)
    extracts["ghost_table"] = lambda: read_table(spark, root, "no_such_table")
    rows = {r.table_name: r for r in J.extract_tables(spark, extracts, workdir).collect()}
    assert rows["ghost_table"].ok is False and rows["ghost_table"].rows is None
    assert rows["ghost_table"].error and rows["ghost_table"].path is None
    assert all(rows[n].ok for n in ("customer_masters", "finance_accounts",
                                    "transaction_details", "complex_join_demo"))


def test_failed_connection_stops_everything(spark, root, workdir):
    import os

    import pytest

    def down():
        raise ConnectionError("source unreachable")

    with pytest.raises(ConnectionError):
        J.extract_tables(spark, J.erp_extracts(spark, root), workdir, check_connection=down)
    assert os.listdir(workdir) == []


def test_failed_extract_does_not_pass_off_an_earlier_one(spark, root, workdir):
    first = J.extract_tables(spark, {"t": lambda: spark.range(3)}, workdir).first()
    again = J.extract_tables(spark, {"t": lambda: read_table(spark, root, "no_such_table"),
                                     "u": lambda: spark.range(2)}, workdir)
    rows = {r.table_name: r for r in again.collect()}
    assert first.rows == 3 and rows["t"].path is None
    assert rows["u"].path.rsplit("/", 1)[0] != first.path.rsplit("/", 1)[0]
