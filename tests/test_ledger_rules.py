"""Ledger hierarchy and request lateness on rows made up for the test."""

from datetime import datetime

from ledgerlane.operators import ledger as LG
from ledgerlane.operators import requests as Q

ACCOUNTS = "account_id long, tenant string, account_code string, parent_code string, " \
           "description string, account_type string, is_active boolean"


def test_chain_statuses(spark):
    rows = [(1, "T", "10", None), (2, "T", " 10.1 ", "10"), (3, "T", "10.1.1", " 10.1"),
            (4, "T", "20", "99"), (5, "T", "20.1", "20"),
            (6, "T", "30", "31"), (7, "T", "31", "30"), (8, "T", "30.5", "30"),
            (9, "T", "40", "40"),
            (10, "T", "10", None), (11, "U", "10.1", "10")]
    df = spark.createDataFrame([(*r, "d", "ASSET", True) for r in rows], ACCOUNTS)
    got = {r.account_id: (r.account_code, r.root_code, r.depth, r.status)
           for r in LG.account_rollup(df).collect()}
    assert got[1] == ("10", "10", 0, "ok")
    assert got[2] == ("10.1", "10", 1, "ok")
    assert got[3] == ("10.1.1", "10", 2, "ok")
    assert got[4] == ("20", "20", 0, "dangling")
    assert got[5] == ("20.1", "20", 1, "dangling")
    assert got[6][3] == got[7][3] == got[8][3] == got[9][3] == "cycle"
    assert got[8][1] is None and got[8][2] is None
    assert got[11] == ("10.1", "10.1", 0, "dangling")
    txns = spark.createDataFrame([(1, 5.0), (3, 2.0), (3, None), (5, 1.0), (8, 4.0)],
                                 "account_id long, amount double")
    bal = {r.account_id: (r.own_amount, r.subtree_amount)
           for r in LG.balance_rollup(df, txns).collect()}
    assert bal[1] == (5.0, 7.0) and bal[2] == (0.0, 2.0) and bal[3] == (2.0, 2.0)
    assert bal[4] == (0.0, 1.0) and bal[8] == (4.0, None) and bal[10] == (0.0, 0.0)


def test_subtree_sums_of_a_long_chain(spark):
    rows = [(i, "T", str(i), str(i - 1) if i else None, "d", "ASSET", True) for i in range(37)]
    rows += [(100 + i, "T", f"leaf{i}", "20", "d", "ASSET", True) for i in range(5)]
    txns = spark.createDataFrame([(r[0], 1.0) for r in rows], "account_id long, amount double")
    got = {r.account_id: r.subtree_amount
           for r in LG.balance_rollup(spark.createDataFrame(rows, ACCOUNTS), txns).collect()}
    assert got == {r[0]: 1.0 if r[0] >= 100 else 37.0 - r[0] + 5 * (r[0] <= 20) for r in rows}
    none = spark.createDataFrame([], ACCOUNTS)
    assert LG.balance_rollup(none, txns).collect() == []


def test_lateness_rounds_down(spark):
    schema = ("request_id long, ts timestamp_ntz, s3 string, file_name string, "
              "gestionale string, last_file string, upload_status int")
    rows = [(1, datetime(2024, 1, 1, 10, 0, 5, 900000)), (2, datetime(2024, 1, 1, 10, 0, 0)),
            (3, datetime(2024, 1, 1, 10, 0, 6)), (4, datetime(2024, 1, 1, 10, 0, 5, 999999)),
            (2, datetime(2024, 1, 1, 10, 0, 0))]
    df = spark.createDataFrame([(i, t, "A", "f", "e", "False", 204) for i, t in rows], schema)
    got = {r.request_id: r.lateness_seconds for r in Q.late_requests(df).collect()}
    assert got == {2: 5, 4: 0}
