"""Request validation and the batch gate on requests made up for the test."""

from datetime import datetime

from ledgerlane.operators import requests as Q

SCHEMA = ("request_id long, ts timestamp_ntz, s3 string, file_name string, gestionale string, "
          "last_file string, upload_status int")
T0 = datetime(2024, 1, 1)


def _reqs(spark, rows):
    return spark.createDataFrame(
        [(i + 1, T0.replace(minute=i), *r) for i, r in enumerate(rows)], SCHEMA)


def test_validation_rules(spark):
    rows = [("Acme", "a.csv", "erp", "False", 204),
            ("Acme", "b.csv", "erp", "True", 204),
            ("Acme", "c.csv", "erp", "true", 204),
            (None, "a.csv", None, None, 204),
            ("Acme", "", "erp", "True", None),
            (None, None, None, None, None),
            ("Acme", "../up.csv", "erp", "False", 204),
            (" Acme", "x y.csv", "erp", "TRUE", 500)]
    out = {r.request_id: r for r in Q.validate(_reqs(spark, rows)).collect()}
    assert out[1].status == 200 and out[1].landing_key == "Acme/raw_data/erp/a.csv"
    assert out[1].releases is False
    assert out[2].releases is True
    assert out[3].releases is False
    assert out[4].landing_key == "CLIENT_ID_MISSING/raw_data/DEFAULT_SOURCE/a.csv"
    assert out[4].last_file == "False"
    assert out[5].status == 400 and out[5].landing_key is None and out[5].releases is False
    assert out[6].status == 400
    assert out[7].status == 200
    assert out[8].tenant == " Acme" and out[8].releases is False
    actions = {r.request_id: r.action for r in Q.landing_actions(_reqs(spark, rows)).collect()}
    assert actions == {1: "landed", 2: "landed", 3: "landed", 4: "landed", 7: "rejected",
                       8: "kept"}


def test_gate_counts_copies_once_and_leaves_open_members(spark):
    rows = [("A", "1.csv", "e", "False", 204),
            ("A", "2.csv", "e", "False", 500),
            ("B", "1.csv", "e", "True", 204),
            ("A", "3.csv", "e", "True", 204),
            ("A", "4.csv", "e", "False", 204),
            ("A", "", "e", "True", 204)]
    reqs = _reqs(spark, rows)
    reqs = reqs.unionByName(reqs.where("request_id = 1"))
    batches = {(r.tenant, r.batch_no): r for r in Q.released_batches(reqs).collect()}
    assert set(batches) == {("A", 1), ("B", 1)}
    assert (batches[("A", 1)].n_files, batches[("A", 1)].n_requested) == (2, 3)
    open_ = {r.tenant: r.n_files for r in Q.unreleased_uploads(reqs).collect()}
    assert open_ == {"A": 1}
    members = {r.request_id: (r.batch_no, r.released) for r in Q.assign_batches(reqs).collect()}
    assert members == {1: (1, True), 3: (1, True), 4: (1, True), 5: (2, False)}
