"""Landing files that are overwritten between runs, made up for the test."""

import os
from datetime import datetime

from ledgerlane.operators import cleaning as C
from ledgerlane.plans.cleaning import read_clean
from ledgerlane.streaming import landing

RUN_TS = datetime(2024, 3, 5)


def _land(store, tenant, when, *ids):
    path = f"{store}/{tenant}/raw_data/erp/sales.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(";".join(C.RAW_TEXT_COLUMNS) + "\n" + "".join(f'{i};"1,5";;;;;"a\nb"\n' for i in ids))
    os.utime(path, (when, when))


def test_each_version_is_cleaned_once(spark, workdir, monkeypatch):
    store, out, state = (f"{workdir}/{n}" for n in ("store è", "out", "state"))

    def run(**options):
        landing.follow_landing_files(spark, store, ["A b", "B"], "sales.csv", out, state, RUN_TS,
                                     **options)

    def ids(tenant):
        return sorted(r.IDCOMMESSA for r in read_clean(spark, out, tenant).collect())

    _land(store, "A b", 1_700_000_000.123, "001", "002")
    _land(store, "B", 1_700_000_000, "b")
    run(files_per_batch=1)
    run()
    assert (ids("A b"), ids("B")) == (["001", "002"], ["b"])

    # The run breaks off after it has listed the store; meanwhile one file is replaced again.
    _land(store, "A b", 1_700_000_100, "003")
    _land(store, "B", 1_700_000_100, "c")
    broken = monkeypatch.context()
    with broken as patch:
        patch.setattr(landing, "sink_batches", lambda *a, **k: None)
        run()
    _land(store, "B", 1_700_000_200, "d")
    run()
    run()
    assert (ids("A b"), ids("B")) == (["001", "002", "003"], ["b", "d"])
