"""Physical plans of the cleaning job: pruned scans, no needless shuffles, no Python."""

from ledgerlane.operators import cleaning as C
from ledgerlane.plans import DEFAULT_RUN_TS
from ledgerlane.plans import cleaning as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_without_first_row_is_one_stage(spark, root):
    raw = C.with_tenant(C.with_row_identity(J.read_table(spark, root, J.RAW_TABLE)))
    df = C.clean_financials(raw, DEFAULT_RUN_TS, first_row_scope="none").select(*C.CLEAN_COLUMNS)
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "DATA_ORDINE" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_flagship_broadcasts_the_first_rows(spark, root):
    plan = _plan(J.clean_financials(spark, root))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(repr(tuple(r)) for r in J.dq_drop_report(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(repr(tuple(r)) for r in J.dq_drop_report(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
