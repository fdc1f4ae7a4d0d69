"""The cleaning job and the file runs over a small store built by the test."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlane.operators import cleaning as C
from ledgerlane.plans import cleaning as J
from ledgerlane.sources import catalog

RUN_TS = datetime(2024, 3, 5, 7, 59)
HEADER = ";".join(C.RAW_TEXT_COLUMNS)


def _write(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿" + text)


def _sales(lines):
    return HEADER + "\n" + "".join(
        ";".join(v if v is not None else "" for v in line) + "\n" for line in lines)


# Staged sales rows made up for the test; amounts in the exported formats.
ACME_A = [("0001", "10,50", "11,00", "01/02/2024", "C1", "APERTA", "first line"),
          ("0002", "1.234,56", "n/d", "", "", "", ""),
          ("0003", " 7,5 ", "", "", "", "", '"quoted; text"'),
          ("0004", "-3,00", "1", "", "", "", "")]
ACME_B = [("0005", "NaN", "2,5", "", "", "", ""), ("0006", "0,00", "", "", "", "", "")]
TWIN = [("0100", "99,99", "", "", "", "", ""), ("0101", "5", "", "", "", "", "")]


@pytest.fixture()
def staged(workdir):
    _write(workdir, "Acme/data_catalog/sales_and_accounting_raw/a.csv", _sales(ACME_A))
    _write(workdir, "Acme/data_catalog/sales_and_accounting_raw/b.csv", _sales(ACME_B))
    _write(workdir, "acme/data_catalog/sales_and_accounting_raw/a.csv", _sales(TWIN))
    return workdir


def _register(spark, root):
    catalog.register_table(spark, "db_acme", "sales_and_accounting_raw",
                           f"{root}/{{Acme,acme}}/data_catalog/sales_and_accounting_raw",
                           columns=C.RAW_TEXT_COLUMNS)


def test_clean_job_writes_replaces_and_keeps_twins_apart(spark, staged, workdir):
    _register(spark, staged)
    out = os.path.join(workdir, "out")
    rep = J.run_clean_job(spark, "Acme", "db_acme", out, RUN_TS)
    assert (rep["input_rows"], rep["kept"], rep["missing"], rep["unparseable"],
            rep["non_positive"], rep["dropped"]) == (5, 2, 0, 1, 2, 3)
    first = sorted(tuple(r) for r in J.read_clean(spark, out, "Acme").collect())
    assert [r[0] for r in first] == ["0003", "0005"]
    assert first[0][1] == 7.5 and first[0][3:] == ("Acme", "2024-03-05")
    J.run_clean_job(spark, "Acme", "db_acme", out, RUN_TS)

    def again():
        return [repr(r) for r in sorted(tuple(r) for r in J.read_clean(spark, out, "Acme")
                                        .collect())]

    assert again() == [repr(r) for r in first]
    J.run_clean_job(spark, "acme", "db_acme", out, RUN_TS)
    assert [r.IDCOMMESSA for r in J.read_clean(spark, out, "acme").collect()] == ["0101"]
    assert again() == [repr(r) for r in first]


def test_all_tenants_are_written_in_one_job_that_keeps_the_old_output_if_it_fails(spark, workdir):
    """Tenant names made up for the test: case twins, quotes, spaces and percent signs."""
    names = ["Acme", "acme", "O'Neil & Co", "100% è", *(f"T{i}" for i in range(40))]
    rows = spark.createDataFrame([(str(i), 1.5, None, t, "2024-03-05") for t in names for i in range(2)],
                                 C.CLEAN_SCHEMA)
    counts = []
    for tenants in (names[:4], names):
        group = f"write-{len(tenants)}"
        spark.sparkContext.setJobGroup(group, group)
        J.write_clean(rows.where(F.col("client_id_fk").isin(tenants)), workdir, tenants)
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("other", "other")
    assert counts[0] == counts[1]
    J.write_clean(rows.where("client_id_fk = 'Acme' AND IDCOMMESSA = '1'"), workdir, ["Acme"], ["T1"])
    broken = rows.withColumn("IDCOMMESSA", F.when(F.col("client_id_fk") == "T9", F.raise_error(
        F.lit("made up for the test")).cast("string")).otherwise("new"))
    with pytest.raises(Exception, match="made up"):
        J.write_clean(broken, workdir, names)
    kept = {t: sorted(r.IDCOMMESSA for r in J.read_clean(spark, workdir, t).collect())
            for t in names[:6]}
    assert kept == {t: ["0", "1"] for t in names[:5]} | {"Acme": ["1"], "T1": []}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("clean_write")]


def test_tables_are_split_unless_a_value_spans_lines(spark, workdir):
    _write(workdir, "plain/a.csv", 'id;note\n1;"says ""hi"""\n2;b\n')
    _write(workdir, "broken/a.csv", 'id;note\n1;"two\nlines"\n2;b\n')
    for name, note in (("plain", 'says "hi"'), ("broken", "two\nlines")):
        assert catalog.spans_lines(spark, f"{workdir}/{name}") == (
            (name == "broken") and os.path.getsize(f"{workdir}/{name}/a.csv"))
        catalog.register_table(spark, "db_lines", name, f"{workdir}/{name}")
        got = catalog.read_table(spark, "db_lines", name).orderBy("id").collect()
        assert [tuple(r) for r in got] == [(1, note), (2, "b")]


def test_clean_job_with_accented_tenant(spark, workdir):
    # Tenant name and rows made up for the test: an accent, a space and a plus sign.
    tenant = "Pàsta e+ Co"
    _write(workdir, f"{tenant}/data_catalog/sales_and_accounting_raw/a b.csv",
           _sales([("1", "5,00", "", "", "", "", ""), ("2", "6,00", "", "", "", "", "")]))
    catalog.register_table(spark, "db_pasta", "sales_and_accounting_raw",
                           f"{workdir}/{tenant}/data_catalog/sales_and_accounting_raw",
                           columns=C.RAW_TEXT_COLUMNS)
    out = os.path.join(workdir, "out")
    rep = J.run_clean_job(spark, tenant, "db_pasta", out, RUN_TS)
    assert (rep["input_rows"], rep["kept"]) == (1, 1)
    assert [r.IDCOMMESSA for r in J.read_clean(spark, out, tenant).collect()] == ["2"]


def test_clean_files_of_different_tenants_have_different_names(spark, workdir):
    import glob
    import os
    from ledgerlane.operators.cleaning import CLEAN_SCHEMA
    from ledgerlane.plans.cleaning import write_clean
    tenants = [f"{t}{i}" for i in range(10) for t in "Tt"]
    rows = [(str(n), 1.0, None, t, "2024-03-05") for t in tenants for n in range(3)]
    write_clean(spark.createDataFrame(rows, CLEAN_SCHEMA), workdir, tenants)
    names = [os.path.basename(f) for f in glob.glob(f"{workdir}/**/*.parquet", recursive=True)]
    assert len(names) == len(set(names)) == len(tenants)


def test_types_of_all_tables_are_those_that_spark_infers(spark, workdir):
    """Values made up for the test; every list is one column of a table."""
    from ledgerlane.sources.csv_dialect import DIALECT
    from ledgerlane.sources.inference import infer_columns
    columns = [["7", "-8"], ["007", "99999999999"], ["5", "12345678901234567890"], ["1", "2.5"],
               ["1E30", "12345678901234567890"], [" 7 ", "NaN"], ["nan", "1"], ["2024-01-05", "2024-02-29"],
               ["2024-01-05", "2024-02-30"], ["2024-01-05", "5"], ["2024-01-05T10:11:12.123456Z", ""],
               ["2024-01-05", "2024-01-05T10:11:12.123456Z"], ["true", "FALSE"], ["true", "1"], ["", ""],
               ["", "3"], ["1,5", "2"], ['"a;b"', '"says ""hi"""'], ["05/01/2024", "x"]]
    header = ";".join(["Id", "id", "", '"a;x"', *(f"c{i}" for i in range(4, len(columns)))])
    body = "\n".join(";".join(c[i] for c in columns) for i in (0, 1))
    _write(workdir, "a è+/mixed/a.csv", f"{header}\n{body}\n")
    _write(workdir, "a è+/mixed/b.csv", f"{header}\n{body.splitlines()[0]}\n")
    _write(workdir, "b/broken/a.csv", 'id;note;day\n1;"two\nlines";2024-01-05\n2;3;\n')
    _write(workdir, "b/narrow/a.csv", "only\n1\n")
    folders = [f"{workdir}/{f}" for f in ("a è+/mixed", "b/broken", "b/narrow")]
    got = infer_columns(spark, {f: i for i, f in enumerate(folders)},
                        catalog.folders_spanning_lines(spark, folders))
    for i, folder in enumerate(folders):
        want = spark.read.options(**DIALECT).csv(folder, header=True, inferSchema=True, multiLine=i == 1)
        assert got[i] == {f.name: f.dataType.simpleString() for f in want.schema}
