"""Records with line breaks, read in small splits, against Spark's one-task reader."""

import csv
import io
import os
import random

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlane.sources import catalog
from ledgerlane.sources.csv_dialect import read_extract
from ledgerlane.sources.records import read_records

COLUMNS = StructType([StructField(c, StringType()) for c in ("id", "a b", "note")])


@pytest.fixture()
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _files(folder):
    """Made-up values with quotes, separators, breaks, long runs and nothing at all."""
    draw = random.Random(9)
    pieces = ["x", "é", '"', ";", "\n", "\n\n", " ", "word", '""', "12,5", "\n" * 40, "long " * 900]
    for n in range(5):
        text = io.StringIO()
        writer = csv.writer(text, delimiter=";", lineterminator="\n")
        writer.writerow(["id", "a\nb", "note"] if n == 3 else COLUMNS.names)
        for i in range(60 * (n > 0)):
            writer.writerow([f"{n}-{i}", *["".join(draw.choices(pieces, k=draw.choice([0, 1, 1, 2, 5])))
                                           for _ in range(2)]])
        with open(os.path.join(folder, f"{n} ü.csv"), "w", encoding="utf-8") as f:
            f.write("﻿" * (n % 2) + text.getvalue() + "\n" * n)


@pytest.mark.parametrize("header", [True, False])
def test_equals_the_one_task_read(spark, workdir, small_splits, header):
    _files(workdir)
    rows = read_records(spark, workdir, COLUMNS, header=header).cache()
    want = read_extract(spark, workdir, schema=COLUMNS, header=header)
    got = [tuple(r)[2:] for r in rows.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, map(tuple, want.collect())))
    assert len({r.row_pos.block for r in rows.collect()}) > 4
    ordered = [r.id for r in rows.orderBy("row_file", "row_pos").collect() if r.id and "-" in r.id]
    assert ordered == [f"{n}-{i}" for n in range(1, 5) for i in range(60)]


def test_typed_columns_and_no_rows(spark, workdir):
    with open(f"{workdir}/a.csv", "w") as f:
        f.write('n;t\n1;"a\nb"\n;x\n')
    rows = read_records(spark, workdir, spark.createDataFrame([], "`n` int, `t x:y` string").schema)
    assert [tuple(r)[2:] for r in rows.orderBy("row_pos").collect()] == [(1, "a\nb"), (None, "x")]
    with open(f"{workdir}/a.csv", "w") as f:
        f.write("n;t\n")
    assert read_records(spark, workdir, COLUMNS).collect() == []


def test_large_files_of_a_catalog_table_are_split(spark, workdir, small_splits):
    """A table named by the test; the files are small, so the limit is lowered instead."""
    _files(workdir)
    tables = []
    for name, limit in (("whole", 1 << 30), ("split", 1)):
        catalog.register_table(spark, "db_records", name, workdir, columns=COLUMNS.names,
                               whole_file_bytes=limit)
        tables.append(catalog.read_table(spark, "db_records", name))
    whole, split = tables
    assert whole.columns == split.columns == COLUMNS.names
    assert whole.inputFiles() != split.inputFiles()
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
    spark.sql("DROP DATABASE db_records CASCADE")
