"""The extract CSV dialect, byte for byte and round trip."""

import glob
import os

from ledgerlane.sources.csv_dialect import read_extract, write_extract


def test_bytes_of_the_dialect(spark, workdir):
    # Rows made up for the test: quotes, separators, a line break, padding, NULL and ''.
    rows = [(1, "p;q", 1.5), (2, 'say "hi"', None), (3, "l1\nl2", 2.0), (4, "", 3.0),
            (5, None, 4.0), (6, " pad ", 5.0)]
    df = spark.createDataFrame(rows, "ID long, t string, x double").coalesce(1)
    path = os.path.join(workdir, "extract")
    write_extract(df, path)
    [part] = glob.glob(os.path.join(path, "part-*.csv"))
    data = open(part, "rb").read()
    assert data.startswith(b"\xef\xbb\xbfID;t;x\n")
    assert b'1;"p;q";1.5\n' in data
    assert b'2;"say ""hi""";\n' in data
    assert b'3;"l1\nl2";2.0\n' in data
    assert b"4;;3.0\n" in data and b"5;;4.0\n" in data
    assert b"6; pad ;5.0\n" in data
    back = read_extract(spark, path, schema=df.schema)
    assert back.columns == ["ID", "t", "x"]
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "p;q", 1.5), (2, 'say "hi"', None), (3, "l1\nl2", 2.0), (4, None, 3.0),
                   (5, None, 4.0), (6, " pad ", 5.0)]


def test_inferred_header_loses_the_bom(spark, workdir):
    df = spark.createDataFrame([(1, "a")], "ID long, t string")
    path = os.path.join(workdir, "extract2")
    write_extract(df, path)
    assert read_extract(spark, path).columns == ["ID", "t"]


def test_malformed_lines_are_kept_aside(spark, workdir):
    # A made-up extract with one line whose number does not parse.
    path = os.path.join(workdir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "x.csv"), "w", encoding="utf-8") as f:
        f.write("﻿ID;n\n1;2\nnot-a-number;3\n")
    df = read_extract(spark, path, schema="ID long, n long, _bad string", multiline=False,
                      corrupt_column="_bad")
    rows = sorted(df.collect(), key=repr)
    assert (1, 2, None) in [tuple(r) for r in rows]
    assert any(r._bad == "not-a-number;3" for r in rows)
