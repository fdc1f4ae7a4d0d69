"""Column expressions on small rows built here, odd values included."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlane.functions import amounts as A
from ledgerlane.functions import keys as K
from ledgerlane.functions.status import transfer_ok

# (text, float value or None, passes the positive rule)
FLOAT_CASES = [
    ("1234,56", 1234.56005859375, True),
    ("12.5", 12.5, True),
    (" 7,5 ", 7.5, True),
    (",5", 0.5, True),
    ("5,", 5.0, True),
    ("1e3", 1000.0, True),
    ("1.234", 1.2339999675750732, True),
    ("1,234", 1.2339999675750732, True),
    ("0,004", 0.004000000189989805, True),
    ("1234567,89", 1234567.875, True),
    ("16777217", 16777216.0, True),
    ("NaN", "nan", True),
    ("Infinity", math.inf, True),
    ("1e50", math.inf, True),
    ("0,00", 0.0, False),
    ("-0,00", -0.0, False),
    ("1e-50", 0.0, False),
    ("-5,10", -5.099999904632568, False),
    ("1.234,56", None, False),
    ("1,234.56", None, False),
    ("12,5.0", None, False),
    ("abc", None, False),
    ("€ 10,00", None, False),
    ("n/d", None, False),
    ("", None, False),
    (None, None, False),
    ("1_000", None, False),
    ("1,5f", None, False),
    ("0x10", None, False),
    ("inf", None, False),
    ("\t42\n", 42.0, True),
]


def test_parse_amount_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in FLOAT_CASES], "raw string")
    got = {r.raw: (r.v, r.p) for r in df.select(
        "raw", A.parse_amount("raw").alias("v"),
        A.is_positive_amount(A.parse_amount("raw")).alias("p")).collect()}
    for text, value, passes in FLOAT_CASES:
        v, p = got[text]
        if value is None:
            assert v is None, text
        elif value == "nan":
            assert math.isnan(v), text
        else:
            assert v == value and math.copysign(1, v) == math.copysign(1, value), text
        assert p is passes, text


DECIMAL_CASES = [
    ("1234,56", "1234.56"), ("12.5", "12.50"), (" 7,5 ", "7.50"), ("1.234", "1234.00"),
    ("1.234,56", "1234.56"), ("1.234.567,891", "1234567.89"), ("0,004", "0.00"),
    ("0,005", "0.01"), ("-0,005", "-0.01"), ("1e3", "1000.00"), ("1234567,89", "1234567.89"),
    ("16777217", "16777217.00"), ("NaN", None), ("Infinity", None), ("1e50", None),
    ("1,234.56", None), ("abc", None), ("", None), ("12345678901234567", None),
    ("9999999999999999,99", "9999999999999999.99"),
]


def test_parse_amount_decimal(spark):
    df = spark.createDataFrame([(t,) for t, _ in DECIMAL_CASES], "raw string")
    got = {r.raw: r.d for r in df.select("raw", A.parse_amount_decimal("raw").alias("d"))
           .collect()}
    for text, want in DECIMAL_CASES:
        assert got[text] == (None if want is None else Decimal(want)), text


def test_format_classes(spark):
    cases = [(None, "missing"), ("  ", "blank"), ("-5,00", "negative"), ("1.234,56", "grouped"),
             ("1.234", "grouped"), ("12,50", "comma_decimal"), ("12.50", "dot_decimal"),
             ("12", "integer"), (" 12 ", "integer"), ("n/d", "other"), ("1e3", "other")]
    df = spark.createDataFrame(cases, "raw string, want string")
    for r in df.select("want", A.amount_format_class("raw").alias("got")).collect():
        assert r.got == r.want


TABLE_NAMES = [("sales.csv", "sales"), ("Sales.CSV", "Sales"), ("a.b.csv", "a.b"),
               ("a.tar.gz", "a.tar"), ("noext", "noext"), (".env", ".env"), ("..x", "..x"),
               (".a.b", ".a"), ("a.", "a"), ("a..b", "a."), ("...", "..."),
               ("ordini_è.csv", "ordini_è"), ("with space.csv", "with space")]


def test_table_name_rule(spark):
    df = spark.createDataFrame(TABLE_NAMES, "name string, want string")
    for r in df.select("want", K.table_name("name").alias("got")).collect():
        assert r.got == r.want


def test_key_helpers(spark):
    df = spark.createDataFrame([("T/raw_data/src/f.csv",), ("solo",), ("/abs/x",)], "k string")
    rows = df.select(K.first_segment("k").alias("a"), K.segment("k", 2).alias("b"),
                     K.basename("k").alias("c")).collect()
    assert [tuple(r) for r in rows] == [("T", "raw_data", "f.csv"), ("solo", "", "solo"),
                                        ("", "abs", "x")]


@pytest.mark.parametrize("status,ok", [(200, True), (201, True), (204, False), (409, False),
                                       (500, False), (None, False)])
def test_transfer_ok(spark, status, ok):
    df = spark.createDataFrame([(status,)], "s int")
    assert df.select(transfer_ok("s").alias("ok")).first().ok is ok


def test_decimal_mode_of_the_cleaning_chain(spark):
    from datetime import datetime

    from ledgerlane.operators import cleaning as C
    rows = [("1", "1.234,56", "12,5"), ("2", "0,004", None), ("3", "NaN", "1"), ("4", "-1", "2")]
    df = spark.createDataFrame(rows, "IDCOMMESSA string, VALORE_ORDINE_RAW string, "
                                     "TOTALE_PREVENTIVO_COMMERCIALE_RAW string") \
        .withColumn("tenant", F.lit("T"))
    out = C.clean_rows(df, datetime(2024, 3, 5), amount_mode="decimal").collect()
    assert [(r.IDCOMMESSA, r.VALORE_ORDINE, r.TOTALE_PREVENTIVO_COMMERCIALE) for r in out] == \
        [("1", Decimal("1234.56"), Decimal("12.50"))]


def test_extract_parts_share_a_table(spark):
    df = spark.createDataFrame([("t", 1, 1), ("t", 2, 3), ("x.y", 1, 1)],
                               "t string, p int, n int")
    names = [r[0] for r in df.select(K.extract_file_name("t", "p", "n")).collect()]
    assert names == ["t.csv", "t.part-00002.csv", "x.y.csv"]
    back = spark.createDataFrame([(n,) for n in names + ["a.part-1", "b.tar.gz"]], "n string")
    assert [r[0] for r in back.select(K.table_name("n", strip_part=True)).collect()] == \
        ["t", "t", "x.y", "a", "b.tar"]
