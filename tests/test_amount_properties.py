"""The amount parser against an independent implementation on random texts."""

import math
import re

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlane.functions import amounts as A

PIECES = ["0", "1", "2", "5", "9", "12", "007", ",", ".", "-", "+", "e", "E", " ", "\t",
          "NaN", "Infinity", "inf", "f", "€", "n/d", "1.234", "_"]
GRAMMAR = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)")


def expected(texts):
    """Comma to period, edge white space dropped, the stated grammar, then a
    correctly rounded 32-bit parse (DuckDB); None when the grammar fails."""
    con = duckdb.connect()
    out = []
    for t in texts:
        s = t.replace(",", ".").strip(" \t\n\x0b\f\r")
        if GRAMMAR.fullmatch(s):
            out.append(con.execute("SELECT CAST(? AS FLOAT)", [s]).fetchone()[0])
        else:
            out.append(None)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=1, max_size=6).map("".join),
                min_size=20, max_size=60))
def test_parse_amount_matches_independent_parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = [r.v for r in df.select("i", A.parse_amount("raw").alias("v")).orderBy("i").collect()]
    for text, g, w in zip(texts, got, expected(texts)):
        if w is None:
            assert g is None, text
        elif math.isnan(w):
            assert g is not None and math.isnan(g), text
        else:
            assert g == w, (text, g, w)


GROUPED = re.compile(r"[+-]?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_decimal(text):
    """European grouping read when the whole text looks grouped; exact value
    rounded half away from zero to cents; None beyond 16 integer digits."""
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    s = text.strip(" \t\n\x0b\f\r")
    s = s.replace(".", "").replace(",", ".") if GROUPED.fullmatch(s) else s.replace(",", ".")
    if not NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s)
        if d.adjusted() > 40:
            return None
        q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 16 else None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(st.sampled_from(PIECES + ["1.234.567", "999"]), min_size=1,
                         max_size=6).map("".join), min_size=20, max_size=60))
def test_parse_amount_decimal_matches_exact_arithmetic(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = [r.v for r in df.select("i", A.parse_amount_decimal("raw").alias("v"))
           .orderBy("i").collect()]
    for text, g in zip(texts, got):
        assert g == expected_decimal(text), text
