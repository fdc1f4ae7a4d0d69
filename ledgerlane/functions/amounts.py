"""Locale amount parsing and profiling as column expressions.

ERP extracts write money as text: usually with a decimal comma (``1234,56``),
sometimes padded, grouped, negative or not a number at all.  The cleaning job
turns such text into a 32-bit float the way a plain cast does after swapping
the comma for a period; an opt-in mode reads European thousands grouping and
keeps exact cents.  Everything here is a JVM-side expression, so it stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space dropped before parsing (Java's \s class: space, tab,
# line feed, vertical tab, form feed, carriage return).
_SPACE_CHARS = " \t\n\x0b\f\r"
# A plain decimal number: optional sign, digits with at most one '.', and an
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spelled-out special values that a float cast accepts.
SPECIAL_PATTERN = r"^[+-]?(NaN|Infinity)\z"
# Either of the two, tested in one pass.
FLOAT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
# European thousands grouping with an optional decimal comma (1.234.567,89).
GROUPED_PATTERN = r"^[+-]?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?\z"

# The format classes of the amount profile, in the order they are tested.
FORMAT_CLASSES = ("missing", "blank", "negative", "grouped", "comma_decimal",
                  "dot_decimal", "integer", "other")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Drop surrounding white space."""
    return F.btrim(_col(c), F.lit(_SPACE_CHARS))


def parse_amount(c: Column | str) -> Column:
    """Parse amount text to a 32-bit float as the cleaning job does.

    Every ``,`` becomes ``.``, surrounding white space is dropped, and the
    text must then be a decimal number or NaN/Infinity; anything else is NULL.
    ``1.234,56`` therefore is NULL while ``1.234`` is 1.234.
    """
    s = strip_space(F.translate(_col(c), ",", "."))
    return F.when(s.rlike(FLOAT_PATTERN), s.try_cast("float"))


def is_positive_amount(parsed: Column | str) -> Column:
    """The validation rule: above zero, NaN and Infinity included; NULL fails.

    Works for float and decimal amounts alike.
    """
    p = _col(parsed)
    return F.coalesce(F.isnan(p.cast("double")) | (p > F.lit(0)), F.lit(False))


def parse_amount_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse amount text exactly to ``decimal(precision, scale)``.

    Text that looks like European grouping (``1.234,56``) loses its periods and
    its comma becomes the decimal point; otherwise commas become periods.
    Rounding is half away from zero; NaN, Infinity and values too large for
    the type are NULL.
    """
    s = strip_space(_col(c))
    normal = F.when(s.rlike(GROUPED_PATTERN), F.translate(s, ",.", ".")) \
              .otherwise(F.translate(s, ",", "."))
    return F.when(normal.rlike(NUMBER_PATTERN),
                  normal.try_cast(f"decimal({precision},{scale})"))


def amount_format_class(c: Column | str) -> Column:
    """Classify amount text by the first matching format (see FORMAT_CLASSES)."""
    raw = _col(c)
    s = strip_space(raw)
    return (F.when(raw.isNull(), "missing")
             .when(s == "", "blank")
             .when(s.startswith("-"), "negative")
             .when(s.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?\z"), "grouped")
             .when(s.rlike(r"^[0-9]+,[0-9]+\z"), "comma_decimal")
             .when(s.rlike(r"^[0-9]+\.[0-9]+\z"), "dot_decimal")
             .when(s.rlike(r"^[0-9]+\z"), "integer")
             .otherwise("other"))
