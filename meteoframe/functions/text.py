"""Column expressions for parsing delivered text lines.

Everything here is a built-in Spark expression, so parsing stays inside the
JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written with digits and an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number written with digits, an optional sign and an optional point.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A calendar date written as exactly eight digits, yyyyMMdd.
EIGHT_DIGITS = r"^[0-9]{8}$"

# Stand in for a comma inside double quotes, and for the mark itself, while a line is split.
_MARK = "\u0001"
_QUOTED_COMMA, _GIVEN_MARK = f"{_MARK}c", f"{_MARK}m"


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_quoted_csv(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, dropping the enclosing quotes.

    The line is cut at every double quote; odd pieces lie inside quotes, so
    their commas are masked before the split on commas and restored after.  An
    empty piece between two quoted ones is a doubled quote, which stands for one.
    This runs in linear time, unlike a look-ahead regular expression.
    """
    pieces = F.split(F.replace(line, F.lit(_MARK), F.lit(_GIVEN_MARK)), '"', -1)
    masked = F.transform(
        pieces,
        lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(","), F.lit(_QUOTED_COMMA)))
        .when((piece == "") & (i > 0) & (i < F.size(pieces) - 1), F.lit('"')).otherwise(piece),
    )
    fields = F.split(F.array_join(masked, ""), ",", -1)
    return F.transform(fields, lambda field: F.replace(
        F.replace(field, F.lit(_QUOTED_COMMA), F.lit(",")), F.lit(_GIVEN_MARK), F.lit(_MARK)))


def field(fields: Column, index: int) -> Column:
    """The 0-based field of a split line, null when the line is shorter."""
    return F.get(fields, index)


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def parse_int(text: Column) -> Column:
    """A 32-bit integer from digits with an optional sign, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """A double from a plain decimal number, else null ('NaN' and '1e3' are rejected)."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_yyyymmdd(text: Column) -> Column:
    """A date from exactly eight digits forming a real calendar date, else null."""
    return F.when(text.rlike(EIGHT_DIGITS), F.try_to_date(text, "yyyyMMdd"))


def fixed_width(line: Column, first: int, last: int) -> Column:
    """Characters first..last (1-based, inclusive) with blanks trimmed.

    A line shorter than the range reads as padded with blanks.
    """
    return F.trim(F.substring(line, first, last - first + 1))
