"""City daily-summary CSV files.

Each file starts with a title line and a header line.  Data lines hold
day,doy,month,<date text>,year,precip,tave,tmax,tmin with rain in inches and
temperatures in degrees Fahrenheit; fields after the ninth are notes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.text import field, parse_decimal, parse_int, strip_trailing_cr

PREAMBLE_LINES = 2

_INT_FIELDS = (("day", 0), ("doy", 1), ("month", 2), ("year", 4))
_DECIMAL_FIELDS = (("precip", 5), ("tave", 6), ("tmax", 7), ("tmin", 8))

SUMMARY_COLUMNS = ("file_name", "line_no", "day", "doy", "month", "year", "precip", "tave", "tmax", "tmin")


def read_daily_summaries(summary_lines: DataFrame, skip_lines: int = PREAMBLE_LINES) -> DataFrame:
    """Typed daily rows, skipping each file's preamble and every malformed line.

    The line number is stored with each line, so skipping the preamble is a
    filter, not a per-file sort.  Lines split on every comma (no quoting); a
    line with fewer than nine fields, or with one of the eight used fields empty
    or not a number (such as 'T' for a trace), is left out rather than failing
    the job.  A day listed twice gives two rows.
    """
    fields = F.split(strip_trailing_cr(F.col("line")), ",", -1)
    parsed = summary_lines.where(F.col("line_no") > skip_lines).select(
        "file_name", "line_no", fields.alias("f"))
    typed = parsed.select(
        "file_name", "line_no", F.size("f").alias("n_fields"),
        *[parse_int(field(F.col("f"), i)).alias(name) for name, i in _INT_FIELDS],
        *[parse_decimal(field(F.col("f"), i)).alias(name) for name, i in _DECIMAL_FIELDS],
    )
    complete = F.col("n_fields") >= 9
    for name, _ in _INT_FIELDS + _DECIMAL_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return typed.where(complete).select(*SUMMARY_COLUMNS)
