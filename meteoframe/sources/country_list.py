"""The fixed-width country list: a two-character code, a blank, then the name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_country_list(country_lines: DataFrame) -> DataFrame:
    """One (country_code, country_name) row per line.

    The code is the first two characters and the name is the text from the
    fourth character on, with leading and trailing blanks removed.  A code
    listed under two names (a current and a former one) gives two rows, so a
    lookup by either name reaches the code.
    """
    return country_lines.select(
        F.substring("line", 1, 2).alias("country_code"),
        F.trim(F.substr(F.col("line"), F.lit(4))).alias("country_name"),
    )

