"""Default parameters of the stock questions.

The stock questions concern one state, one city (under several spellings),
one country and one calendar year.  These defaults name the state, city and
country of the sample tables; every job takes them as keyword arguments, so
other places need no code change.
"""

from __future__ import annotations

import datetime as dt

STATE = "KO"
CITY_TERMS = ("san orello", "sanorello")
COUNTRY = "Kelquindor Kel"
PERIOD_START = dt.date(2017, 1, 1)
PERIOD_END = dt.date(2017, 12, 31)
FULL_YEAR = 365

# Train/test boundary of the learned models: examples dated before it train.
MODEL_CUTOFF = dt.date(2017, 10, 1)


def sql_list(values) -> str:
    """A SQL IN-list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_mentions(column: str, terms) -> str:
    """SQL predicate: the lower-cased column contains any lower-cased term."""
    return "(" + " OR ".join(f"contains(lower({column}), '{t.lower()}')" for t in terms) + ")"
