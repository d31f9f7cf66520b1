"""Delivered observation CSV lines: parsing, validation and delivery metrics.

The feed arrives as text lines tagged with their file, line number and the
time the file was received.  A delivery is the set of lines sharing a file name
and a receipt time; a delivery logged twice holds identical copies, which are
collapsed once.  The first line of every delivery is taken for a header, unless
the caller says that the files have none.

Layout of a data line: ID,YYYYMMDD,ELEMENT,VALUE,M_FLAG,Q_FLAG,S_FLAG[,OBS_TIME].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.text import (
    empty_to_null, field, parse_int, parse_yyyymmdd, split_quoted_csv, strip_trailing_cr,
)

DELIVERY_KEY = ("file_name", "line_no", "received_at")

FEED_COLUMNS = (
    "file_name", "line_no", "received_at", "station_id", "obs_date", "element", "value",
    "m_flag", "q_flag", "s_flag", "obs_time",
)

QUARANTINE_COLUMNS = ("file_name", "line_no", "received_at", "line", "reason")

# Rules a data line can break, in the order they are checked.
REASONS = ("too_few_fields", "empty_id", "bad_date", "bad_value")

MIN_FIELDS = 7
# 0-based position of the observation time; some files hold it one field earlier.
TIME_FIELD = 7


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def check_observation_lines(obs_lines: DataFrame) -> DataFrame:
    """Every non-first line of every delivery, parsed, with the first rule it breaks.

    `reason` is null for a valid line.  Copies of a line within one delivery are
    collapsed first, so each (file_name, line_no, received_at) appears once.
    """
    return _check_lines(obs_lines.where(F.col("line_no") != 1))


def collapse_copies(obs_lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no, received_at).

    Rows agreeing on those three are copies of one delivered line (a delivery
    logged twice), so a plain `distinct()` collapses them; it plans as a hash
    aggregate, where de-duplicating on the key alone would sort every line.
    """
    return obs_lines.select(*DELIVERY_KEY, "line").distinct()


def _check_lines(obs_lines: DataFrame, time_field: int = TIME_FIELD) -> DataFrame:
    return classify_lines(collapse_copies(obs_lines), time_field)


def classify_lines(obs_lines: DataFrame, time_field: int = TIME_FIELD) -> DataFrame:
    """Parse each delivered line and name the first rule it breaks (null when valid).

    A row-by-row projection with no shuffle, so it serves batch and streaming
    inputs alike; callers collapse repeated deliveries first.
    """
    lines = obs_lines.select(*DELIVERY_KEY, strip_trailing_cr(F.col("line")).alias("line"))
    f = F.col("f")
    parsed = lines.withColumn("f", split_quoted_csv(F.col("line"))).select(
        *DELIVERY_KEY, "line", F.size(f).alias("n_fields"),
        field(f, 0).alias("station_id"),
        field(f, 1).alias("date_text"),
        field(f, 2).alias("element"),
        field(f, 3).alias("value_text"),
        empty_to_null(field(f, 4)).alias("m_flag"),
        empty_to_null(field(f, 5)).alias("q_flag"),
        empty_to_null(field(f, 6)).alias("s_flag"),
        parse_int(field(f, time_field)).alias("obs_time"),
    )
    typed = (
        parsed.withColumn("obs_date", parse_yyyymmdd(F.col("date_text")))
        .withColumn("value", parse_int(F.col("value_text")))
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(F.coalesce(F.col("station_id"), F.lit("")) == "", F.lit("empty_id"))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(F.col("value").isNull(), F.lit("bad_value"))
    )
    return typed.withColumn("reason", reason)


def read_observation_lines(obs_lines: DataFrame, header: bool = True, time_field: int = TIME_FIELD) -> DataFrame:
    """Typed readings from the feed: one row per valid non-first line per delivery.

    Invalid lines are left out rather than failing the job; see
    `validate_observation_lines` for the quarantine report of what was left out.
    Text fields are kept as delivered, untrimmed and case-sensitive.  With
    `header=False` first lines are read, too.  `time_field` is the 0-based position
    of the observation time, which is null where that field is missing.
    """
    lines = obs_lines.where(F.col("line_no") != 1) if header else obs_lines
    return _check_lines(lines, time_field).where(F.col("reason").isNull()).select(*FEED_COLUMNS)


def recover_first_lines(obs_lines: DataFrame, time_field: int = TIME_FIELD) -> DataFrame:
    """The readings that `read_observation_lines` takes for headers: valid first lines of deliveries."""
    return read_observation_lines(obs_lines.where(F.col("line_no") == 1), header=False, time_field=time_field)


def validate_observation_lines(obs_lines: DataFrame) -> DataFrame:
    """Quarantine report: every invalid non-first line with the first rule it breaks.

    Together with `read_observation_lines` it covers each non-first line of each
    delivery exactly once.
    """
    return check_observation_lines(obs_lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def feed_lateness_summary(obs_lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per delivery: lines, valid and invalid lines, and how late its readings came.

    Lateness of a valid line is the number of days from its date to the UTC date
    the file was received; lines later than `late_after_days` count as late.
    """
    # First lines are kept through the aggregation only so that a delivery
    # holding nothing but a header still gets its row, with zero lines.
    checked = _check_lines(obs_lines)
    counted = F.col("line_no") != 1
    is_valid = counted & F.col("reason").isNull()
    lateness = F.when(is_valid, F.datediff(utc_date(F.col("received_at")), F.col("obs_date")))
    return (
        checked.groupBy("file_name", "received_at")
        .agg(
            F.count_if(counted).alias("n_lines"),
            F.count_if(is_valid).alias("n_valid"),
            F.count_if(counted & ~is_valid).alias("n_invalid"),
            F.max(lateness).alias("max_lateness_days"),
            F.count_if(lateness > late_after_days).alias("n_late"),
        )
        .select("file_name", "received_at", "n_lines", "n_valid", "n_invalid",
                F.col("max_lateness_days").cast("int"), "n_late")
    )
