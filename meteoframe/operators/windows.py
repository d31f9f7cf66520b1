"""Operators over daily series: day-over-day change, runs and rolling means.

Every function here expects a daily series, already reduced to at most one row
per station and day.  A window partitioned by station then holds at most one
row per calendar day, however many raw readings the station sent, so these
windows stay small even for the busiest station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.operators.readings import DateLike, date_lit


def with_day_index(df: DataFrame, start: DateLike, column: str = "obs_date") -> DataFrame:
    """Adds day_index, the 1-based day number of the date within a period."""
    return df.withColumn("day_index", (F.datediff(F.col(column), date_lit(start)) + 1).cast("int"))


def day_over_day(daily: DataFrame, value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Change from each day to the next calendar day, per group.

    Output: *by, from_date, to_date, from_value, to_value, change.  A pair that
    would span a missing day is dropped rather than bridged.  The input is read
    once: a window over each group's days pairs every day with the following
    one.  With no `by`, the window holds the single series of days of the
    period (one row per calendar day, whatever the number of readings), so its
    size is bounded by the calendar.
    """
    w = Window.partitionBy(*by).orderBy("obs_date")
    nxt = daily.select(
        *by,
        F.col("obs_date").alias("from_date"),
        F.col(value).cast("double").alias("from_value"),
        F.lead("obs_date").over(w).alias("to_date"),
        F.lead(F.col(value).cast("double")).over(w).alias("to_value"),
    )
    return (
        nxt.where(F.datediff("to_date", "from_date") == 1)
        .withColumn("change", F.col("to_value") - F.col("from_value"))
    )


def runs(days: DataFrame, by: Sequence[str] = ("station_id",)) -> DataFrame:
    """Maximal runs of consecutive calendar days, per group.

    `days` holds only the qualifying days (at most one row per group and day).
    Consecutive days share the same difference between their day number and
    their rank, which labels the run; a missing day starts a new one.
    Output: *by, start_date, end_date, n_days, plus the grouping label `run`.
    """
    w = Window.partitionBy(*by).orderBy("obs_date")
    labelled = days.withColumn("run", F.unix_date("obs_date") - F.row_number().over(w))
    return labelled


def summarize_runs(labelled: DataFrame, by: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    return labelled.groupBy(*by, "run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count("*").cast("int").alias("n_days"),
        *extra,
    )


def rolling_mean(daily: DataFrame, value: str = "value", window_days: int = 7,
                 by: Sequence[str] = ("station_id",)) -> DataFrame:
    """Trailing mean over the calendar days d-window_days+1..d that have a value.

    Missing days are skipped, never filled.  Output adds mean and n_days.
    """
    w = Window.partitionBy(*by).orderBy(F.unix_date("obs_date")).rangeBetween(-(window_days - 1), 0)
    return daily.select(
        *by, "obs_date",
        F.avg(F.col(value).cast("double")).over(w).alias("mean"),
        F.count(value).over(w).cast("int").alias("n_days"),
    )
