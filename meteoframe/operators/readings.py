"""Selecting readings and reducing repeated readings to one per day.

Repeated readings of one station, day and element are common (a station may
report several times a day, and corrections arrive later in file order).  The
last one delivered, the one with the highest `seq`, is the reading that counts
wherever a query asks for one value per day.

All reductions here group by (station_id, obs_date, element) or finer, never by
station alone, so a station holding a large share of all rows is spread over
many reduce tasks.  Values alone are combined before the shuffle.  Whole readings
have few repeats and can only be combined in order, so they are shuffled first:
then no task sorts more than its share of the keys, however large its input is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.schemas import OBSERVATION_COLUMNS

DateLike = dt.date | str | None

KEY = ("station_id", "obs_date", "element")

#: About the most readings that one task sorts or groups.
TASK_READINGS = 2_000_000


def as_list(values: str | Iterable[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)


def date_lit(value: DateLike) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def select_elements(obs: DataFrame, elements: str | Iterable[str]) -> DataFrame:
    """Readings of one element or a group of elements, compared exactly."""
    return obs.where(F.col("element").isin(as_list(elements)))


def select_stations(df: DataFrame, station_ids: Iterable[str] | DataFrame) -> DataFrame:
    """Rows of the listed stations: a list becomes an IN filter that reaches the
    Parquet scan, a DataFrame of ids becomes a semi join."""
    if isinstance(station_ids, DataFrame):
        return df.join(station_ids.select("station_id"), "station_id", "left_semi")
    return df.where(F.col("station_id").isin(as_list(station_ids)))


def select_period(df: DataFrame, start: DateLike = None, end: DateLike = None,
                  column: str = "obs_date") -> DataFrame:
    """Rows dated within start..end, both inclusive; an omitted bound is open."""
    if start is not None:
        df = df.where(F.col(column) >= date_lit(start))
    if end is not None:
        df = df.where(F.col(column) <= date_lit(end))
    return df


def select_readings(obs: DataFrame, station_ids: Iterable[str] | DataFrame | None = None,
                    elements: str | Iterable[str] | None = None,
                    start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Readings passing every given filter; an omitted filter keeps everything."""
    if station_ids is not None:
        obs = select_stations(obs, station_ids)
    if elements is not None:
        obs = select_elements(obs, elements)
    return select_period(obs, start, end)


def spread(readings: DataFrame, n_readings: int, *by: str) -> DataFrame:
    """The readings shuffled by some columns to so many tasks that none gets much more than `TASK_READINGS`.

    Up to the session's number of shuffle partitions, adaptive execution chooses how many.
    """
    tasks = -(-n_readings // TASK_READINGS)
    usual = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return readings.repartition(tasks, *by) if tasks > usual else readings.repartition(*by)


def latest_readings(obs: DataFrame) -> DataFrame:
    """One row per (station_id, obs_date, element): the reading with the highest seq.

    All fields, flags and obs_time included, come from that same row.  The readings
    are counted first, which a stored table answers without reading its columns.
    """
    rest = [c for c in OBSERVATION_COLUMNS if c not in KEY]
    return (
        spread(obs, obs.count(), *KEY).groupBy(*KEY)
        .agg(F.max_by(F.struct(*rest), F.col("seq")).alias("r"))
        .select(*KEY, "r.*")
        .select(*OBSERVATION_COLUMNS)
    )


def daily_values(obs: DataFrame, elements: str | Iterable[str],
                 start: DateLike = None, end: DateLike = None) -> DataFrame:
    """(station_id, obs_date, element, value): each day's last-delivered value.

    Only the value is carried, which keeps the aggregation buffer fixed-width so
    Spark runs it as a hash aggregate with map-side combining.
    """
    selected = select_period(select_elements(obs, elements), start, end)
    return selected.groupBy(*KEY).agg(F.max_by("value", "seq").alias("value"))


def daily_series(obs: DataFrame, element: str, start: DateLike = None, end: DateLike = None,
                 value_name: str = "value") -> DataFrame:
    """(station_id, obs_date, value) for one element, one value per station and day."""
    return daily_values(obs, element, start, end).select(
        "station_id", "obs_date", F.col("value").alias(value_name))
