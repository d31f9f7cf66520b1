"""Joins between readings, stations, countries and calendars."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators.readings import (
    DateLike, as_list, date_lit, select_elements, select_period, select_stations,
)
from meteoframe.operators.stations import with_station
from meteoframe.schemas import OBSERVATION_COLUMNS, STATION_DETAIL_COLUMNS
from meteoframe.session import scratch_path


def lookup_table(table: DataFrame) -> DataFrame:
    """Materialise a per-key table that many raw readings will be joined to.

    The table (station details, per-group statistics) is written once to the
    session's checkpoint folder and read back as a plain scan.  That gives the
    planner its true size, so a small table is broadcast and the readings are
    not shuffled at all; and when it is not small, both sides of the join are
    plain shuffles, the shape in which adaptive execution can split the
    partition of a station holding a large share of the readings.  An
    aggregate feeding the join directly would rule that split out.
    """
    path = scratch_path(table.sparkSession, "lookup")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def station_ids_frame(spark: SparkSession, station_ids: Iterable[str] | DataFrame) -> DataFrame:
    """Distinct station ids as a one-column DataFrame, from a list or a DataFrame."""
    if isinstance(station_ids, DataFrame):
        return station_ids.select("station_id").distinct()
    ids = sorted(set(as_list(station_ids)))
    return spark.createDataFrame([(s,) for s in ids], "station_id string")


def observations_at(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings made at a set of stations; a semi join, so rows are never multiplied.

    The station side needs no de-duplication for a semi join, and leaving it a
    plain projection keeps the join eligible for adaptive skew splitting.
    """
    return obs.join(stations.select("station_id"), "station_id", "left_semi")


def observations_in_country(obs: DataFrame, countries: DataFrame, name: str) -> DataFrame:
    """Readings of stations whose id starts with the code of the named country.

    The station list is not consulted, so unlisted stations count.  An unknown
    name gives no rows.  A name has a few codes at most, so they are looked up
    first and become prefix filters, which reach the scan of the readings.
    """
    codes = countries.where(F.col("country_name") == F.lit(name)).select("country_code").distinct().collect()
    in_country = F.lit(False)
    for code in codes:
        in_country = in_country | F.col("station_id").startswith(code.country_code)
    return obs.where(in_country)


def observations_with_station(obs: DataFrame, directory: DataFrame) -> DataFrame:
    """Every reading once, with its station's position, state and name (null if unlisted)."""
    return with_station(obs, lookup_table(directory)).select(
        "seq", *[c for c in OBSERVATION_COLUMNS if c != "seq"], *STATION_DETAIL_COLUMNS)


def pair_elements(obs: DataFrame, x: str = "TMAX", y: str = "PRCP",
                  start: DateLike = None, end: DateLike = None) -> DataFrame:
    """(station_id, obs_date, x_value, y_value) for days with both elements.

    One scan and one aggregation: each side takes the day's reading with the
    highest seq of its element.  Grouping by station and day spreads a busy
    station over many tasks.
    """
    picked = select_period(select_elements(obs, [x, y]), start, end)
    is_x, is_y = F.col("element") == x, F.col("element") == y
    return (
        picked.groupBy("station_id", "obs_date")
        .agg(
            F.max_by(F.when(is_x, F.col("value")), F.when(is_x, F.col("seq"))).alias("x_value"),
            F.max_by(F.when(is_y, F.col("value")), F.when(is_y, F.col("seq"))).alias("y_value"),
        )
        .where(F.col("x_value").isNotNull() & F.col("y_value").isNotNull())
    )


def calendar(station_ids: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """(station_id, obs_date, day_index): every day of start..end for each station.

    Each station row generates its own days, so the size is stations x days and
    no cross join is planned.
    """
    days = F.explode(F.sequence(date_lit(start), date_lit(end))).alias("obs_date")
    return station_ids.select("station_id", days).withColumn(
        "day_index", (F.datediff("obs_date", date_lit(start)) + 1).cast("int"))


def align_to_calendar(obs: DataFrame, station_ids: DataFrame, element: str,
                      start: DateLike, end: DateLike) -> DataFrame:
    """One row per chosen station and day of the period with that day's value or null.

    The value is the reading of `element` with the highest seq that day.
    """
    ids = station_ids.select("station_id").distinct()
    picked = select_period(select_elements(select_stations(obs, station_ids), element), start, end)
    values = picked.groupBy("station_id", "obs_date").agg(F.max_by("value", "seq").alias("value"))
    return (
        calendar(ids, start, end)
        .join(values, ["station_id", "obs_date"], "left")
        .select("station_id", "obs_date", "day_index", "value")
    )
