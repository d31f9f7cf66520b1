"""Operators over the station list: finding stations and attaching their details."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.geo import haversine_km, valid_position
from meteoframe.operators.readings import as_list
from meteoframe.schemas import STATION_DETAIL_COLUMNS


def stations_in_state(stations: DataFrame, state: str) -> DataFrame:
    """Station rows whose state equals `state` exactly; a null state never matches."""
    return stations.where(F.col("state") == F.lit(state))


def name_mentions(terms: str | Iterable[str]):
    """True when the lower-cased name contains any lower-cased term literally."""
    terms = as_list(terms)
    if not terms:
        raise ValueError("terms must not be empty")
    name = F.lower(F.col("name"))
    cond = F.lit(False)
    for term in terms:
        cond = cond | name.contains(F.lit(term.lower()))
    return cond


def search_stations(stations: DataFrame, terms: str | Iterable[str], state: str | None = None) -> DataFrame:
    """Station rows whose name mentions any term, optionally within one state.

    Case does not matter; blanks and punctuation do, so each spelling of a name
    must be listed.  A station listed twice appears twice.
    """
    found = stations.where(name_mentions(terms))
    return found if state is None else stations_in_state(found, state)


def stations_in_area(stations: DataFrame, lat_min: float, lat_max: float,
                     lon_min: float, lon_max: float) -> DataFrame:
    """Station rows inside a latitude/longitude box, bounds inclusive.

    When lon_min > lon_max the box crosses the 180th meridian.
    """
    in_lat = F.col("lat").between(lat_min, lat_max)
    if lon_min <= lon_max:
        in_lon = F.col("lon").between(lon_min, lon_max)
    else:
        in_lon = (F.col("lon") >= lon_min) | (F.col("lon") <= lon_max)
    return stations.where(in_lat & in_lon)


def count_rows(df: DataFrame, name: str = "n_stations") -> DataFrame:
    """One row holding the row count, duplicates included; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def nearest_stations(directory: DataFrame, lat: float, lon: float, k: int = 10) -> DataFrame:
    """The k stations nearest to a point by great-circle distance, ranked from 1.

    Ranking is a distributed top-k: each partition keeps its k best rows and
    only those are merged, so no full sort or shuffle of the list is needed.
    """
    placed = directory.where(valid_position(F.col("lat"), F.col("lon"))).select(
        "station_id", "name",
        haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("lat"), F.col("lon")).alias("distance_km"),
    )
    top = placed.orderBy("distance_km", "station_id").limit(k)
    # The ranks are numbered after the top-k cut, over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy("distance_km", "station_id")).alias("rank"),
        "station_id", "name", "distance_km",
    )


def with_station(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds lat, lon, elev, state and name of each row's station; nulls when unlisted.

    `directory` must hold one row per station id (see `station_directory`), so
    the left join never multiplies rows.  For joins of many raw readings, pass
    the directory through `operators.joins.lookup_table` first, so that Spark
    can broadcast it or split a busy station's partition.
    """
    details = directory.select("station_id", *STATION_DETAIL_COLUMNS)
    return df.join(details, "station_id", "left")
