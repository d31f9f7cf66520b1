"""Daily temperature maps: highs of scattered stations estimated on a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.geo import haversine_km, valid_position
from meteoframe.operators.joins import lookup_table
from meteoframe.operators.readings import daily_series
from meteoframe.plans import inputs
from meteoframe.schemas import EARTH_RADIUS_KM, TMAX
from meteoframe.sources.station_list import STATIONS_SQL_CTES


def grid_around(lat: Column, lon: Column, radius_km: float) -> Column:
    """The middles of the 1 by 1 degree cells in a latitude and longitude box that holds the circle around a point.

    An array of (lat, lon).  The box wraps at the 180th meridian, and takes all
    longitudes where the circle holds a pole.
    """
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    # A little wider than the circle, so that rounding leaves no cell out.
    height = F.lit(math.degrees(angle) + 1e-6)
    has_pole = F.abs(lat) + height >= 90
    half_width = F.when(has_pole, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(angle)) / F.cos(F.radians(lat))))) + 1e-6)
    rows = F.sequence(F.greatest(F.floor(lat - height), F.lit(-90)), F.least(F.floor(lat + height), F.lit(89)))
    first = F.floor(lon - half_width)
    columns = F.sequence(first, F.least(F.floor(lon + half_width), first + 359))
    return F.flatten(F.transform(rows, lambda y: F.transform(columns, lambda x: F.struct(
        (y + 0.5).alias("lat"), (F.pmod(x + 180, F.lit(360)) - 179.5).alias("lon")))))


def temperature_map(obs: DataFrame, directory: DataFrame, radius_km: float = 200.0) -> DataFrame:
    """One row per day and grid point with a daily high within `radius_km`: `n_stations` and `high_c`.

    A point's temperature is the average of those last-delivered highs, each
    weighted by 1 / d^2, where d is its distance in km, but at least 1.  Stations
    that are unlisted or at impossible positions are left out.

    The highs are shuffled by day before each spreads to its grid points.  Their
    sums are then complete within a task, and no grid point is shuffled.
    """
    places = directory.where(valid_position(F.col("lat"), F.col("lon"))).select(
        "station_id", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"))
    highs = daily_series(obs, TMAX).join(lookup_table(places), "station_id").repartition("obs_date")
    near = highs.select("obs_date", "value", "station_lat", "station_lon",
                        F.inline(grid_around(F.col("station_lat"), F.col("station_lon"), radius_km)))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("station_lat"), F.col("station_lon"))
    weighted = near.withColumn("km", distance).where(F.col("km") <= radius_km).withColumn(
        "weight", 1 / F.pow(F.greatest("km", F.lit(1.0)), 2))
    return weighted.groupBy("obs_date", "lat", "lon").agg(
        F.count("*").alias("n_stations"), (F.sum(F.col("weight") * F.col("value")) / F.sum("weight") / 10).alias("high_c"))


def daily_temperature_map(spark: SparkSession, tables_dir: str, radius_km: float = 200.0) -> DataFrame:
    """Each day's high temperature on a 1 by 1 degree grid, from the stations around every point."""
    return temperature_map(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir), radius_km)


DAILY_TEMPERATURE_MAP_SQL = "WITH " + STATIONS_SQL_CTES + """,
highs AS (
    SELECT station_id, obs_date, value FROM observations WHERE element = 'TMAX'
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY seq DESC) = 1
),
points AS (SELECT y - 89.5 AS lat, x - 179.5 AS lon FROM range(180) AS r(y), range(360) AS c(x)),
near AS (
    SELECT station_id, p.lat, p.lon,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - s.lat) / 2), 2)
                                             + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2)))) AS km
    FROM directory s, points p
    WHERE s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180
)
SELECT obs_date, lat, lon, count(*) AS n_stations,
       sum(value / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) / 10 AS high_c
FROM highs JOIN near USING (station_id) WHERE km <= 200
GROUP BY obs_date, lat, lon"""
