"""Means over the globe in which every region counts by its area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.geo import valid_position
from meteoframe.operators.joins import lookup_table
from meteoframe.operators.readings import daily_series
from meteoframe.plans import inputs
from meteoframe.schemas import TMAX
from meteoframe.sources.station_list import STATIONS_SQL_CTES


def global_monthly_means(obs: DataFrame, directory: DataFrame, element: str = TMAX, degrees: int = 5) -> DataFrame:
    """(month, n_stations, n_cells, mean): the mean over grid cells, weighted by their area.

    Stations are averaged within a cell first, so a dense network counts no more than
    a single station.  A station on an edge belongs to the cell north or east of it;
    the north pole belongs to the northernmost cells, and longitude 180 is -180.
    Stations that are not listed, or at impossible positions, are left out.
    """
    lat_cell = F.least(F.floor(F.col("lat") / degrees), F.lit(90 // degrees - 1))
    lon_cell = F.floor(F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon")) / degrees)
    cells = lookup_table(directory.where(valid_position(F.col("lat"), F.col("lon"))).select(
        "station_id", lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell")))
    stations = daily_series(obs, element).groupBy("station_id", F.trunc("obs_date", "month").alias("month")).agg(F.avg("value").alias("mean"))
    by_cell = stations.join(cells, "station_id").groupBy("month", "lat_cell", "lon_cell").agg(
        F.avg("mean").alias("mean"), F.count("*").alias("n_stations"))
    weight = F.cos(F.radians((F.col("lat_cell") + 0.5) * degrees))
    return by_cell.groupBy("month").agg(
        F.sum("n_stations").alias("n_stations"), F.count("*").alias("n_cells"),
        (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("mean"))


def global_monthly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily high over the globe per month, in Celsius."""
    means = global_monthly_means(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir))
    return means.select("month", "n_stations", "n_cells", (F.col("mean") / 10).alias("mean_high_c"))


GLOBAL_MONTHLY_TEMPERATURE_SQL = "WITH " + STATIONS_SQL_CTES + """,
daily AS (
    SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations WHERE element = 'TMAX' GROUP BY ALL
),
monthly AS (
    SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(value) / 10 AS mean FROM daily GROUP BY ALL
),
cells AS (
    SELECT month, least(floor(lat / 5), 17) AS lat_cell, CASE WHEN lon = 180 THEN -36 ELSE floor(lon / 5) END AS lon_cell,
           avg(mean) AS mean, count(*) AS n
    FROM monthly JOIN directory USING (station_id)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT month, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells,
       sum(mean * cos(radians(lat_cell * 5 + 2.5))) / sum(cos(radians(lat_cell * 5 + 2.5))) AS mean_high_c
FROM cells GROUP BY month"""
