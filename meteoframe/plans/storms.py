"""Storm events: heavy rainfall readings chained together in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.geo import valid_position
from meteoframe.operators.graph import connected_components
from meteoframe.operators.joins import lookup_table
from meteoframe.operators.readings import daily_series
from meteoframe.operators.spatial import cell_node, linked_cells, with_cells
from meteoframe.plans import inputs
from meteoframe.schemas import PRCP
from meteoframe.sources.station_list import STATIONS_SQL_CTES


def storm_events(obs: DataFrame, directory: DataFrame, threshold: int = 250, radius_km: float = 200.0) -> DataFrame:
    """One row per storm: its days, stations and heaviest reading.

    Each station's last-delivered PRCP of a day is heavy from `threshold` on (raw
    tenths of mm).  Two heavy readings belong together when they are at most one
    day and `radius_km` apart, or are linked by others that do.  Stations that are
    not listed, or at impossible positions, are left out.

    Heavy readings of one day in one grid cell are always neighbours, so events
    are the connected components of cells and days, and no two readings of a cell
    are compared.
    """
    places = with_cells(directory.where(valid_position(F.col("lat"), F.col("lon"))).select("station_id", "lat", "lon"), radius_km)
    heavy = daily_series(obs, PRCP).where(F.col("value") >= threshold)
    readings = lookup_table(heavy.join(places, "station_id").withColumn("day", F.unix_date("obs_date")))
    components = connected_components(linked_cells(readings, radius_km, days_apart=1))
    node = cell_node(F.col("cell"), F.col("day"))
    in_events = readings.withColumn("node", node).join(components, "node", "left").withColumn(
        "event", F.coalesce("component", "node"))
    return in_events.groupBy("event").agg(
        F.min(F.struct("obs_date", "station_id")).alias("first"),
        F.max("obs_date").alias("end_date"),
        F.count("*").alias("n_readings"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min(F.struct((-F.col("value")).alias("neg_value"), F.col("obs_date"), F.col("station_id"))).alias("peak"),
    ).select(
        F.col("first.obs_date").alias("start_date"), F.col("first.station_id").alias("first_station_id"), "end_date", "n_readings", "n_stations",
        (-F.col("peak.neg_value")).alias("peak"), F.col("peak.obs_date").alias("peak_date"), F.col("peak.station_id").alias("peak_station_id"))


def heavy_rain_events(spark: SparkSession, tables_dir: str, threshold: int = 250, radius_km: float = 200.0) -> DataFrame:
    """Storm events: heavy rainfall readings close in space and time, with their extent and peak."""
    return storm_events(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir), threshold, radius_km)


# Brute-force check in SQL: every pair of heavy readings is compared, and an event is
# named by the smallest reading reachable through a recursive walk.
HEAVY_RAIN_EVENTS_SQL = "WITH RECURSIVE " + STATIONS_SQL_CTES + """,
heavy AS (
    SELECT row_number() OVER (ORDER BY o.obs_date, o.station_id) AS id, o.*, d.lat, d.lon
    FROM (SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations WHERE element = 'PRCP' GROUP BY ALL) o
    JOIN directory d ON o.station_id = d.station_id
    WHERE o.value >= 250 AND d.lat BETWEEN -90 AND 90 AND d.lon BETWEEN -180 AND 180
),
links AS (
    SELECT a.id AS src, b.id AS dst
    FROM heavy a JOIN heavy b ON abs(a.obs_date - b.obs_date) <= 1 AND a.id <> b.id
    WHERE 2 * 6371.0 * asin(sqrt(least(1.0,
              pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 200.0
),
reach(src, dst) AS (
    SELECT id, id FROM heavy
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
labels AS (SELECT src AS id, min(dst) AS event FROM reach GROUP BY src)
SELECT min(obs_date) AS start_date, arg_min(station_id, (obs_date, station_id)) AS first_station_id, max(obs_date) AS end_date,
       count(*) AS n_readings, count(DISTINCT station_id) AS n_stations, max(value) AS peak,
       arg_min(obs_date, (-value, obs_date, station_id)) AS peak_date, arg_min(station_id, (-value, obs_date, station_id)) AS peak_station_id
FROM heavy JOIN labels USING (id) GROUP BY event"""
