"""Groups of stations chained together by neighbours within a distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.geo import valid_position
from meteoframe.operators.graph import connected_components
from meteoframe.operators.spatial import linked_cells, with_cells
from meteoframe.plans import inputs
from meteoframe.sources.station_list import STATIONS_SQL_CTES


def proximity_groups(directory: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """(station_id, group_id, group_size) for the connected components of the
    neighbour relation (great-circle distance at most radius_km).

    Stations sharing a grid cell are neighbours by construction, so the graph
    is built over cells: an edge joins two cells that hold a pair of stations
    within the radius.  group_id is the smallest station id of the group.
    """
    points = with_cells(
        directory.where(valid_position(F.col("lat"), F.col("lon"))).select("station_id", "lat", "lon"),
        radius_km,
    )
    components = connected_components(linked_cells(points, radius_km))
    labelled = (
        points.join(components.withColumnRenamed("node", "cell").hint("merge"), "cell", "left")
        .withColumn("component", F.coalesce(F.col("component"), F.col("cell")))
    )
    groups = labelled.groupBy("component").agg(
        F.min("station_id").alias("group_id"), F.count("*").alias("group_size"))
    return labelled.join(groups.hint("merge"), "component").select("station_id", "group_id", "group_size")


def station_proximity_groups(spark: SparkSession, tables_dir: str, radius_km: float = 25.0) -> DataFrame:
    """Stations grouped by chains of neighbours within radius_km (default 25 km)."""
    return proximity_groups(inputs.directory(spark, tables_dir), radius_km)


# Brute-force check in SQL: every pair is compared, and each station's group is
# the smallest id reachable through a recursive walk.
STATION_PROXIMITY_GROUPS_SQL = "WITH RECURSIVE " + STATIONS_SQL_CTES + """,
placed AS (
    SELECT station_id, lat, lon FROM directory WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
links AS (
    SELECT a.station_id AS src, b.station_id AS dst
    FROM placed a JOIN placed b ON a.station_id <> b.station_id
    WHERE 2 * 6371.0 * asin(sqrt(least(1.0,
              pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 25.0
),
reach(src, dst) AS (
    SELECT station_id, station_id FROM placed
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
labels AS (SELECT src AS station_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels"""
