"""Jobs over the station and country lists: parsing, checks and finding stations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.geo import valid_position
from meteoframe.operators import stations as ops
from meteoframe.operators.aggregates import stations_with_coverage
from meteoframe.operators.sets import reporting_stations as reporting_ids, silent_stations as silent_rows
from meteoframe.plans import inputs
from meteoframe.plans.params import CITY_TERMS, FULL_YEAR
from meteoframe.schemas import STATION_COLUMNS, TMAX
from meteoframe.sources.station_list import STATIONS_SQL_CTES, validate_station_list as station_list_issues

# Centre and box of the featured city (decimal degrees), for the spatial search.
CITY_POINT = (29.53, -98.47)
CITY_BOX = (29.0, 30.5, -99.5, -97.5)


def read_station_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station rows, one per valid line of the station list."""
    return inputs.stations(spark, tables_dir)


def validate_station_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines, repeated ids, unknown elevations and impossible positions."""
    return station_list_issues(inputs.station_lines(spark, tables_dir))


def read_country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country code and name, one row per line of the country list."""
    return inputs.countries(spark, tables_dir)


READ_COUNTRY_LIST_SQL = """
SELECT substring(line, 1, 2) AS country_code, trim(substring(line, 4)) AS country_name FROM country_lines"""


def search_stations(spark: SparkSession, tables_dir: str, terms: Iterable[str] = CITY_TERMS,
                    state: str | None = None) -> DataFrame:
    """Station rows whose name mentions any term, optionally within one state."""
    return ops.search_stations(inputs.stations(spark, tables_dir), terms, state)


SEARCH_STATIONS_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT station_id, lat, lon, elev, state, name FROM stations
WHERE contains(lower(name), 'san orello') OR contains(lower(name), 'sanorello')"""


def stations_in_area(spark: SparkSession, tables_dir: str, lat_min: float = CITY_BOX[0],
                     lat_max: float = CITY_BOX[1], lon_min: float = CITY_BOX[2],
                     lon_max: float = CITY_BOX[3]) -> DataFrame:
    """Station rows inside a latitude/longitude box (the featured city's by default)."""
    return ops.stations_in_area(inputs.stations(spark, tables_dir), lat_min, lat_max, lon_min, lon_max)


STATIONS_IN_AREA_SQL = "WITH " + STATIONS_SQL_CTES + f"""
SELECT station_id, lat, lon, elev, state, name FROM stations
WHERE lat BETWEEN {CITY_BOX[0]} AND {CITY_BOX[1]} AND lon BETWEEN {CITY_BOX[2]} AND {CITY_BOX[3]}"""


def nearest_stations(spark: SparkSession, tables_dir: str, lat: float = CITY_POINT[0],
                     lon: float = CITY_POINT[1], k: int = 10) -> DataFrame:
    """The k listed stations nearest to a point by great-circle distance."""
    return ops.nearest_stations(inputs.directory(spark, tables_dir), lat, lon, k)


NEAREST_STATIONS_SQL = "WITH " + STATIONS_SQL_CTES + f""",
placed AS (
    SELECT station_id, name,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(lat - {CITY_POINT[0]}) / 2), 2)
               + cos(radians({CITY_POINT[0]})) * cos(radians(lat)) * pow(sin(radians(lon - ({CITY_POINT[1]})) / 2), 2)
           ))) AS distance_km
    FROM directory WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT CAST(row_number() OVER (ORDER BY distance_km, station_id) AS INTEGER) AS rank, station_id, name, distance_km
FROM placed ORDER BY distance_km, station_id LIMIT 10"""


def reporting_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listed station ids with at least one reading."""
    return reporting_ids(inputs.stations(spark, tables_dir), inputs.observations(spark, tables_dir))


REPORTING_STATIONS_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT DISTINCT station_id FROM stations WHERE station_id IN (SELECT station_id FROM observations)"""


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rows whose id never occurs in the readings, duplicates kept."""
    return silent_rows(inputs.stations(spark, tables_dir), inputs.observations(spark, tables_dir))


SILENT_STATIONS_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT station_id, lat, lon, elev, state, name FROM stations
WHERE station_id NOT IN (SELECT station_id FROM observations)"""


def spread_in_latitude(candidates: DataFrame, min_gap_deg: float = 10.0) -> DataFrame:
    """As many stations as possible, each pair at least min_gap_deg degrees of latitude apart.

    Going north from the southernmost candidate, the next one is the first that lies
    far enough on; that keeps the most.  At equal latitude the one with most readings,
    then the smallest id, is taken.  The globe has room for 19 at 10 degrees, so this
    takes at most 19 top-1 queries over the stations.
    """
    candidates = candidates.select(*STATION_COLUMNS, "n_tmax").persist()
    chosen, bound = [], -90.0
    while found := candidates.where(F.col("lat") >= bound).orderBy("lat", F.desc("n_tmax"), "station_id").limit(1).collect():
        chosen.append(found[0].station_id)
        bound = found[0].lat + min_gap_deg
    return candidates.where(F.col("station_id").isin(chosen))


def latitude_spread_stations(spark: SparkSession, tables_dir: str, min_count: int = FULL_YEAR,
                             min_gap_deg: float = 10.0) -> DataFrame:
    """Listed stations with a full year of daily highs, spread at least 10 degrees of latitude apart.

    Stations at impossible positions are not candidates.
    """
    complete = stations_with_coverage(inputs.observations(spark, tables_dir), [TMAX], min_count).select(
        "station_id", F.col("n_min").alias("n_tmax"))
    placed = inputs.directory(spark, tables_dir).where(valid_position(F.col("lat"), F.col("lon")))
    return spread_in_latitude(placed.join(complete, "station_id"), min_gap_deg)
