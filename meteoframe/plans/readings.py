"""Jobs over the readings table: selection, de-duplication, pairing and profiles.

Every job takes (spark, tables_dir, **parameters) and returns a lazy DataFrame.
The reference SQL beside each job (DuckDB, views named after the tables) states
the same result for the default parameters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.units import convert
from meteoframe.operators.aggregates import (
    approx_daily_reporting_stations as approx_daily_reporting,
    correlate, duplicate_readings as duplicate_reading_keys, quality_flag_summary as flag_counts,
    station_inventory as inventory, stations_with_coverage as coverage,
)
from meteoframe.operators.joins import (
    align_to_calendar as aligned_values, observations_in_country as readings_in_country,
    observations_with_station as readings_with_station, pair_elements as paired_values, station_ids_frame,
)
from meteoframe.operators.ranking import highest_per_group, largest_increase, on_record_days
from meteoframe.operators.readings import (
    DateLike, latest_readings as last_delivered, select_elements, select_period, select_readings as selected,
)
from meteoframe.operators.sets import orphan_ids
from meteoframe.operators.windows import day_over_day
from meteoframe.plans import inputs
from meteoframe.plans.params import COUNTRY, PERIOD_END, PERIOD_START, STATE, CITY_TERMS, sql_mentions
from meteoframe.plans.questions import city_stations, correlation_sql
from meteoframe.schemas import (
    OBSERVATION_COLUMNS, PRCP, TENTHS_CELSIUS_ELEMENTS, TENTHS_MM_ELEMENTS, TMAX, TMIN,
)
from meteoframe.sources.station_list import STATIONS_SQL_CTES

_CITY_IDS_SQL = (f"SELECT station_id FROM stations WHERE state = '{STATE}' "
                 f"AND {sql_mentions('name', CITY_TERMS)}")


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (station, day, element): the reading delivered last (highest seq)."""
    return last_delivered(inputs.observations(spark, tables_dir))


LATEST_READINGS_SQL = """
SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, seq
FROM observations
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY seq DESC) = 1"""


def select_readings(spark: SparkSession, tables_dir: str, station_ids: Iterable[str] | None = None,
                    elements: Iterable[str] | None = None, start: DateLike = None,
                    end: DateLike = None) -> DataFrame:
    """Readings of chosen stations and elements within a period, repeats kept; an omitted filter keeps everything."""
    return selected(inputs.observations(spark, tables_dir), station_ids, elements, start, end).select(*OBSERVATION_COLUMNS)


SELECT_READINGS_SQL = """
SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, seq FROM observations"""


def convert_units_of(obs: DataFrame, unit: str, whole_celsius: bool = False) -> DataFrame:
    """Temperature rows in C or F, or rainfall rows in mm or inches; other rows left out."""
    elements = TENTHS_CELSIUS_ELEMENTS if unit in ("C", "F") else TENTHS_MM_ELEMENTS
    return select_elements(obs, elements).select(
        "seq", "station_id", "obs_date", "element", "value",
        convert(F.col("value"), unit, whole_celsius).alias("converted"))


def convert_units(spark: SparkSession, tables_dir: str, unit: str = "F", whole_celsius: bool = False) -> DataFrame:
    """Raw readings expressed in degrees Celsius or Fahrenheit, millimetres or inches."""
    return convert_units_of(inputs.observations(spark, tables_dir), unit, whole_celsius)


CONVERT_UNITS_SQL = """
SELECT seq, station_id, obs_date, element, value, CAST(value AS DOUBLE) / 10 * 9 / 5 + 32 AS converted
FROM observations
WHERE element IN ('TMAX', 'TMIN', 'TAVG', 'TOBS', 'MDTX', 'MDTN', 'MNPN', 'MXPN')"""


def observations_with_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading once, with its station's position, state and name."""
    return readings_with_station(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir))


OBSERVATIONS_WITH_STATION_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT o.seq, o.station_id, o.obs_date, o.element, o.value, o.m_flag, o.q_flag, o.s_flag, o.obs_time,
       d.lat, d.lon, d.elev, d.state, d.name
FROM observations o LEFT JOIN directory d ON o.station_id = d.station_id"""


def observations_in_country(spark: SparkSession, tables_dir: str, name: str = COUNTRY) -> DataFrame:
    """Readings of the stations of one country, named by its country name."""
    return readings_in_country(inputs.observations(spark, tables_dir), inputs.countries(spark, tables_dir), name)


OBSERVATIONS_IN_COUNTRY_SQL = f"""
SELECT * FROM observations
WHERE substring(station_id, 1, 2) IN (
    SELECT substring(line, 1, 2) FROM country_lines WHERE trim(substring(line, 4)) = '{COUNTRY}')"""


def pair_elements(spark: SparkSession, tables_dir: str, x: str = TMAX, y: str = PRCP,
                  start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Two elements side by side per station and day, each the day's last-delivered reading."""
    return paired_values(inputs.observations(spark, tables_dir), x, y, start, end)


PAIR_ELEMENTS_SQL = """
WITH latest AS (
    SELECT station_id, obs_date, element, arg_max(value, seq) AS value FROM observations
    WHERE element IN ('TMAX', 'PRCP') GROUP BY station_id, obs_date, element
)
SELECT a.station_id, a.obs_date, a.value AS x_value, b.value AS y_value
FROM latest a JOIN latest b ON a.station_id = b.station_id AND a.obs_date = b.obs_date
WHERE a.element = 'TMAX' AND b.element = 'PRCP'"""


def align_to_calendar(spark: SparkSession, tables_dir: str, station_ids: Iterable[str] | None = None,
                      element: str = TMAX, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END) -> DataFrame:
    """Each chosen station (default: the featured city's) on every day of the period."""
    if station_ids is None:
        ids = city_stations(inputs.stations(spark, tables_dir), CITY_TERMS, STATE)
    else:
        ids = station_ids_frame(spark, station_ids)
    return aligned_values(inputs.observations(spark, tables_dir), ids, element, start, end)


ALIGN_TO_CALENDAR_SQL = "WITH " + STATIONS_SQL_CTES + f""",
chosen AS (SELECT DISTINCT station_id FROM ({_CITY_IDS_SQL})),
days AS (
    SELECT station_id, CAST(d AS DATE) AS obs_date
    FROM chosen, generate_series(DATE '{PERIOD_START}', DATE '{PERIOD_END}', INTERVAL 1 DAY) t(d)
),
latest AS (
    SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations
    WHERE element = 'TMAX' GROUP BY station_id, obs_date
)
SELECT d.station_id, d.obs_date, CAST(d.obs_date - DATE '{PERIOD_START}' + 1 AS INTEGER) AS day_index, l.value
FROM days d LEFT JOIN latest l ON d.station_id = l.station_id AND d.obs_date = l.obs_date"""


def stations_with_coverage(spark: SparkSession, tables_dir: str, elements: Iterable[str] = (TMAX, TMIN),
                           min_count: int = 365, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Stations with at least min_count rows of every listed element; n_min is the smallest count."""
    return coverage(inputs.observations(spark, tables_dir), elements, min_count, start, end).select(
        "station_id", "n_min")


STATIONS_WITH_COVERAGE_SQL = """
SELECT station_id, least(count(*) FILTER (WHERE element = 'TMAX'), count(*) FILTER (WHERE element = 'TMIN')) AS n_min
FROM observations WHERE element IN ('TMAX', 'TMIN')
GROUP BY station_id HAVING n_min >= 365"""


def correlate_all_stations(spark: SparkSession, tables_dir: str, x: str = TMAX, y: str = PRCP,
                           start: DateLike = PERIOD_START, end: DateLike = PERIOD_END) -> DataFrame:
    """Pearson correlation of two elements at every station with at least one pair."""
    pairs = paired_values(inputs.observations(spark, tables_dir), x, y, start, end)
    return correlate(pairs).select("station_id", "n", "numerator", "denominator", "r")


CORRELATE_ALL_STATIONS_SQL = correlation_sql("true")


def station_changes(obs: DataFrame, element: str, start: DateLike, end: DateLike) -> DataFrame:
    """Change of each station's daily mean of an element to the next calendar day.

    The daily mean groups by station and day, so the window that follows holds
    at most one row per calendar day of one station.
    """
    picked = select_period(select_elements(obs, element), start, end)
    daily = picked.groupBy("station_id", "obs_date").agg(F.avg(F.col("value").cast("double")).alias("v"))
    return day_over_day(daily, value="v", by=("station_id",)).select(
        "station_id", "from_date", "to_date", "from_value", "to_value", "change")


def day_over_day_by_station(spark: SparkSession, tables_dir: str, element: str = TMAX,
                            start: DateLike = PERIOD_START, end: DateLike = PERIOD_END) -> DataFrame:
    """Each station's change in daily mean from each day to the next; gaps never bridged."""
    return station_changes(inputs.observations(spark, tables_dir), element, start, end)


def _station_changes_sql(element: str = TMAX) -> str:
    return f"""
WITH daily AS (
    SELECT station_id, obs_date, avg(value) AS v FROM observations
    WHERE element = '{element}' AND obs_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
    GROUP BY station_id, obs_date
),
changes AS (
    SELECT a.station_id, a.obs_date AS from_date, b.obs_date AS to_date, a.v AS from_value,
           b.v AS to_value, b.v - a.v AS change
    FROM daily a JOIN daily b ON a.station_id = b.station_id AND b.obs_date = a.obs_date + 1
)"""


DAY_OVER_DAY_BY_STATION_SQL = _station_changes_sql() + "\nSELECT * FROM changes"


def largest_rise_by_station(spark: SparkSession, tables_dir: str, element: str = TMAX,
                            start: DateLike = PERIOD_START, end: DateLike = PERIOD_END) -> DataFrame:
    """Each station's largest one-day rise of its daily mean, earliest on a tie."""
    changes = station_changes(inputs.observations(spark, tables_dir), element, start, end)
    return largest_increase(changes, by=("station_id",))


LARGEST_RISE_BY_STATION_SQL = _station_changes_sql() + """
SELECT station_id, from_date, to_date, from_value, to_value, change FROM changes WHERE change > 0
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY change DESC, from_date) = 1"""


def highest_reading_by_element(spark: SparkSession, tables_dir: str, start: DateLike = None,
                               end: DateLike = None) -> DataFrame:
    """For every element, the highest reading with its date, station and flags."""
    obs = selected(inputs.observations(spark, tables_dir), None, None, start, end)
    return highest_per_group(on_record_days(obs, ["element"]), ["element"], OBSERVATION_COLUMNS)


HIGHEST_READING_BY_ELEMENT_SQL = """
SELECT element, station_id, obs_date, value, m_flag, q_flag, s_flag, obs_time, seq FROM observations
QUALIFY row_number() OVER (PARTITION BY element ORDER BY value DESC, obs_date, station_id, seq) = 1"""


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each station reports: per element, first and last day, readings, days and flags."""
    return inventory(inputs.observations(spark, tables_dir))


STATION_INVENTORY_SQL = """
SELECT station_id, element, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_readings,
       count(DISTINCT obs_date) AS n_days, count(q_flag) AS n_flagged
FROM observations GROUP BY station_id, element"""


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station/day/element keys with more than one reading, and how far their values disagree."""
    return duplicate_reading_keys(inputs.observations(spark, tables_dir))


DUPLICATE_READINGS_SQL = """
SELECT station_id, obs_date, element, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value, arg_max(value, seq) AS last_value
FROM observations GROUP BY station_id, obs_date, element HAVING count(*) >= 2"""


def quality_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and stations per element and quality flag, unflagged included."""
    return flag_counts(inputs.observations(spark, tables_dir))


QUALITY_FLAG_SUMMARY_SQL = """
SELECT element, q_flag, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations
FROM observations GROUP BY element, q_flag"""


def approx_daily_reporting_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: approximate distinct reporting stations, exact reading count."""
    return approx_daily_reporting(inputs.observations(spark, tables_dir))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that report but are on no valid station line, with their reading span.

    The per-station aggregate runs before the anti join, so only one row per
    reporting id meets the station list.
    """
    per_id = inputs.observations(spark, tables_dir).groupBy("station_id").agg(
        F.count("*").alias("n_readings"), F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"))
    return orphan_ids(per_id, inputs.directory(spark, tables_dir))


ORPHAN_READINGS_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT station_id, count(*) AS n_readings, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM observations WHERE station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id"""
