"""The thirteen station questions, as lazy Spark jobs.

Each question has two forms: a function over DataFrames that composes the
library's operators, and a job taking (spark, tables_dir, **parameters) that
reads the tables and calls it.  Parameters default to the featured state,
city, country and year of `meteoframe.plans.params`.

Each job reads the observations at most once.  Reference SQL for DuckDB sits
beside each job as a constant (views named after the tables), so the tests can
check both engines agree on the default parameters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.units import tenths_to_fahrenheit
from meteoframe.operators.aggregates import correlate, daily_mean, pivot_series, stations_with_coverage
from meteoframe.operators.joins import (
    align_to_calendar, observations_at, observations_in_country, pair_elements,
)
from meteoframe.operators.ranking import highest_reading, largest_increase
from meteoframe.operators.readings import DateLike, select_elements, select_period, select_stations
from meteoframe.operators.sets import reporting_stations, silent_stations
from meteoframe.operators.stations import count_rows, search_stations, stations_in_state, with_station
from meteoframe.operators.windows import day_over_day
from meteoframe.plans import inputs
from meteoframe.plans.params import (
    CITY_TERMS, COUNTRY, FULL_YEAR, PERIOD_END, PERIOD_START, STATE, sql_list, sql_mentions,
)
from meteoframe.schemas import PRCP, READING_COLUMNS, STATION_COLUMNS, STATION_DETAIL_COLUMNS, TEMPERATURE_ELEMENTS, TMAX
from meteoframe.sources.station_list import STATIONS_SQL_CTES

READING_WITH_STATION = (*READING_COLUMNS, *STATION_DETAIL_COLUMNS)

_CITY_SQL = f"state = '{STATE}' AND {sql_mentions('name', CITY_TERMS)}"


# -- How many stations are listed in a state? --------------------------------

def count_state_stations(stations: DataFrame, state: str) -> DataFrame:
    return count_rows(stations_in_state(stations, state))


def state_station_count(spark: SparkSession, tables_dir: str, state: str = STATE) -> DataFrame:
    """Number of station rows listed in one state (a station listed twice counts twice)."""
    return count_state_stations(inputs.stations(spark, tables_dir), state)


STATE_STATION_COUNT_SQL = "WITH " + STATIONS_SQL_CTES + f"""
SELECT count(*) AS n_stations FROM stations WHERE state = '{STATE}'"""


# -- How many of them reported anything? -------------------------------------

def count_state_reporting(stations: DataFrame, obs: DataFrame, state: str) -> DataFrame:
    return count_rows(reporting_stations(stations_in_state(stations, state), obs))


def state_reporting_count(spark: SparkSession, tables_dir: str, state: str = STATE) -> DataFrame:
    """Distinct ids listed in the state that have at least one reading."""
    return count_state_reporting(inputs.stations(spark, tables_dir), inputs.observations(spark, tables_dir), state)


STATE_REPORTING_COUNT_SQL = "WITH " + STATIONS_SQL_CTES + f"""
SELECT count(DISTINCT station_id) AS n_stations FROM stations
WHERE state = '{STATE}' AND station_id IN (SELECT station_id FROM observations)"""


# -- Highest daily maximum temperature, with when and where ------------------

def reading_with_details(best: DataFrame, directory: DataFrame) -> DataFrame:
    """A winning reading (without seq) with its station's details attached."""
    return with_station(best, directory).select(*READING_WITH_STATION)


def highest_temperature_of(obs: DataFrame, directory: DataFrame) -> DataFrame:
    return reading_with_details(highest_reading(select_elements(obs, TMAX)), directory)


def highest_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest TMAX reading anywhere (raw tenths of a degree), where and when.

    No date or quality filter is applied: callers filter first if they want one.
    """
    return highest_temperature_of(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir))


def _best_with_details_sql(candidates: str) -> str:
    return "WITH " + STATIONS_SQL_CTES + f""",
best AS (
    SELECT * FROM ({candidates}) c
    ORDER BY value DESC, obs_date, station_id, seq
    LIMIT 1
)
SELECT b.station_id, b.obs_date, b.element, b.value, b.m_flag, b.q_flag, b.s_flag, b.obs_time,
       d.lat, d.lon, d.elev, d.state, d.name
FROM best b LEFT JOIN directory d ON b.station_id = d.station_id"""


HIGHEST_TEMPERATURE_SQL = _best_with_details_sql("SELECT * FROM observations WHERE element = 'TMAX'")


# -- How many listed stations reported nothing? ------------------------------

def silent_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rows whose id never occurs in the readings, duplicates kept."""
    return count_rows(silent_stations(inputs.stations(spark, tables_dir), inputs.observations(spark, tables_dir)))


SILENT_STATION_COUNT_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT count(*) AS n_stations FROM stations
WHERE station_id NOT IN (SELECT station_id FROM observations)"""


# -- Largest daily rainfall in a state ---------------------------------------

def state_max_rainfall_of(stations: DataFrame, obs: DataFrame, directory: DataFrame, state: str) -> DataFrame:
    """The largest PRCP reading at any station of the state, with details.

    The state's stations form the right side of a semi join, so a station listed
    twice does not repeat its readings.
    """
    rain = observations_at(select_elements(obs, PRCP), stations_in_state(stations, state))
    return reading_with_details(highest_reading(rain), directory)


def state_max_rainfall(spark: SparkSession, tables_dir: str, state: str = STATE) -> DataFrame:
    """The largest daily rainfall (raw tenths of a mm) in one state, where and when."""
    return state_max_rainfall_of(inputs.stations(spark, tables_dir), inputs.observations(spark, tables_dir),
                                 inputs.directory(spark, tables_dir), state)


STATE_MAX_RAINFALL_SQL = _best_with_details_sql(
    "SELECT * FROM observations WHERE element = 'PRCP' AND station_id IN ("
    f"SELECT station_id FROM stations WHERE state = '{STATE}')")


# -- Largest daily rainfall in a country -------------------------------------

def country_max_rainfall_of(obs: DataFrame, countries: DataFrame, directory: DataFrame, name: str) -> DataFrame:
    """The largest PRCP reading of stations whose id starts with the country's code."""
    rain = observations_in_country(select_elements(obs, PRCP), countries, name)
    return reading_with_details(highest_reading(rain), directory)


def country_max_rainfall(spark: SparkSession, tables_dir: str, name: str = COUNTRY) -> DataFrame:
    """The largest daily rainfall in one country, named by its country name."""
    return country_max_rainfall_of(inputs.observations(spark, tables_dir), inputs.countries(spark, tables_dir),
                                   inputs.directory(spark, tables_dir), name)


COUNTRY_CODES_SQL = "SELECT substring(line, 1, 2) AS country_code, trim(substring(line, 4)) AS country_name FROM country_lines"

COUNTRY_MAX_RAINFALL_SQL = _best_with_details_sql(
    "SELECT * FROM observations WHERE element = 'PRCP' AND substring(station_id, 1, 2) IN ("
    f"SELECT country_code FROM ({COUNTRY_CODES_SQL}) WHERE country_name = '{COUNTRY}')")


# -- How many of the state's stations are named for the city? ----------------

def city_stations(stations: DataFrame, terms: Iterable[str], state: str) -> DataFrame:
    return search_stations(stations, terms, state)


def city_station_count(spark: SparkSession, tables_dir: str, terms: Iterable[str] = CITY_TERMS,
                       state: str = STATE) -> DataFrame:
    """Station rows of the state whose name mentions the city under any spelling."""
    return count_rows(city_stations(inputs.stations(spark, tables_dir), terms, state))


CITY_STATION_COUNT_SQL = "WITH " + STATIONS_SQL_CTES + f"""
SELECT count(*) AS n_stations FROM stations WHERE {_CITY_SQL}"""


# -- How many of the city's stations reported temperatures? ------------------

def count_city_temperature_stations(stations: DataFrame, obs: DataFrame, terms: Iterable[str],
                                    state: str) -> DataFrame:
    temperature = select_elements(obs, TEMPERATURE_ELEMENTS)
    return count_rows(reporting_stations(city_stations(stations, terms, state), temperature))


def city_temperature_station_count(spark: SparkSession, tables_dir: str, terms: Iterable[str] = CITY_TERMS,
                                   state: str = STATE) -> DataFrame:
    """Distinct city station ids with any of the seven temperature elements."""
    return count_city_temperature_stations(inputs.stations(spark, tables_dir),
                                           inputs.observations(spark, tables_dir), terms, state)


CITY_TEMPERATURE_STATION_COUNT_SQL = "WITH " + STATIONS_SQL_CTES + f"""
SELECT count(DISTINCT station_id) AS n_stations FROM stations
WHERE {_CITY_SQL}
  AND station_id IN (SELECT station_id FROM observations
                     WHERE element IN ({sql_list(TEMPERATURE_ELEMENTS)}))"""


# -- Largest one-day rise of the city's mean daily maximum -------------------

def largest_city_warming(stations: DataFrame, obs: DataFrame, terms: Iterable[str], state: str,
                         start: DateLike, end: DateLike) -> DataFrame:
    """Largest rise from one calendar day to the next of the city's mean TMAX.

    The plan: scan, element and date filter, semi join to the city's stations,
    partial and final average per day, then a window over at most one row per
    day of the period, and a top-1.  Values stay in raw tenths.
    """
    readings = select_period(select_elements(obs, TMAX), start, end)
    city = observations_at(readings, city_stations(stations, terms, state))
    means = daily_mean(city)
    changes = day_over_day(means, value="mean_value")
    return largest_increase(changes).select("from_date", "to_date", "from_value", "to_value", "change")


def city_largest_warming(spark: SparkSession, tables_dir: str, terms: Iterable[str] = CITY_TERMS,
                         state: str = STATE, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END) -> DataFrame:
    """The day pair with the largest rise in the city's mean daily maximum; no row if none rises."""
    return largest_city_warming(inputs.stations(spark, tables_dir), inputs.observations(spark, tables_dir),
                                terms, state, start, end)


CITY_LARGEST_WARMING_SQL = "WITH " + STATIONS_SQL_CTES + f""",
means AS (
    SELECT obs_date, avg(value) AS mean_value FROM observations
    WHERE element = 'TMAX' AND obs_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
      AND station_id IN (SELECT station_id FROM stations WHERE {_CITY_SQL})
    GROUP BY obs_date
)
SELECT a.obs_date AS from_date, b.obs_date AS to_date, a.mean_value AS from_value,
       b.mean_value AS to_value, b.mean_value - a.mean_value AS change
FROM means a JOIN means b ON b.obs_date = a.obs_date + 1
WHERE b.mean_value - a.mean_value > 0
ORDER BY change DESC, from_date
LIMIT 1"""


# -- Correlation of daily maximum temperature and rainfall -------------------

def temperature_rain_correlation_of(obs: DataFrame, station_ids: Iterable[str] | DataFrame,
                                    start: DateLike, end: DateLike) -> DataFrame:
    """Pearson r of TMAX and PRCP per chosen station, over days with both.

    One scan of the readings, one aggregation to pair the elements per station
    and day, and one to correlate; the stations are any number at once.
    """
    pairs = pair_elements(select_stations(obs, station_ids), TMAX, PRCP, start, end)
    return correlate(pairs).select("station_id", "n", "numerator", "denominator", "r")


def _chosen_stations(spark: SparkSession, tables_dir: str, station_ids: Iterable[str] | None,
                     terms: Iterable[str], state: str) -> DataFrame:
    """The stations listed by id, or else those of the city."""
    if station_ids is None:
        return city_stations(inputs.stations(spark, tables_dir), terms, state)
    return spark.createDataFrame([(i,) for i in dict.fromkeys(station_ids)], "station_id string")


def temperature_rain_correlation(spark: SparkSession, tables_dir: str, terms: Iterable[str] = CITY_TERMS,
                                 state: str = STATE, start: DateLike = PERIOD_START,
                                 end: DateLike = PERIOD_END,
                                 station_ids: Iterable[str] | None = None) -> DataFrame:
    """Correlation of daily high and rainfall at each listed station, by default the city's."""
    chosen = _chosen_stations(spark, tables_dir, station_ids, terms, state)
    return temperature_rain_correlation_of(inputs.observations(spark, tables_dir), chosen, start, end)


def correlation_sql(station_filter: str, x: str = TMAX, y: str = PRCP,
                    start=PERIOD_START, end=PERIOD_END) -> str:
    """Reference SQL of the per-station Pearson correlation of two elements."""
    return "WITH " + STATIONS_SQL_CTES + f""",
latest AS (
    SELECT station_id, obs_date, element, arg_max(value, seq) AS value FROM observations
    WHERE element IN ('{x}', '{y}') AND obs_date BETWEEN DATE '{start}' AND DATE '{end}'
      AND {station_filter}
    GROUP BY station_id, obs_date, element
),
pairs AS (
    SELECT a.station_id, CAST(a.value AS DOUBLE) AS x, CAST(b.value AS DOUBLE) AS y
    FROM latest a JOIN latest b ON a.station_id = b.station_id AND a.obs_date = b.obs_date
    WHERE a.element = '{x}' AND b.element = '{y}'
),
centred AS (
    SELECT station_id, x - avg(x) OVER (PARTITION BY station_id) AS dx,
           y - avg(y) OVER (PARTITION BY station_id) AS dy
    FROM pairs
),
sums AS (
    SELECT station_id, count(*) AS n, sum(dx * dy) AS numerator,
           sqrt(sum(dx * dx) * sum(dy * dy)) AS denominator
    FROM centred GROUP BY station_id
)
SELECT station_id, n, numerator, denominator,
       CASE WHEN denominator <> 0 THEN greatest(-1.0, least(1.0, numerator / denominator)) END AS r
FROM sums"""


TEMPERATURE_RAIN_CORRELATION_SQL = correlation_sql(
    f"station_id IN (SELECT station_id FROM stations WHERE {_CITY_SQL})")


# -- Daily maximum in Fahrenheit at chosen stations, every day ---------------

def temperature_series(obs: DataFrame, station_ids: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row per chosen station and day of the period, tmax_f null on gaps.

    Tenths are first truncated toward zero to whole degrees Celsius (239 gives
    23, -15 gives -1), then converted to Fahrenheit.
    """
    aligned = align_to_calendar(obs, station_ids, TMAX, start, end)
    return aligned.select(
        "station_id", "obs_date", "day_index",
        tenths_to_fahrenheit(F.col("value"), whole_celsius=True).alias("tmax_f"),
    )


def temperature_series_table(obs: DataFrame, station_ids: Iterable[str], start: DateLike,
                             end: DateLike) -> DataFrame:
    """The same series side by side, ready to plot: day_index, then one tmax_f column per station.

    The station ids are given as a list, which also fixes the pivot columns, so
    Spark needs no extra job to discover them.
    """
    ids = list(dict.fromkeys(station_ids))
    frame = obs.sparkSession.createDataFrame([(i,) for i in ids], "station_id string")
    return pivot_series(temperature_series(obs, frame, start, end), ids, "tmax_f")


def station_temperature_series(spark: SparkSession, tables_dir: str, terms: Iterable[str] = CITY_TERMS,
                               state: str = STATE, start: DateLike = PERIOD_START,
                               end: DateLike = PERIOD_END,
                               station_ids: Iterable[str] | None = None) -> DataFrame:
    """Daily highs in Fahrenheit at the listed stations, by default the city's, for every day of the period."""
    chosen = _chosen_stations(spark, tables_dir, station_ids, terms, state)
    return temperature_series(inputs.observations(spark, tables_dir), chosen, start, end)


def side_by_side_temperatures(spark: SparkSession, tables_dir: str, terms: Iterable[str] = CITY_TERMS,
                              state: str = STATE, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END,
                              station_ids: Iterable[str] | None = None) -> DataFrame:
    """The series of the listed stations, by default the city's, with a column for each station."""
    chosen = _chosen_stations(spark, tables_dir, station_ids, terms, state)
    # The stations become columns, so their ids have to be known.
    ids = sorted(r.station_id for r in chosen.select("station_id").distinct().collect())
    return temperature_series_table(inputs.observations(spark, tables_dir), ids, start, end)


STATION_TEMPERATURE_SERIES_SQL = "WITH " + STATIONS_SQL_CTES + f""",
chosen AS (SELECT DISTINCT station_id FROM stations WHERE {_CITY_SQL}),
days AS (
    SELECT station_id, CAST(d AS DATE) AS obs_date
    FROM chosen, generate_series(DATE '{PERIOD_START}', DATE '{PERIOD_END}', INTERVAL 1 DAY) t(d)
),
latest AS (
    SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations
    WHERE element = 'TMAX' AND station_id IN (SELECT station_id FROM chosen)
    GROUP BY station_id, obs_date
)
SELECT d.station_id, d.obs_date, CAST(d.obs_date - DATE '{PERIOD_START}' + 1 AS INTEGER) AS day_index,
       CAST(trunc(l.value / 10) AS DOUBLE) * 9.0 / 5.0 + 32.0 AS tmax_f
FROM days d LEFT JOIN latest l ON d.station_id = l.station_id AND d.obs_date = l.obs_date"""


# -- Stations with a full year of both TMAX and PRCP -------------------------

def correlation_candidates(spark: SparkSession, tables_dir: str, min_count: int = FULL_YEAR) -> DataFrame:
    """Stations (listed or not) with at least min_count TMAX rows and min_count PRCP rows."""
    found = stations_with_coverage(inputs.observations(spark, tables_dir), [TMAX, PRCP], min_count)
    return found.select("station_id", "n_tmax", "n_prcp")


CORRELATION_CANDIDATES_SQL = f"""
SELECT station_id, count(*) FILTER (WHERE element = 'TMAX') AS n_tmax,
       count(*) FILTER (WHERE element = 'PRCP') AS n_prcp
FROM observations GROUP BY station_id
HAVING n_tmax >= {FULL_YEAR} AND n_prcp >= {FULL_YEAR}"""


# -- Listed stations with a full year of TMAX, with details ------------------

def complete_temperature_stations_of(stations: DataFrame, obs: DataFrame, min_count: int) -> DataFrame:
    """Station rows whose id has at least min_count TMAX rows; the count runs first,
    so only one row per qualifying id meets the station list."""
    qualifying = stations_with_coverage(obs, [TMAX], min_count).select("station_id")
    return stations.join(qualifying, "station_id", "left_semi").select(*STATION_COLUMNS)


def complete_temperature_stations(spark: SparkSession, tables_dir: str, min_count: int = FULL_YEAR) -> DataFrame:
    """Listed stations with a full year of daily maximum readings, one row per listing."""
    return complete_temperature_stations_of(inputs.stations(spark, tables_dir),
                                            inputs.observations(spark, tables_dir), min_count)


COMPLETE_TEMPERATURE_STATIONS_SQL = "WITH " + STATIONS_SQL_CTES + f"""
SELECT station_id, lat, lon, elev, state, name FROM stations
WHERE station_id IN (SELECT station_id FROM observations WHERE element = 'TMAX'
                     GROUP BY station_id HAVING count(*) >= {FULL_YEAR})"""
