"""Reports by state and by country.

A reading belongs to the state of its station's listing (the valid line with
the smallest text) and to the country whose code is the first two characters
of its station id.  Every job here reduces the readings per station first, and
only then joins the small per-station result to the station or country list:
the busiest station is collapsed by map-side aggregation before any join, so no
join task receives a large share of the raw readings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.ranking import highest_per_group
from meteoframe.operators.readings import DateLike, daily_values, select_elements, select_period
from meteoframe.plans import inputs
from meteoframe.schemas import PRCP, TMAX, TMIN
from meteoframe.sources.station_list import STATIONS_SQL_CTES

RECORD_COLUMNS = ("station_id", "obs_date", "value", "q_flag", "seq")


def _states(directory: DataFrame) -> DataFrame:
    return directory.where(F.col("state").isNotNull()).select("station_id", "state")


def id_prefix(column: str = "station_id"):
    return F.substring(F.col(column), 1, 2)


# -- Mean reading per state, day and element ---------------------------------

def state_daily_mean(obs: DataFrame, directory: DataFrame, elements: Iterable[str]) -> DataFrame:
    """Mean of all raw readings per (state, day, element), repeats included."""
    per_station = select_elements(obs, elements).groupBy("station_id", "obs_date", "element").agg(
        F.sum(F.col("value").cast("long")).alias("total"), F.count("*").alias("n"))
    return (
        per_station.join(_states(directory), "station_id")
        .groupBy("state", "obs_date", "element")
        .agg(
            (F.sum("total") / F.sum("n")).alias("mean_value"),
            F.sum("n").alias("n_readings"),
            F.count("*").alias("n_stations"),
        )
    )


def daily_state_mean(spark: SparkSession, tables_dir: str, elements: Iterable[str] = (TMAX, TMIN)) -> DataFrame:
    """Mean reading per state, day and element across the state's stations."""
    return state_daily_mean(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir), elements)


DAILY_STATE_MEAN_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT d.state, o.obs_date, o.element, avg(o.value) AS mean_value, count(*) AS n_readings,
       count(DISTINCT o.station_id) AS n_stations
FROM observations o JOIN directory d ON o.station_id = d.station_id
WHERE d.state IS NOT NULL AND o.element IN ('TMAX', 'TMIN')
GROUP BY d.state, o.obs_date, o.element"""


# -- Percentiles of daily highs per state ------------------------------------

def state_quantiles(obs: DataFrame, directory: DataFrame, element: str = TMAX,
                    fractions: Iterable[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Percentiles of an element's values per state, from a value histogram.

    Readings are first counted per (station, value), which collapses any number
    of readings into at most one row per distinct value of a station; the
    counts are then summed per state and a running total over each state's
    distinct values locates every rank.  The result is the exact nearest-rank
    percentile (the value at rank ceil(q * n)), so it also meets any
    approximate-percentile error bound.
    """
    hist = (
        select_elements(obs, element).groupBy("station_id", "value").agg(F.count("*").alias("k"))
        .join(_states(directory), "station_id")
        .groupBy("state", "value").agg(F.sum("k").alias("k"))
    )
    ordered = Window.partitionBy("state").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("state")
    ranked = hist.select(
        "state", "value",
        F.sum("k").over(ordered).alias("cum"),
        F.sum("k").over(whole).alias("n"),
    )
    names = [f"p{int(round(q * 100))}" for q in fractions]
    return ranked.groupBy("state").agg(
        F.max("n").alias("n"),
        *[F.min(F.when(F.col("cum") >= F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(q))), F.col("value")))
          .alias(name) for q, name in zip(fractions, names)],
    )


def approx_tmax_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th percentiles of daily high readings per state."""
    return state_quantiles(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir))


# The nearest-rank percentile: the value at position ceil(q * n) of the sorted values.
APPROX_TMAX_QUANTILES_BY_STATE_SQL = "WITH " + STATIONS_SQL_CTES + """,
sorted_values AS (
    SELECT d.state, list_sort(list(o.value)) AS v, count(*) AS n
    FROM observations o JOIN directory d ON o.station_id = d.station_id
    WHERE o.element = 'TMAX' AND d.state IS NOT NULL
    GROUP BY d.state
)
SELECT state, n,
       v[CAST(greatest(1, ceil(n * 0.1)) AS BIGINT)] AS p10,
       v[CAST(greatest(1, ceil(n * 0.5)) AS BIGINT)] AS p50,
       v[CAST(greatest(1, ceil(n * 0.9)) AS BIGINT)] AS p90
FROM sorted_values"""


# -- Stations listed, reporting and silent per state -------------------------

def per_station_counts(obs: DataFrame) -> DataFrame:
    """(station_id, n_readings): one row per reporting id, aggregated map-side."""
    return obs.groupBy("station_id").agg(F.count("*").alias("n_readings"))


def state_reporting_summary_of(stations: DataFrame, obs: DataFrame) -> DataFrame:
    rows = stations.where(F.col("state").isNotNull()).select("state", "station_id")
    per_id = (
        rows.groupBy("state", "station_id").agg(F.count("*").alias("rows"))
        .join(per_station_counts(obs), "station_id", "left")
    )
    reporting = F.col("n_readings").isNotNull()
    return per_id.groupBy("state").agg(
        F.sum("rows").alias("n_listed"),
        F.count("*").alias("n_ids"),
        F.count_if(reporting).alias("n_reporting"),
        F.sum(F.when(~reporting, F.col("rows")).otherwise(0)).alias("n_silent"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).alias("n_readings"),
    )


def state_reporting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: station rows, distinct ids, reporting ids, silent rows and readings."""
    return state_reporting_summary_of(inputs.stations(spark, tables_dir), inputs.observations(spark, tables_dir))


STATE_REPORTING_SUMMARY_SQL = "WITH " + STATIONS_SQL_CTES + """,
per_id AS (SELECT station_id, count(*) AS n FROM observations GROUP BY station_id),
ids AS (SELECT state, station_id, count(*) AS rows FROM stations WHERE state IS NOT NULL GROUP BY state, station_id)
SELECT i.state, sum(i.rows) AS n_listed, count(*) AS n_ids, count(p.n) AS n_reporting,
       sum(CASE WHEN p.n IS NULL THEN i.rows ELSE 0 END) AS n_silent, coalesce(sum(p.n), 0) AS n_readings
FROM ids i LEFT JOIN per_id p ON i.station_id = p.station_id
GROUP BY i.state"""


# -- Stations listed and reporting per country code --------------------------

def country_reporting_summary_of(countries: DataFrame, stations: DataFrame, obs: DataFrame) -> DataFrame:
    codes = countries.select("country_code").distinct()
    listed = stations.groupBy(id_prefix().alias("country_code")).agg(F.count("*").alias("n_listed"))
    reported = per_station_counts(obs).groupBy(id_prefix().alias("country_code")).agg(
        F.count("*").alias("n_reporting"), F.sum("n_readings").alias("n_readings"))
    return (
        codes.join(listed, "country_code", "left").join(reported, "country_code", "left")
        .select("country_code",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                  for c in ("n_listed", "n_reporting", "n_readings")])
    )


def country_reporting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed country code: station rows, reporting ids and readings, by id prefix."""
    return country_reporting_summary_of(inputs.countries(spark, tables_dir), inputs.stations(spark, tables_dir),
                                        inputs.observations(spark, tables_dir))


COUNTRY_REPORTING_SUMMARY_SQL = "WITH " + STATIONS_SQL_CTES + """,
codes AS (SELECT DISTINCT substring(line, 1, 2) AS country_code FROM country_lines),
listed AS (SELECT substring(station_id, 1, 2) AS country_code, count(*) AS n FROM stations GROUP BY 1),
reported AS (SELECT substring(station_id, 1, 2) AS country_code, count(DISTINCT station_id) AS ids,
                    count(*) AS n FROM observations GROUP BY 1)
SELECT c.country_code, coalesce(l.n, 0) AS n_listed, coalesce(r.ids, 0) AS n_reporting,
       coalesce(r.n, 0) AS n_readings
FROM codes c LEFT JOIN listed l ON c.country_code = l.country_code
             LEFT JOIN reported r ON c.country_code = r.country_code"""


# -- Extremes per state and per country --------------------------------------

def station_records(obs: DataFrame, elements: Iterable[str], start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Each station's winning reading per element (largest value, then earliest
    date, then smallest seq): one row per station and element."""
    picked = select_period(select_elements(obs, elements), start, end)
    return highest_per_group(picked, ["station_id", "element"], ["obs_date", "value", "q_flag", "seq"])


def state_extremes_of(obs: DataFrame, directory: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    records = station_records(obs, [TMAX, PRCP], start, end).join(_states(directory), "station_id")
    return highest_per_group(records, ["state", "element"], RECORD_COLUMNS)


def state_extremes(spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per state: the highest TMAX and the largest PRCP reading, when and where."""
    return state_extremes_of(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir), start, end)


STATE_EXTREMES_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT d.state, o.element, o.station_id, o.obs_date, o.value, o.q_flag, o.seq
FROM observations o JOIN directory d ON o.station_id = d.station_id
WHERE d.state IS NOT NULL AND o.element IN ('TMAX', 'PRCP')
QUALIFY row_number() OVER (PARTITION BY d.state, o.element
                           ORDER BY o.value DESC, o.obs_date, o.station_id, o.seq) = 1"""


def country_rainfall_records_of(obs: DataFrame, countries: DataFrame, start: DateLike = None,
                                end: DateLike = None) -> DataFrame:
    codes = countries.select("country_code").distinct()
    records = station_records(obs, [PRCP], start, end).withColumn("country_code", id_prefix())
    listed = records.join(codes, "country_code", "left_semi")
    return highest_per_group(listed, ["country_code"], RECORD_COLUMNS)


def country_rainfall_records(spark: SparkSession, tables_dir: str, start: DateLike = None,
                             end: DateLike = None) -> DataFrame:
    """Per listed country code: the largest daily rainfall reading, when and where."""
    return country_rainfall_records_of(inputs.observations(spark, tables_dir), inputs.countries(spark, tables_dir),
                                       start, end)


COUNTRY_RAINFALL_RECORDS_SQL = """
SELECT substring(station_id, 1, 2) AS country_code, station_id, obs_date, value, q_flag, seq
FROM observations
WHERE element = 'PRCP' AND substring(station_id, 1, 2) IN (SELECT substring(line, 1, 2) FROM country_lines)
QUALIFY row_number() OVER (PARTITION BY substring(station_id, 1, 2)
                           ORDER BY value DESC, obs_date, station_id, seq) = 1"""


# -- Rainfall per state and month --------------------------------------------

def state_monthly_rainfall_of(obs: DataFrame, directory: DataFrame) -> DataFrame:
    """Totals and means of each station's last-delivered daily PRCP per state and month."""
    daily = daily_values(obs, PRCP)
    return (
        daily.join(_states(directory), "station_id")
        .groupBy("state", F.trunc("obs_date", "month").alias("month"))
        .agg(F.count("*").alias("n_station_days"), (F.sum("value") / F.lit(10.0)).alias("total_mm"))
        .withColumn("mean_mm", F.col("total_mm") / F.col("n_station_days"))
    )


def state_monthly_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean daily rainfall (mm) per state and month."""
    return state_monthly_rainfall_of(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir))


STATE_MONTHLY_RAINFALL_SQL = "WITH " + STATIONS_SQL_CTES + """,
daily AS (
    SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations
    WHERE element = 'PRCP' GROUP BY station_id, obs_date
)
SELECT d.state, CAST(date_trunc('month', r.obs_date) AS DATE) AS month, count(*) AS n_station_days,
       sum(r.value) / 10.0 AS total_mm, sum(r.value) / 10.0 / count(*) AS mean_mm
FROM daily r JOIN directory d ON r.station_id = d.station_id
WHERE d.state IS NOT NULL
GROUP BY d.state, month"""
