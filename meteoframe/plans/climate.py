"""Station climatology: monthly means, daily ranges, spells, frost and outliers.

Most jobs start from each station's daily series: one value per station, day
and element, the reading delivered last.  That reduction groups by station,
day and element, so a station with many readings per day is collapsed
map-side and spread over many tasks; the windows that follow are partitioned
by station and hold at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.joins import lookup_table, pair_elements
from meteoframe.operators.readings import DateLike, daily_series, daily_values, select_elements
from meteoframe.operators.windows import rolling_mean, runs, summarize_runs
from meteoframe.plans import inputs
from meteoframe.schemas import PRCP, TMAX, TMIN
from meteoframe.sources.station_list import STATIONS_SQL_CTES


# -- Monthly climate per station ---------------------------------------------

def monthly_station_climate_of(obs: DataFrame) -> DataFrame:
    daily = daily_values(obs, [TMAX, TMIN, PRCP])
    el = F.col("element")

    def mean_of(e):
        return (F.avg(F.when(el == e, F.col("value").cast("double"))) / F.lit(10.0))

    return (
        daily.groupBy("station_id", F.trunc("obs_date", "month").alias("month"))
        .agg(
            mean_of(TMAX).alias("tmax_mean_c"),
            mean_of(TMIN).alias("tmin_mean_c"),
            (F.sum(F.when(el == PRCP, F.col("value").cast("long"))) / F.lit(10.0)).alias("prcp_total_mm"),
            F.count_if(el == TMAX).alias("n_tmax_days"),
            F.count_if(el == TMIN).alias("n_tmin_days"),
            F.count_if(el == PRCP).alias("n_prcp_days"),
        )
    )


def monthly_station_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: mean high and low (C), total rain (mm) and days reported."""
    return monthly_station_climate_of(inputs.observations(spark, tables_dir))


_LATEST_DAILY_SQL = """
latest AS (
    SELECT station_id, obs_date, element, arg_max(value, seq) AS value FROM observations
    GROUP BY station_id, obs_date, element
)"""

MONTHLY_STATION_CLIMATE_SQL = "WITH " + _LATEST_DAILY_SQL + """
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       avg(value) FILTER (WHERE element = 'TMAX') / 10.0 AS tmax_mean_c,
       avg(value) FILTER (WHERE element = 'TMIN') / 10.0 AS tmin_mean_c,
       sum(value) FILTER (WHERE element = 'PRCP') / 10.0 AS prcp_total_mm,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax_days,
       count(*) FILTER (WHERE element = 'TMIN') AS n_tmin_days,
       count(*) FILTER (WHERE element = 'PRCP') AS n_prcp_days
FROM latest WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY station_id, month"""


# -- Daily temperature range -------------------------------------------------

def diurnal_range(spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """High minus low (C) at every station and day with both; a negative range is kept."""
    pairs = pair_elements(inputs.observations(spark, tables_dir), TMAX, TMIN, start, end)
    return pairs.select(
        "station_id", "obs_date", F.col("x_value").alias("tmax"), F.col("y_value").alias("tmin"),
        ((F.col("x_value") - F.col("y_value")).cast("double") / F.lit(10.0)).alias("range_c"))


DIURNAL_RANGE_SQL = "WITH " + _LATEST_DAILY_SQL + """
SELECT a.station_id, a.obs_date, a.value AS tmax, b.value AS tmin, (a.value - b.value) / 10.0 AS range_c
FROM latest a JOIN latest b ON a.station_id = b.station_id AND a.obs_date = b.obs_date
WHERE a.element = 'TMAX' AND b.element = 'TMIN'"""


# -- Hot spells --------------------------------------------------------------

def hot_spells_of(obs: DataFrame, threshold: int = 350, min_days: int = 3,
                  start: DateLike = None, end: DateLike = None) -> DataFrame:
    hot = daily_series(obs, TMAX, start, end).where(F.col("value") >= threshold)
    spells = summarize_runs(runs(hot), ["station_id"], [F.max("value").alias("peak")])
    return spells.where(F.col("n_days") >= min_days).select(
        "station_id", "start_date", "end_date", "n_days", "peak")


def hot_spells(spark: SparkSession, tables_dir: str, threshold: int = 350, min_days: int = 3,
               start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Runs of at least min_days consecutive days whose daily high reached the threshold."""
    return hot_spells_of(inputs.observations(spark, tables_dir), threshold, min_days, start, end)


def _runs_sql(element: str, condition: str) -> str:
    return f"""
WITH daily AS (
    SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations
    WHERE element = '{element}' GROUP BY station_id, obs_date
),
marked AS (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS run
    FROM daily WHERE {condition}
),
spells AS (
    SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
           CAST(count(*) AS INTEGER) AS n_days, max(value) AS peak
    FROM marked GROUP BY station_id, run
)"""


HOT_SPELLS_SQL = _runs_sql("TMAX", "value >= 350") + """
SELECT station_id, start_date, end_date, n_days, peak FROM spells WHERE n_days >= 3"""


# -- Dry spells --------------------------------------------------------------

def dry_spells_of(obs: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    dry = daily_series(obs, PRCP, start, end).where(F.col("value") == 0)
    spells = summarize_runs(runs(dry), ["station_id"])
    longest_first = F.struct((-F.col("n_days")).alias("neg_days"), F.col("start_date"))
    return spells.groupBy("station_id").agg(
        F.max("n_days").alias("longest_days"),
        F.min_by("start_date", longest_first).alias("start_date"),
    )


def dry_spells(spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Each station's longest run of consecutive reported days without rain, earliest on a tie."""
    return dry_spells_of(inputs.observations(spark, tables_dir), start, end)


DRY_SPELLS_SQL = _runs_sql("PRCP", "value = 0") + """
SELECT station_id, max(n_days) AS longest_days, arg_min(start_date, (-n_days, start_date)) AS start_date
FROM spells GROUP BY station_id"""


# -- Rolling mean of the daily high ------------------------------------------

def rolling_mean_temperature(spark: SparkSession, tables_dir: str, window: int = 7) -> DataFrame:
    """Trailing mean of each station's daily highs over the last `window` calendar days."""
    daily = daily_series(inputs.observations(spark, tables_dir), TMAX)
    return rolling_mean(daily, "value", window).select(
        "station_id", "obs_date", F.col("mean").alias("mean_7d"), "n_days")


ROLLING_MEAN_TEMPERATURE_SQL = """
WITH daily AS (
    SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations
    WHERE element = 'TMAX' GROUP BY station_id, obs_date
)
SELECT a.station_id, a.obs_date, avg(b.value) AS mean_7d, CAST(count(*) AS INTEGER) AS n_days
FROM daily a JOIN daily b ON a.station_id = b.station_id
 AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY a.station_id, a.obs_date"""


# -- First frost -------------------------------------------------------------

def first_frost_dates(spark: SparkSession, tables_dir: str, from_date: DateLike = dt.date(2017, 7, 1),
                      limit: int = 0) -> DataFrame:
    """Per station, the first day on or after from_date whose daily low is at or below limit."""
    lows = daily_series(inputs.observations(spark, tables_dir), TMIN, start=from_date)
    frosts = lows.where(F.col("value") <= limit)
    return frosts.groupBy("station_id").agg(
        F.min("obs_date").alias("first_frost"),
        F.min_by("value", "obs_date").alias("low"),
    )


FIRST_FROST_DATES_SQL = """
WITH daily AS (
    SELECT station_id, obs_date, arg_max(value, seq) AS value FROM observations
    WHERE element = 'TMIN' AND obs_date >= DATE '2017-07-01' GROUP BY station_id, obs_date
)
SELECT station_id, min(obs_date) AS first_frost, arg_min(value, obs_date) AS low
FROM daily WHERE value <= 0 GROUP BY station_id"""


# -- Temperature outliers ----------------------------------------------------

def temperature_outliers_of(obs: DataFrame, z_limit: float = 4.0, min_rows: int = 10) -> DataFrame:
    """Readings more than z_limit population standard deviations from their group mean.

    Groups are (station, element, month of the year).  The group statistics are
    an aggregate with one row per group, materialised as a lookup table before
    the readings are joined back to them: Spark broadcasts it when it is small
    and can split a busy station's partition when it is not.
    """
    temps = select_elements(obs, [TMAX, TMIN]).withColumn("month", F.month("obs_date"))
    stats = (
        temps.groupBy("station_id", "element", "month")
        .agg(F.count("*").alias("n"), F.avg(F.col("value").cast("double")).alias("mean"),
             F.stddev_pop(F.col("value").cast("double")).alias("std"))
        .where((F.col("n") >= min_rows) & (F.col("std") > 0))
    )
    stats = lookup_table(stats)
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return (
        temps.join(stats, ["station_id", "element", "month"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > z_limit)
        .select("seq", "station_id", "obs_date", "element", "value", "q_flag", "mean", "std", "z")
    )


def temperature_outliers(spark: SparkSession, tables_dir: str, z_limit: float = 4.0) -> DataFrame:
    """Temperature readings far from their station's usual values for that month."""
    return temperature_outliers_of(inputs.observations(spark, tables_dir), z_limit)


TEMPERATURE_OUTLIERS_SQL = """
WITH temps AS (
    SELECT *, month(obs_date) AS month FROM observations WHERE element IN ('TMAX', 'TMIN')
),
stats AS (
    SELECT station_id, element, month, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std
    FROM temps GROUP BY station_id, element, month
    HAVING count(*) >= 10 AND stddev_pop(value) > 0
)
SELECT t.seq, t.station_id, t.obs_date, t.element, t.value, t.q_flag, s.mean, s.std,
       (t.value - s.mean) / s.std AS z
FROM temps t JOIN stats s ON t.station_id = s.station_id AND t.element = s.element AND t.month = s.month
WHERE abs((t.value - s.mean) / s.std) > 4"""


# -- Gaps in each station's series -------------------------------------------

def station_gap_report_of(obs: DataFrame) -> DataFrame:
    """Runs of missing calendar days inside each station's reporting span, per element.

    The readings are first reduced to the distinct reporting days of each
    station and element, so the window that pairs each day with the next one
    holds at most one row per calendar day.
    """
    days = obs.select("station_id", "element", "obs_date").distinct()
    w = Window.partitionBy("station_id", "element").orderBy("obs_date")
    nxt = days.withColumn("next_date", F.lead("obs_date").over(w))
    gaps = nxt.where(F.datediff("next_date", "obs_date") > 1)
    return gaps.select(
        "station_id", "element",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "obs_date") - 1).alias("n_missing_days"),
    )


def station_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of missing days between a station's first and last reading of an element."""
    return station_gap_report_of(inputs.observations(spark, tables_dir))


STATION_GAP_REPORT_SQL = """
WITH days AS (SELECT DISTINCT station_id, element, obs_date FROM observations),
nxt AS (
    SELECT *, lead(obs_date) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS next_date FROM days
)
SELECT station_id, element, obs_date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - obs_date - 1 AS INTEGER) AS n_missing_days
FROM nxt WHERE next_date - obs_date > 1"""


# -- Monthly anomalies against the state -------------------------------------

def monthly_anomalies_of(obs: DataFrame, directory: DataFrame) -> DataFrame:
    """Each station's monthly mean high (C) minus the mean of its state's stations that month.

    Built on the monthly climate table (one row per station and month), so the
    join to the station list and the state means handle no raw readings.
    """
    monthly = monthly_station_climate_of(obs).where(F.col("tmax_mean_c").isNotNull()).join(
        directory.where(F.col("state").isNotNull()).select("station_id", "state"), "station_id")
    state_means = monthly.groupBy("state", "month").agg(
        F.avg("tmax_mean_c").alias("state_mean_c"), F.count("*").alias("n_state_stations"))
    return (
        monthly.join(state_means, ["state", "month"])
        .select("station_id", "state", "month", "tmax_mean_c", "state_mean_c",
                (F.col("tmax_mean_c") - F.col("state_mean_c")).alias("anomaly_c"), "n_state_stations")
    )


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much warmer or colder each station ran than its state, month by month."""
    return monthly_anomalies_of(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir))


MONTHLY_ANOMALIES_SQL = "WITH " + STATIONS_SQL_CTES + "," + _LATEST_DAILY_SQL + """,
monthly AS (
    SELECT l.station_id, d.state, CAST(date_trunc('month', l.obs_date) AS DATE) AS month,
           avg(l.value) / 10.0 AS tmax_mean_c
    FROM latest l JOIN directory d ON l.station_id = d.station_id
    WHERE l.element = 'TMAX' AND d.state IS NOT NULL
    GROUP BY l.station_id, d.state, month
)
SELECT station_id, state, month, tmax_mean_c, avg(tmax_mean_c) OVER (PARTITION BY state, month) AS state_mean_c,
       tmax_mean_c - avg(tmax_mean_c) OVER (PARTITION BY state, month) AS anomaly_c,
       count(*) OVER (PARTITION BY state, month) AS n_state_stations
FROM monthly"""


# -- Snow season -------------------------------------------------------------

def snow_season_summary_of(obs: DataFrame) -> DataFrame:
    """Per station: first and last day with snow on the ground, days covered, total snowfall (mm).

    Each day counts its last-delivered SNWD (depth) and SNOW (fall) reading.
    """
    daily = daily_values(obs, ["SNWD", "SNOW"])
    covered = (F.col("element") == "SNWD") & (F.col("value") > 0)
    return daily.groupBy("station_id").agg(
        F.min(F.when(covered, F.col("obs_date"))).alias("first_cover"),
        F.max(F.when(covered, F.col("obs_date"))).alias("last_cover"),
        F.count_if(covered).alias("n_cover_days"),
        F.sum(F.when(F.col("element") == "SNOW", F.col("value").cast("long"))).cast("double").alias("snowfall_mm"),
    )


def snow_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snow season of every station reporting snow depth or snowfall."""
    return snow_season_summary_of(inputs.observations(spark, tables_dir))


SNOW_SEASON_SUMMARY_SQL = "WITH " + _LATEST_DAILY_SQL + """
SELECT station_id,
       min(obs_date) FILTER (WHERE element = 'SNWD' AND value > 0) AS first_cover,
       max(obs_date) FILTER (WHERE element = 'SNWD' AND value > 0) AS last_cover,
       count(*) FILTER (WHERE element = 'SNWD' AND value > 0) AS n_cover_days,
       CAST(sum(value) FILTER (WHERE element = 'SNOW') AS DOUBLE) AS snowfall_mm
FROM latest WHERE element IN ('SNWD', 'SNOW')
GROUP BY station_id"""
