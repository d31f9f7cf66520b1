"""The monthly bulletin: from raw deliveries to a published report by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators.joins import lookup_table
from meteoframe.operators.readings import spread
from meteoframe.plans import feed, inputs
from meteoframe.schemas import PRCP, TMAX
from meteoframe.session import scratch_path
from meteoframe.sources.station_list import STATIONS_SQL_CTES

#: More than all days that a date can name.
_DAYS = 1 << 23


def station_months(readings: DataFrame) -> DataFrame:
    """Per station, month and TMAX or PRCP: the largest `value`, its first `obs_date`, the `total` and number `n` of values.

    All of a station's readings go to one task, so each task groups a bounded share.
    """
    used = readings.where(F.col("element").isin(TMAX, PRCP)).select(
        F.substring("station_id", 1, 2).alias("country_code"), F.trunc("obs_date", "month").alias("month"), "station_id", "obs_date", "element", "value")
    # One hash aggregate by station, and only its few rows are ranked.  The largest number made
    # of a value and the days left until a far date belongs to the first day of the largest value.
    value = F.col("value").cast("long") * _DAYS
    months = spread(used, readings.count(), "station_id").groupBy("country_code", "month", "station_id", "element").agg(
        F.max("value").alias("value"), F.max(value + F.lit(_DAYS // 2) - F.unix_date("obs_date")).alias("first"),
        F.sum("value").alias("total"), F.count("*").alias("n"))
    return months.withColumn("obs_date", F.date_from_unix_date((value + F.lit(_DAYS // 2) - F.col("first")).cast("int")))


def monthly_bulletin(readings: DataFrame, directory: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country and month: stations, mean high, and the hottest and wettest reading with its place.

    `readings` has one reading per station, day and element.  A reading's country is
    that of its id's first two characters; countries that are not listed are left out.
    Equal extremes go to the earliest day, then the smallest station id.  Columns of an
    element without readings are null.
    """
    names = countries.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    by_station = station_months(readings)
    ranked = F.struct((-F.col("value").cast("long")).alias("neg_value"), F.col("obs_date"), F.col("station_id"))
    extreme = lambda element: F.min(F.when(F.col("element") == element, ranked))
    of_highs = lambda column: F.sum(F.when(F.col("element") == TMAX, F.col(column)))
    months = by_station.groupBy("country_code", "month").agg(
        F.count_distinct("station_id").alias("n_stations"), (of_highs("total") / of_highs("n") / 10).alias("mean_high_c"),
        extreme(TMAX).alias("hottest"), extreme(PRCP).alias("wettest"))
    months = lookup_table(months.join(names, "country_code"))

    bulletin = months.select("country_code", "month", "country_name", "n_stations", "mean_high_c", *[
        column for name, unit in (("hottest", "c"), ("wettest", "mm")) for column in (
            (-F.col(f"{name}.neg_value") / 10).alias(f"{name}_{unit}"), F.col(f"{name}.obs_date").alias(f"{name}_date"),
            F.col(f"{name}.station_id").alias(f"{name}_station_id"))])
    for name in ("hottest", "wettest"):
        places = directory.select(F.col("station_id").alias(f"{name}_station_id"), F.col("name").alias(f"{name}_name"))
        bulletin = bulletin.join(places, f"{name}_station_id", "left")
    return bulletin.select("country_code", "month", "country_name", "n_stations", "mean_high_c", *[
        f"{name}_{part}" for name, unit in (("hottest", "c"), ("wettest", "mm")) for part in (unit, "date", "station_id", "name")])


def country_month_bulletin(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine bad lines, merge the feed, and publish the bulletin; returns the bulletin.

    Writes the tables `quarantine`, `observations` and `bulletin` to `output_dir`, by
    default a new folder beside the checkpoints.  Each follows from the given tables
    alone, so a chain that broke off can be run again into another folder.
    """
    output = output_dir or scratch_path(spark, "bulletin")
    feed.validate_observation_lines(spark, tables_dir, f"{output}/quarantine")
    readings = feed.upsert_observation_feed(spark, tables_dir, f"{output}/observations")
    bulletin = monthly_bulletin(readings, inputs.directory(spark, tables_dir), inputs.countries(spark, tables_dir))
    return feed.write_table(bulletin, f"{output}/bulletin")


COUNTRY_MONTH_BULLETIN_SQL = feed.UPSERT_OBSERVATION_FEED_SQL.replace("WITH ", "WITH " + STATIONS_SQL_CTES.strip() + ",", 1).replace(
    "SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, origin FROM candidates", """,
merged AS (
SELECT * FROM candidates""") + """),
used AS (
    SELECT substring(station_id, 1, 2) AS country_code, CAST(date_trunc('month', obs_date) AS DATE) AS month, *
    FROM merged WHERE element IN ('TMAX', 'PRCP')
),
names AS (
    SELECT substring(line, 1, 2) AS country_code, min(trim(substring(line, 4))) AS country_name FROM country_lines GROUP BY ALL
),
months AS (
    SELECT country_code, month, count(DISTINCT station_id) AS n_stations, avg(value) FILTER (WHERE element = 'TMAX') / 10 AS mean_high_c,
           arg_min((value, obs_date, station_id), (-value, obs_date, station_id)) FILTER (WHERE element = 'TMAX') AS hottest,
           arg_min((value, obs_date, station_id), (-value, obs_date, station_id)) FILTER (WHERE element = 'PRCP') AS wettest
    FROM used GROUP BY country_code, month
)
SELECT country_code, month, country_name, n_stations, mean_high_c, hottest[1] / 10, hottest[2], hottest[3], h.name,
       wettest[1] / 10, wettest[2], wettest[3], w.name
FROM months JOIN names USING (country_code)
LEFT JOIN directory h ON h.station_id = hottest[3] LEFT JOIN directory w ON w.station_id = wettest[3]"""
