"""The published table of daily weather: one wide row per station and day, in plain units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators.joins import lookup_table
from meteoframe.operators.stations import with_station
from meteoframe.plans import inputs
from meteoframe.schemas import PRCP, TMAX, TMIN, UNKNOWN_ELEVATION
from meteoframe.session import scratch_path
from meteoframe.sources.station_list import STATIONS_SQL_CTES

#: Published column, its element, and what one raw unit is worth in it (null: the raw value).
MEASURES = (("high_c", TMAX, 10), ("low_c", TMIN, 10), ("rain_mm", PRCP, 10), ("snow_mm", "SNOW", None), ("snow_depth_mm", "SNWD", None))
COLUMNS = ("station_id", "obs_date", "country_code", "country_name", "state", "name", "lat", "lon", "elev",
           *(m[0] for m in MEASURES), "flagged")


def daily_weather(obs: DataFrame, directory: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per station and day with a temperature, rain or snow reading.

    Each measurement is the day's last-delivered reading of its element, null
    where there is none.  `flagged` tells that one of them carries a quality flag.
    Places are null for unlisted stations and countries, and so are unknown
    elevations.

    One aggregation reads every measurement.  Its buffers are all of fixed width,
    so that repeated readings collapse in a hash aggregate before the shuffle.
    """
    wanted = obs.where(F.col("element").isin([m[1] for m in MEASURES]))
    latest = []
    for name, element, _ in MEASURES:
        seq = F.when(F.col("element") == element, F.col("seq"))
        latest += [F.max_by("value", seq).alias(name), F.max_by(F.col("q_flag").isNotNull(), seq).alias(f"{name}_flag")]
    days = wanted.groupBy("station_id", "obs_date").agg(*latest)
    flags = F.array(*[F.coalesce(f"{m[0]}_flag", F.lit(False)) for m in MEASURES])
    measured = days.select(
        "station_id", "obs_date", F.substring("station_id", 1, 2).alias("country_code"),
        *[(F.col(name) / parts if parts else F.col(name)).alias(name) for name, _, parts in MEASURES],
        F.array_contains(flags, True).alias("flagged"))
    names = countries.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    return (
        with_station(measured, lookup_table(directory)).join(lookup_table(names), "country_code", "left")
        .withColumn("elev", F.nullif("elev", F.lit(UNKNOWN_ELEVATION)))
        .select(*COLUMNS))


def write_weather_table(weather: DataFrame, path: str) -> DataFrame:
    """Write daily weather divided by country and month, and return it as read back, with its `month` (2017-01).

    A filter on `country_code` or `month` reads only the folders it needs.  Rows are
    gathered by folder first, which keeps files few; Spark splits a folder that
    holds far more rows than others over several tasks.
    """
    dated = weather.withColumn("month", F.date_format("obs_date", "yyyy-MM"))
    dated.hint("rebalance", "country_code", "month").write.partitionBy("country_code", "month").parquet(path)
    # With its schema given, Spark doesn't take codes made of digits for numbers.
    return weather.sparkSession.read.schema(dated.schema).parquet(path)


def daily_weather_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the daily weather of all stations and return it.

    The table goes to `path`, by default a new folder beside the checkpoints.
    """
    weather = daily_weather(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir), inputs.countries(spark, tables_dir))
    return write_weather_table(weather, path or scratch_path(spark, "daily-weather")).select(*COLUMNS)


DAILY_WEATHER_TABLE_SQL = "WITH " + STATIONS_SQL_CTES + """,
current AS (
    SELECT * FROM observations WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY seq DESC) = 1
),
days AS (
    SELECT station_id, obs_date, substring(station_id, 1, 2) AS country_code,
           max(value) FILTER (WHERE element = 'TMAX') / 10 AS high_c, max(value) FILTER (WHERE element = 'TMIN') / 10 AS low_c,
           max(value) FILTER (WHERE element = 'PRCP') / 10 AS rain_mm, max(value) FILTER (WHERE element = 'SNOW') AS snow_mm,
           max(value) FILTER (WHERE element = 'SNWD') AS snow_depth_mm, bool_or(q_flag IS NOT NULL) AS flagged
    FROM current GROUP BY station_id, obs_date
),
countries AS (
    SELECT substring(line, 1, 2) AS country_code, min(trim(substring(line, 4))) AS country_name FROM country_lines GROUP BY 1
)
SELECT station_id, obs_date, country_code, country_name, state, name, lat, lon, nullif(elev, -999.9) AS elev,
       high_c, low_c, rain_mm, snow_mm, snow_depth_mm, flagged
FROM days LEFT JOIN directory USING (station_id) LEFT JOIN countries USING (country_code)"""
