"""Jobs over the city daily-summary files (one city per file, values in F and inches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.plans import inputs
from meteoframe.sources.daily_summaries import SUMMARY_COLUMNS


def read_daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily rows of every summary file, preamble and malformed lines left out."""
    return inputs.daily_summaries(spark, tables_dir)


_SUMMARY_ROWS_SQL = r"""
summary_fields AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM summary_lines WHERE line_no > 2
),
summary_typed AS (
    SELECT file_name, line_no, len(f) AS n_fields,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS day,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS doy,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS precip,
           CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS tave,
           CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[8] AS DOUBLE) END AS tmax,
           CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[9] AS DOUBLE) END AS tmin
    FROM summary_fields
),
summary_rows AS (
    SELECT file_name, line_no, day, doy, month, year, precip, tave, tmax, tmin FROM summary_typed
    WHERE n_fields >= 9 AND day IS NOT NULL AND doy IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
      AND precip IS NOT NULL AND tave IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
)"""

READ_DAILY_SUMMARIES_SQL = "WITH " + _SUMMARY_ROWS_SQL + "\nSELECT * FROM summary_rows"


def distinct_days(summaries: DataFrame) -> DataFrame:
    """One row per (file_name, year, doy): a day listed more than once counts once, from its last line."""
    rest = [c for c in SUMMARY_COLUMNS if c not in ("file_name", "year", "doy", "line_no")]
    return (
        summaries.groupBy("file_name", "year", "doy")
        .agg(F.max_by(F.struct(*rest), "line_no").alias("d"))
        .select("file_name", "year", "doy", "d.*")
    )


def summary_monthly_means_of(summaries: DataFrame) -> DataFrame:
    """Monthly means per file; a day listed twice counts once, from its last line."""
    days = distinct_days(summaries)
    return days.groupBy("file_name", "year", "month").agg(
        F.count("*").alias("n_days"),
        F.avg("tmax").alias("tmax_mean"),
        F.avg("tmin").alias("tmin_mean"),
        F.avg("tave").alias("tave_mean"),
        F.sum("precip").alias("precip_total"),
    )


def summary_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean high, low and mean temperature (F) and total rain (in) per city file."""
    return summary_monthly_means_of(inputs.daily_summaries(spark, tables_dir))


SUMMARY_MONTHLY_MEANS_SQL = "WITH " + _SUMMARY_ROWS_SQL + """,
days AS (
    SELECT * FROM summary_rows
    QUALIFY row_number() OVER (PARTITION BY file_name, year, doy ORDER BY line_no DESC) = 1
)
SELECT file_name, year, month, count(*) AS n_days, avg(tmax) AS tmax_mean, avg(tmin) AS tmin_mean,
       avg(tave) AS tave_mean, sum(precip) AS precip_total
FROM days GROUP BY file_name, year, month"""


def summary_record_highs_of(summaries: DataFrame) -> DataFrame:
    """Per file and calendar day: record high and low with the first year each was set.

    Every line counts, also where a day is listed twice.
    """
    return summaries.groupBy("file_name", "month", "day").agg(
        F.max("tmax").alias("record_high"),
        F.min_by("year", F.struct((-F.col("tmax")).alias("neg_tmax"), F.col("year"))).alias("record_high_year"),
        F.min("tmin").alias("record_low"),
        F.min_by("year", F.struct(F.col("tmin"), F.col("year"))).alias("record_low_year"),
        F.countDistinct("year").alias("n_years"),
    )


def summary_record_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record high and low per city file and calendar day, over all years."""
    return summary_record_highs_of(inputs.daily_summaries(spark, tables_dir))


SUMMARY_RECORD_HIGHS_SQL = "WITH " + _SUMMARY_ROWS_SQL + """
SELECT file_name, month, day, max(tmax) AS record_high, arg_min(year, (-tmax, year)) AS record_high_year,
       min(tmin) AS record_low, arg_min(year, (tmin, year)) AS record_low_year, count(DISTINCT year) AS n_years
FROM summary_rows GROUP BY file_name, month, day"""


def city_temperature_trends_of(summaries: DataFrame) -> DataFrame:
    """Degrees (F) per decade by which each file's highs and lows rise, and what they rest on.

    A day is only compared with the same calendar day of other years, so neither
    the seasons nor missing months pass for a trend.  A day listed twice counts once,
    from its last line.  Without two years of any calendar day the trends are null.
    """
    days = summaries.groupBy("file_name", "year", "month", "day").agg(
        F.max_by("tmax", "line_no").alias("tmax"), F.max_by("tmin", "line_no").alias("tmin"))
    same_day = Window.partitionBy("file_name", "month", "day")
    centred = days.select("file_name", "year", *[(F.col(c) - F.avg(c).over(same_day)).alias(name) for c, name in (
        ("year", "y"), ("tmax", "high"), ("tmin", "low"))])
    trend = lambda column: 10 * F.sum(F.col("y") * F.col(column)) / F.nullif(F.sum(F.col("y") * F.col("y")), F.lit(0.0))
    return centred.groupBy("file_name").agg(
        F.count("*").alias("n_days"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        trend("high").alias("tmax_trend"), trend("low").alias("tmin_trend"))


def city_temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each city's daily highs and lows have warmed or cooled."""
    return city_temperature_trends_of(inputs.daily_summaries(spark, tables_dir))


CITY_TEMPERATURE_TRENDS_SQL = "WITH " + _SUMMARY_ROWS_SQL + """,
days AS (
    SELECT * FROM summary_rows
    QUALIFY row_number() OVER (PARTITION BY file_name, year, month, day ORDER BY line_no DESC) = 1
),
means AS (
    SELECT file_name, month, day, avg(year) AS year, avg(tmax) AS tmax, avg(tmin) AS tmin FROM days GROUP BY ALL
)
SELECT d.file_name, count(*) AS n_days, min(d.year) AS first_year, max(d.year) AS last_year,
       10 * sum((d.year - m.year) * (d.tmax - m.tmax)) / nullif(sum((d.year - m.year) ^ 2), 0) AS tmax_trend,
       10 * sum((d.year - m.year) * (d.tmin - m.tmin)) / nullif(sum((d.year - m.year) ^ 2), 0) AS tmin_trend
FROM days d JOIN means m ON d.file_name = m.file_name AND d.month = m.month AND d.day = m.day
GROUP BY d.file_name"""
