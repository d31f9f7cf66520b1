"""Lazy inputs of the jobs, read from a data folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.sources.country_list import read_country_list
from meteoframe.sources.daily_summaries import read_daily_summaries
from meteoframe.sources.observation_lines import read_observation_lines
from meteoframe.sources.station_list import read_station_list, station_directory
from meteoframe.sources.tables import (
    COUNTRY_LINES, OBS_LINES, OBSERVATIONS, STATION_LINES, SUMMARY_LINES, read_table,
)


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBSERVATIONS)


def obs_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBS_LINES)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings parsed from the delivered observation lines."""
    return read_observation_lines(obs_lines(spark, tables_dir))


def station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATION_LINES)


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid station row; an id listed twice gives two rows."""
    return read_station_list(station_lines(spark, tables_dir))


def directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing per station id, for attaching details to readings."""
    return station_directory(station_lines(spark, tables_dir))


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_country_list(read_table(spark, tables_dir, COUNTRY_LINES))


def daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_daily_summaries(read_table(spark, tables_dir, SUMMARY_LINES))
