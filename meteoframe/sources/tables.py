"""Loading the stored tables of a data folder.

A data folder holds one Parquet dataset per table.  Only the raw delivered
text lines and the typed observations are stored; stations, countries and
daily summaries are parsed from their text lines on every read, so the parsed
form never drifts from the delivered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "observations"
OBS_LINES = "obs_lines"
STATION_LINES = "station_lines"
COUNTRY_LINES = "country_lines"
SUMMARY_LINES = "summary_lines"

TABLES = (OBSERVATIONS, OBS_LINES, STATION_LINES, COUNTRY_LINES, SUMMARY_LINES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a lazy DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBSERVATIONS)
