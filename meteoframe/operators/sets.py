"""Set operations between the station list and the stations that report."""

from __future__ import annotations

from pyspark.sql import DataFrame


def reporting_ids(obs: DataFrame) -> DataFrame:
    """Distinct ids that occur in the readings.

    Spark aggregates the ids map-side before the shuffle, so a station with
    millions of readings sends one row per map task, not one per reading.
    """
    return obs.select("station_id").distinct()


def reporting_stations(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """The distinct listed station ids that reported at least one reading."""
    return stations.select("station_id").distinct().join(reporting_ids(obs), "station_id", "left_semi")


def silent_stations(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Station rows whose id never occurs in the readings, duplicates kept.

    An anti join removes every row of an id with any reading and keeps the
    other duplicates, unlike EXCEPT (which deduplicates) or EXCEPT ALL.
    """
    return stations.join(reporting_ids(obs), "station_id", "left_anti")


def orphan_ids(obs: DataFrame, directory: DataFrame) -> DataFrame:
    """Readings whose station id is on no valid station line."""
    return obs.join(directory.select("station_id"), "station_id", "left_anti")
