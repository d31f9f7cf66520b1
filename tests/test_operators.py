"""Operators on small made-up frames: edge rules that every job relies on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteoframe.operators.aggregates import daily_mean, pivot_series, stations_with_coverage
from meteoframe.operators.ranking import highest_per_group, highest_reading, largest_increase
from meteoframe.operators.readings import daily_values
from meteoframe.operators.sets import reporting_stations, silent_stations
from meteoframe.operators.stations import count_rows, search_stations, stations_in_area, stations_in_state
from meteoframe.operators.windows import day_over_day, rolling_mean, runs, summarize_runs, with_day_index

D = dt.date
OBS_SCHEMA = ("station_id string, obs_date date, element string, value int, m_flag string, q_flag string, "
              "s_flag string, obs_time int, seq long")
STATION_SCHEMA = "station_id string, lat double, lon double, elev double, state string, name string"


def obs(spark, rows):
    return spark.createDataFrame(
        [(s, d, e, v, None, None, None, None, q) for s, d, e, v, q in rows], OBS_SCHEMA)


def test_silent_stations_keep_duplicate_rows(spark):
    stations = spark.createDataFrame([("a", 0.0, 0.0, 0.0, None, "A"), ("a", 0.0, 0.0, 0.0, None, "A"),
                                      ("b", 0.0, 0.0, 0.0, None, "B"), ("b", 0.0, 0.0, 0.0, None, "B")],
                                     STATION_SCHEMA)
    readings = obs(spark, [("b", D(2017, 1, 1), "TMAX", 1, 1), ("z", D(2017, 1, 1), "TMAX", 1, 2)])
    assert [r.station_id for r in silent_stations(stations, readings).collect()] == ["a", "a"]
    assert [r.station_id for r in reporting_stations(stations, readings).collect()] == ["b"]


def test_count_of_nothing_is_zero(spark):
    empty = spark.createDataFrame([], STATION_SCHEMA)
    assert count_rows(empty).collect()[0].n_stations == 0
    assert highest_reading(obs(spark, [])).count() == 0


def test_highest_reading_ties(spark):
    rows = [("b", D(2017, 1, 2), "PRCP", 50, 1), ("a", D(2017, 1, 2), "PRCP", 50, 3),
            ("a", D(2017, 1, 2), "PRCP", 50, 2), ("c", D(2017, 1, 1), "PRCP", 40, 4),
            ("d", D(2017, 1, 3), "PRCP", 50, 0)]
    best = highest_reading(obs(spark, rows)).collect()[0]
    assert (best.station_id, best.seq) == ("a", 2)
    per_group = highest_per_group(obs(spark, rows), ["element"], ["station_id", "obs_date", "value", "seq"]).collect()
    assert [(r.station_id, r.seq) for r in per_group] == [("a", 2)]


def test_value_negation_does_not_overflow(spark):
    rows = [("a", D(2017, 1, 1), "X", -2147483648, 1), ("b", D(2017, 1, 1), "X", -5, 2)]
    best = highest_per_group(obs(spark, rows), ["element"], ["station_id", "value"]).collect()[0]
    assert best.station_id == "b"


def test_day_over_day_and_largest_increase(spark):
    daily = spark.createDataFrame([(D(2017, 1, 1), 10.0), (D(2017, 1, 2), 5.0), (D(2017, 1, 3), 8.0),
                                   (D(2017, 1, 5), 100.0), (D(2017, 1, 6), 103.0)], "obs_date date, v double")
    changes = day_over_day(daily, "v")
    assert sorted((r.from_date.day, r.change) for r in changes.collect()) == [(1, -5.0), (2, 3.0), (5, 3.0)]
    best = largest_increase(changes).collect()
    assert [(r.from_date.day, r.change) for r in best] == [(2, 3.0)]  # a tie goes to the earliest day
    falling = spark.createDataFrame([(D(2017, 1, 1), 3.0), (D(2017, 1, 2), 1.0)], "obs_date date, v double")
    assert largest_increase(day_over_day(falling, "v")).count() == 0


def test_runs_and_rolling_mean(spark):
    days = spark.createDataFrame([("s", D(2017, 1, d), v) for d, v in [(1, 1), (2, 2), (3, 3), (5, 5), (6, 6)]],
                                 "station_id string, obs_date date, value int")
    spells = summarize_runs(runs(days), ["station_id"]).collect()
    assert sorted((r.start_date.day, r.end_date.day, r.n_days) for r in spells) == [(1, 3, 3), (5, 6, 2)]
    means = {r.obs_date.day: (r.mean, r.n_days) for r in rolling_mean(days, "value", 3).collect()}
    assert means[5] == (4.0, 2) and means[3] == (2.0, 3) and means[6] == (5.5, 2)


def test_daily_values_take_the_last_delivered(spark):
    rows = [("s", D(2017, 1, 1), "TMAX", 10, 5), ("s", D(2017, 1, 1), "TMAX", 99, 2),
            ("s", D(2017, 1, 1), "TMIN", 1, 1)]
    got = {r.element: r.value for r in daily_values(obs(spark, rows), ["TMAX", "TMIN"]).collect()}
    assert got == {"TMAX": 10, "TMIN": 1}
    means = daily_mean(obs(spark, rows).where("element = 'TMAX'")).collect()[0]
    assert (means.mean_value, means.n_readings) == (54.5, 2)


def test_coverage_counts_rows_not_days(spark):
    rows = [("s", D(2017, 1, 1), "TMAX", 1, 1), ("s", D(2017, 1, 1), "TMAX", 1, 2), ("s", D(2017, 1, 2), "PRCP", 1, 3),
            ("s", D(2017, 1, 3), "PRCP", 1, 4), ("t", D(2017, 1, 1), "TMAX", 1, 5)]
    got = [(r.station_id, r.n_min) for r in stations_with_coverage(obs(spark, rows), ["TMAX", "PRCP"], 2).collect()]
    assert got == [("s", 2)]


def test_station_search_rules(spark):
    stations = spark.createDataFrame([
        ("a", 29.5, -98.5, 1.0, "TX", "SAN ANTONIO INTL"), ("b", 29.2, -98.2, 1.0, "TX", "North SanAntonio"),
        ("c", 33.9, -106.9, 1.0, "NM", "san antonio"), ("d", 0.0, 179.9, 1.0, None, "DATELINE"),
        ("e", 0.0, -179.9, 1.0, None, "San Antonio")], STATION_SCHEMA)
    found = search_stations(stations, ["san antonio", "sanantonio"], "TX")
    assert sorted(r.station_id for r in found.collect()) == ["a", "b"]
    assert sorted(r.station_id for r in search_stations(stations, ["SAN ANTONIO"]).collect()) == ["a", "c", "e"]
    assert stations_in_state(stations, "tx").count() == 0
    across = stations_in_area(stations, -1.0, 1.0, 179.0, -179.0)
    assert sorted(r.station_id for r in across.collect()) == ["d", "e"]


def test_pivot_sets_stations_side_by_side(spark):
    series = spark.createDataFrame(
        [("a", D(2017, 1, 1), 50.0), ("a", D(2017, 1, 2), 30.2), ("b", D(2017, 1, 1), 53.6), ("b", D(2017, 1, 2), None)],
        "station_id string, obs_date date, tmax_f double")
    table = pivot_series(with_day_index(series, D(2017, 1, 1)), ["a", "b"], "tmax_f").collect()
    assert [tuple(r) for r in table] == [(1, 50.0, 53.6), (2, 30.2, None)]


def test_calendar_day_index(spark):
    df = spark.createDataFrame([(D(2017, 12, 31),)], "obs_date date")
    assert with_day_index(df, D(2017, 1, 1)).select(F.col("day_index")).collect()[0][0] == 365
