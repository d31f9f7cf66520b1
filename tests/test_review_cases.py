"""Cases that once gave wrong or missing rows, on small invented tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteoframe.functions.text import split_quoted_csv
from meteoframe.operators.aggregates import approx_daily_reporting_stations, stations_with_coverage
from meteoframe.plans import catalog, questions, readings, run
from meteoframe.plans.clusters import cluster_climates
from meteoframe.plans.summaries import summary_record_highs_of

OBS = "station_id string, obs_date date, element string, value int, m_flag string, q_flag string, s_flag string, obs_time int, seq long"


def _obs(spark, rows):
    return spark.createDataFrame([(s, d, e, v, None, None, "W", None, i) for i, (s, d, e, v) in enumerate(rows)], OBS)


def test_quotes_inside_quoted_fields_are_kept(spark):
    lines = {'a,"say ""hi""",b': ["a", 'say "hi"', "b"], '"x,y",\u0001z': ["x,y", "\u0001z"], '"",""""': ["", '"'], "a,,": ["a", "", ""]}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.f for r in df.select("line", split_quoted_csv(F.col("line")).alias("f")).collect()} == lines


def test_coverage_tells_elements_apart_by_case(spark):
    day = dt.date(2017, 1, 1)
    rows = stations_with_coverage(_obs(spark, [("a", day, "TMAX", 1), ("a", day, "tmax", 2), ("a", day, "tmax", 2)]), ["TMAX", "tmax"], 1).collect()
    assert [tuple(r) for r in rows] == [("a", 1, 1, 2)]


def test_daily_station_estimates_stay_close(spark):
    obs = spark.range(15 * 300).selectExpr("concat('s', id) AS station_id", "date_add(DATE '2017-01-01', cast(id % 300 AS int)) AS obs_date")
    assert all(abs(r.n_stations_approx - 15) < 0.75 for r in approx_daily_reporting_stations(obs).collect())


def test_a_day_listed_twice_keeps_its_record(spark):
    rows = [("f", 1, 1, 2000, 1, t, 20.0, n) for n, t in enumerate((60.0, 55.0))]
    df = spark.createDataFrame(rows, "file_name string, month int, day int, year int, doy int, tmax double, tmin double, line_no int")
    assert summary_record_highs_of(df).first().record_high == 60


def test_latitudes_are_spread_without_wasting_room(spark):
    stations = [(f"s{lat}", float(lat), 0.0, 1.0, None, "n", 365) for lat in range(-90, 91, 5)]
    df = spark.createDataFrame(stations, "station_id string, lat double, lon double, elev double, state string, name string, n_tmax long")
    assert sorted(r.lat for r in catalog.spread_in_latitude(df).collect()) == [float(x) for x in range(-90, 91, 10)]


def test_climate_zones_of_a_short_year_and_of_one_station(spark):
    days = [dt.date(2017, m, 5) for m in range(1, 9)]
    rows = [(f"s{i}", d, e, 10 * i + d.month) for i in range(8) for d in days[:i + 1] for e in ("TMAX", "TMIN", "PRCP")]
    assert cluster_climates(_obs(spark, rows), 3).count() == 8
    assert [r.zone for r in cluster_climates(_obs(spark, rows[:3]), 3).collect()] == [0]


def test_questions_take_station_ids_and_report_empty_answers(spark, tmp_path):
    folder = str(tmp_path)
    days = [dt.date(2017, 1, d) for d in (1, 2, 3)]
    obs = _obs(spark, [(s, d, e, 10 * d.day) for s in ("AB000000001", "AB000000002") for d in days for e in ("TMAX", "PRCP")])
    obs.write.parquet(f"{folder}/observations.parquet")
    spark.createDataFrame([("AB Somewhere",)], "line string").write.parquet(f"{folder}/country_lines.parquet")
    spark.createDataFrame([("AB000000001  10.0000   20.0000    5.0    PLACE",)], "line string").write.parquet(f"{folder}/station_lines.parquet")
    ids = ["AB000000002"]
    assert [r.station_id for r in questions.temperature_rain_correlation(spark, folder, station_ids=ids).collect()] == ids
    assert questions.station_temperature_series(spark, folder, station_ids=ids).count() == 365
    assert questions.side_by_side_temperatures(spark, folder, station_ids=ids).columns == ["day_index", *ids]
    assert readings.select_readings(spark, folder).count() == 12
    answers = run.run_questions(spark, folder, ["country_max_rainfall", "highest_temperature"], country="Nowhere").collect()
    assert {r.question: r.answer is None for r in answers} == {"country_max_rainfall": True, "highest_temperature": False}
