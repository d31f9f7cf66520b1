"""The station questions on a tiny hand-checkable data set.

All rows below are made up for the test.  Expected answers were worked out by
hand from these rows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoframe.plans import catalog, feed, questions, readings
from meteoframe.sources.observation_lines import read_observation_lines

D = dt.date
TERMS = ("san antonio", "sanantonio")
PERIOD = (D(2017, 1, 1), D(2017, 1, 5))

STATION_LINES = [
    "USW00000001  29.5000  -98.5000  240.5 TX SAN ANTONIO INTL AP",
    "USC00000002  29.2500  -98.2500  174.0 TX North SanAntonio",
    "US100000003  29.7500  -98.7500  300.0 TX SAN ANTONIO 5 NW",
    "USC00000004  30.2500  -97.7500  150.0 TX AUSTIN",
    "USC00000005  33.9000 -106.9000 1390.0 NM SAN ANTONIO",
    "IN000000006  20.2500   85.7500   46.0    EAST COAST",
    "ASN00000007 -31.2000  121.4000  104.5    RED FLAT",
]

COUNTRY_LINES = ["AS Australia", "IN India", "US United States"]

# The first line is data, and is still dropped as the delivery's first line.
OBS_LINES = [
    "USW00000001,20161231,TMAX,999,,,W,",
    "USW00000001,20170101,TMAX,100,,,W,2400",
    "USW00000001,20170101,PRCP,30,,,W,2400",
    "USC00000002,20170101,TMAX,120,,,7,0700",
    "USW00000001,20170102,TMAX,-15,,,W,",
    "USW00000001,20170102,PRCP,50,,,W,",
    "USW00000001,20170103,TMAX,200,,,W,",
    "USW00000001,20170103,TMAX,239,,,W,",
    "USW00000001,20170103,PRCP,0,T,,W,",
    "USC00000002,20170103,TMAX,191,,,7,0700",
    "USW00000001,20170105,TMAX,450,,,W,",
    "USW00000001,20170105,PRCP,10,,,W,",
    "US100000003,20170102,PRCP,50,,,N,",
    "USC00000005,20170104,TMAX,656,,X,0700",
    'IN000000006,20170622,PRCP,2750,"a,b",,S,',
    "ZZ000000009,20170101,TMIN,-40,,,S,",
]

SUMMARY_LINES = [
    "Daily summary",
    "day,doy,month,unused,year,precip,tave,tmax,tmin",
    "1,1,1,x,1946,0,43,55,31",
    "2,2,1,x,1946,0.05,46.5,53,40",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand-checked"))
    received = dt.datetime(2017, 3, 10, 12, 0, 0)
    lines = spark.createDataFrame(
        [("obs.csv", i + 1, text, received) for i, text in enumerate(OBS_LINES)],
        "file_name string, line_no int, line string, received_at timestamp")
    lines.write.parquet(f"{root}/obs_lines.parquet")
    obs = read_observation_lines(lines).select(
        "station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time",
        F.col("line_no").cast("long").alias("seq"))
    obs.write.parquet(f"{root}/observations.parquet")
    spark.createDataFrame([(s,) for s in STATION_LINES], "line string").write.parquet(f"{root}/station_lines.parquet")
    spark.createDataFrame([(s,) for s in COUNTRY_LINES], "line string").write.parquet(f"{root}/country_lines.parquet")
    spark.createDataFrame([("tx.csv", i + 1, s) for i, s in enumerate(SUMMARY_LINES)],
                          "file_name string, line_no int, line string").write.parquet(f"{root}/summary_lines.parquet")
    return root


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_observation_lines_parse(spark, tables):
    rows = feed.read_observation_lines(spark, tables).collect()
    assert len(rows) == 15
    quoted = [r for r in rows if r.station_id == "IN000000006"][0]
    assert quoted.m_flag == "a,b" and quoted.q_flag is None and quoted.s_flag == "S"
    assert all(r.value != 999 for r in rows)


def test_latest_readings_keep_the_last(spark, tables):
    rows = readings.latest_readings(spark, tables).collect()
    assert len(rows) == 14
    third = [r for r in rows if r.station_id == "USW00000001" and r.obs_date == D(2017, 1, 3) and r.element == "TMAX"]
    assert [r.value for r in third] == [239]


def test_counts(spark, tables):
    assert one(questions.state_station_count(spark, tables, "TX")).n_stations == 4
    assert one(questions.state_reporting_count(spark, tables, "TX")).n_stations == 3
    assert one(questions.silent_station_count(spark, tables)).n_stations == 2
    assert one(questions.city_station_count(spark, tables, TERMS, "TX")).n_stations == 3
    assert one(questions.city_temperature_station_count(spark, tables, TERMS, "TX")).n_stations == 2


def test_extremes(spark, tables):
    hot = one(questions.highest_temperature(spark, tables))
    assert (hot.station_id, hot.obs_date, hot.value, hot.q_flag) == ("USC00000005", D(2017, 1, 4), 656, "X")
    assert hot.name == "SAN ANTONIO" and hot.state == "NM"
    rain = one(questions.state_max_rainfall(spark, tables, "TX"))
    # A tie on value and date goes to the smaller station id.
    assert (rain.station_id, rain.obs_date, rain.value) == ("US100000003", D(2017, 1, 2), 50)
    india = one(questions.country_max_rainfall(spark, tables, "India"))
    assert (india.station_id, india.obs_date, india.value) == ("IN000000006", D(2017, 6, 22), 2750)
    assert questions.country_max_rainfall(spark, tables, "Atlantis").count() == 0


def test_city_largest_warming_never_bridges_a_gap(spark, tables):
    row = one(questions.city_largest_warming(spark, tables, TERMS, "TX", *PERIOD))
    assert (row.from_date, row.to_date) == (D(2017, 1, 2), D(2017, 1, 3))
    assert (row.from_value, row.to_value, row.change) == (-15.0, 210.0, 225.0)


def test_correlation(spark, tables):
    rows = {r.station_id: r for r in questions.temperature_rain_correlation_of(
        spark.read.parquet(f"{tables}/observations.parquet"), ["USW00000001"], *PERIOD).collect()}
    r = rows["USW00000001"]
    assert r.n == 4
    assert r.numerator == pytest.approx(-10665.0)
    assert r.r == pytest.approx(-0.801373, abs=1e-6)


def test_temperature_series_truncates_and_shows_gaps(spark, tables):
    obs = spark.read.parquet(f"{tables}/observations.parquet")
    ids = spark.createDataFrame([("USW00000001",), ("USC00000002",)], "station_id string")
    rows = questions.temperature_series(obs, ids, *PERIOD).collect()
    assert len(rows) == 10
    series = {}
    for r in sorted(rows, key=lambda r: r.day_index):
        series.setdefault(r.station_id, []).append(r.tmax_f)
    assert series["USW00000001"] == [50.0, 30.2, 73.4, None, 113.0]
    assert series["USC00000002"] == [53.6, None, 66.2, None, None]


def test_full_year_searches(spark, tables):
    assert [r.station_id for r in questions.correlation_candidates(spark, tables, 2).collect()] == ["USW00000001"]
    listed = sorted(r.station_id for r in questions.complete_temperature_stations(spark, tables, 2).collect())
    assert listed == ["USC00000002", "USW00000001"]


def test_station_and_country_lists(spark, tables):
    stations = {r.station_id: r for r in catalog.read_station_list(spark, tables).collect()}
    assert len(stations) == 7
    assert stations["IN000000006"].state is None
    assert stations["USC00000002"].name == "North SanAntonio"
    codes = {r.country_name: r.country_code for r in catalog.read_country_list(spark, tables).collect()}
    assert codes["India"] == "IN"


def test_daily_summaries(spark, tables):
    from meteoframe.plans.summaries import read_daily_summaries
    rows = sorted((r.day, r.doy, r.month, r.year, r.precip, r.tave, r.tmax, r.tmin)
                  for r in read_daily_summaries(spark, tables).collect())
    assert rows == [(1, 1, 1, 1946, 0.0, 43.0, 55.0, 31.0), (2, 2, 1, 1946, 0.05, 46.5, 53.0, 40.0)]


def test_question_runner(spark, tables, capsys):
    from meteoframe.plans import run
    report = {r.question: r.answer for r in run.run_questions(
        spark, tables, ["city_station_count", "highest_temperature"], state="TX", terms=TERMS).collect()}
    assert report["city_station_count"] == '{"n_stations":3}'
    assert '"station_id":"USC00000005"' in report["highest_temperature"]
    run.main([tables, "--questions", "state_station_count", "--state", "TX"])
    assert "== state_station_count" in capsys.readouterr().out


def test_job_command_line_writes_a_table(spark, tables, tmp_path):
    from meteoframe.plans import cli
    out = str(tmp_path / "warming")
    cli.main(["questions.city_largest_warming", tables, "--output", out, "--param", "state=TX",
              "--param", "terms=san antonio,sanantonio", "--param", "start=2017-01-01", "--param", "end=2017-01-05"])
    row = one(spark.read.parquet(out))
    assert (row.from_date, row.change) == (D(2017, 1, 2), 225.0)
    with pytest.raises(ValueError):
        cli.resolve("params.sql_list")


def test_temperature_series_side_by_side(spark, tables):
    obs = spark.read.parquet(f"{tables}/observations.parquet")
    table = questions.temperature_series_table(obs, ["USW00000001", "USC00000002"], *PERIOD)
    assert table.columns == ["day_index", "USW00000001", "USC00000002"]
    assert [tuple(r) for r in table.collect()] == [
        (1, 50.0, 53.6), (2, 30.2, None), (3, 73.4, 66.2), (4, None, None), (5, 113.0, None)]
