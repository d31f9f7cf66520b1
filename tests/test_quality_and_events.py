"""Storm events, quality control, completed series, trends, global means and the bulletin on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.operators.readings import latest_readings
from meteoframe.plans import bulletin, feed, globe, quality, storms, summaries
from meteoframe.sources import text_files
from meteoframe.sources.observation_lines import read_observation_lines, recover_first_lines
from tests.conftest import canonical

D = dt.date
OBS_SCHEMA = ("station_id string, obs_date date, element string, value int, m_flag string, q_flag string, "
              "s_flag string, obs_time int, seq long")
PLACES = "station_id string, lat double, lon double"
LINES = "file_name string, line_no int, line string, received_at timestamp"


def obs(spark, rows, flags=()):
    return spark.createDataFrame([(s, d, e, v, None, "X" if i in flags else None, None, None, i) for i, (s, d, e, v) in enumerate(rows)], OBS_SCHEMA)


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("seed,spread", [(1, 6.0), (2, 3.0)])
def test_storm_events_equal_a_comparison_of_all_pairs(spark, seed, spread):
    rng = random.Random(seed)
    places = {f"ST{i:09d}": (rng.uniform(-spread, spread), 180 + rng.uniform(-spread, spread)) for i in range(70)}
    places = {s: (lat, lon - 360 if lon > 180 else lon) for s, (lat, lon) in places.items()}
    rows = [(s, D(2017, 1, 1) + dt.timedelta(days=rng.randrange(40)), "PRCP", rng.randint(0, 500)) for s in places for _ in range(6)]
    latest = {(s, d): v for s, d, _, v in rows}
    heavy = sorted((d, s, v) for (s, d), v in latest.items() if v >= 250)
    event = list(range(len(heavy)))
    for _ in heavy:
        for i, (d, s, _) in enumerate(heavy):
            for j, (e, t, _) in enumerate(heavy[:i]):
                if (d - e).days <= 1 and event[i] != event[j] and km(places[s], places[t]) <= 200:
                    event = [min(event[i], event[j]) if x in (event[i], event[j]) else x for x in event]
    expected = []
    for e in set(event):
        of = [r for r, x in zip(heavy, event) if x == e]
        peak = min((-v, d, s) for d, s, v in of)
        expected.append((*min(of)[:2], max(of)[0], len(of), len({s for _, s, _ in of}), -peak[0], *peak[1:]))
    listed = [(s, *p) for s, p in places.items()] + [("BAD00000000", 95.0, 0.0)]
    unplaced = [(s, D(2017, 1, 1), "PRCP", 999) for s in ("BAD00000000", "UNLISTED000")]
    got = storms.storm_events(obs(spark, rows + unplaced), spark.createDataFrame(listed, PLACES)).collect()
    assert canonical(got) == canonical(expected)
    assert len(expected) > 3 and max(r.n_readings for r in got) > 3


def test_each_reading_is_either_clean_or_in_quarantine(spark, tmp_path):
    day = [D(2017, 1, i) for i in range(1, 8)]
    rows = [("A", day[0], "TMAX", 100), ("A", day[1], "TMAX", 350), ("A", day[2], "TMAX", 100),  # 1: exactly 250 above both
            ("A", day[4], "TMAX", 400), ("A", day[5], "TMAX", 100),  # no neighbour before: no spike
            ("B", day[0], "TMAX", 10), ("B", day[0], "TMIN", 11), ("B", day[1], "TMAX", 5), ("B", day[1], "TMIN", 5),  # 5, 6: inverted
            ("C", day[0], "TMIN", -892), ("C", day[1], "TMAX", 568), ("C", day[0], "PRCP", -1), ("C", day[1], "PRCP", 18250),  # 10, 11: out of range
            ("C", day[2], "SNOW", -5), ("D", day[0], "tmax", 9999), ("E", day[0], "TMAX", 9999), ("E", day[0], "TMAX", 50)]  # 15 was replaced
    readings = latest_readings(obs(spark, rows, flags={1, 13}))
    paths = [str(tmp_path / name) for name in ("quarantine", "clean")]
    quality.write_checked_readings(readings, *paths)
    failed, clean = (spark.read.parquet(p).collect() for p in paths)
    assert sorted((r.seq, r.reason) for r in failed) == [
        (1, "flagged"), (1, "spike"), (5, "inverted"), (6, "inverted"), (10, "range"), (11, "range"), (13, "flagged")]
    assert sorted({r.seq for r in failed} | {r.seq for r in clean}) == sorted(r.seq for r in readings.collect())
    assert not {r.seq for r in failed} & {r.seq for r in clean}


def test_a_constant_leaves_trends_unchanged(spark):
    rows = [("c.csv", line, year, 5, day, 60.0 + (year - 2000) * 0.3 + day, 40.0) for line, (year, day) in enumerate(
        [(y, d) for y in range(2000, 2010) for d in (1, 2) if (y, d) != (2005, 1)])]
    rows += [("once.csv", 1, 2000, 5, 1, 60.0, 40.0), ("c.csv", -1, 2000, 5, 1, 999.0, 999.0)]  # the day's earlier line
    days = spark.createDataFrame(rows, "file_name string, line_no int, year int, month int, day int, tmax double, tmin double")
    for table in (days, days.withColumns({"tmax": F.col("tmax") + 17, "tmin": F.col("tmin") + 17})):
        got = {r.file_name: r for r in summaries.city_temperature_trends_of(table).collect()}
        assert got["c.csv"].tmax_trend == pytest.approx(3.0) and got["c.csv"].tmin_trend == pytest.approx(0.0)
        assert (got["c.csv"].n_days, got["c.csv"].first_year, got["c.csv"].last_year) == (19, 2000, 2009)
        assert got["once.csv"].tmax_trend is None


def test_dense_networks_do_not_shift_the_global_mean(spark):
    places = [("A", 2.0, 2.0), ("P", 90.0, 180.0), ("Q", 87.0, -180.0), ("X", 95.0, 0.0)] + [(f"B{i}", 61.0, 11.0 + i / 100) for i in range(20)]
    rows = [("A", D(2017, 1, 1), "TMAX", 300), ("P", D(2017, 1, 9), "TMAX", -200), ("Q", D(2017, 1, 9), "TMAX", -300), ("X", D(2017, 1, 9), "TMAX", 999)]
    rows += [(f"B{i}", D(2017, 1, 2), "TMAX", 100) for i in range(20)]
    [got] = globe.global_monthly_means(obs(spark, rows), spark.createDataFrame(places, PLACES)).collect()
    weight = [math.cos(math.radians(lat)) for lat in (2.5, 62.5, 87.5)]
    assert (got.month, got.n_stations, got.n_cells) == (D(2017, 1, 1), 23, 3)
    assert got["mean"] == pytest.approx((300 * weight[0] + 100 * weight[1] - 250 * weight[2]) / sum(weight))


def made_up_tables(spark, root: str) -> str:
    received = dt.datetime(2017, 3, 1)
    texts = ["AB000000001,20170101,TMAX,100,,,W,", "AB000000001,20170102,TMAX,300,,,W,", "AB000000002,20170105,TMAX,300,,,W,",
             "ZZ000000001,20170102,TMAX,999,,,W,", "AB000000009,20170103,PRCP,55,,,W,", "bad line"]
    spark.createDataFrame([("f.csv", i + 1, t, received) for i, t in enumerate(texts)], LINES).write.parquet(f"{root}/obs_lines.parquet")
    obs(spark, [("AB000000001", D(2017, 1, 2), "TMAX", 400), ("AB000000001", D(2017, 2, 2), "TMAX", -50)]).write.parquet(f"{root}/observations.parquet")
    spark.createDataFrame([("AB000000001  10.0000   20.0000  100.0    FIRST PLACE",)], "line string").write.parquet(f"{root}/station_lines.parquet")
    spark.createDataFrame([("AB Newland",), ("AB Oldland",)], "line string").write.parquet(f"{root}/country_lines.parquet")
    return root


def test_the_bulletin_writes_its_three_tables_and_can_be_run_again(spark, tmp_path):
    tables = made_up_tables(spark, str(tmp_path / "tables"))
    january = ("AB", D(2017, 1, 1), "Newland", 3, 30.0, 30.0, D(2017, 1, 2), "AB000000001", "FIRST PLACE", 5.5, D(2017, 1, 3), "AB000000009", None)
    february = ("AB", D(2017, 2, 1), "Newland", 1, -5.0, -5.0, D(2017, 2, 2), "AB000000001", "FIRST PLACE", None, None, None, None)
    for output in (str(tmp_path / "first"), str(tmp_path / "second")):
        got = bulletin.country_month_bulletin(spark, tables, output)
        assert canonical(got.collect()) == canonical([january, february])
    assert spark.read.parquet(f"{output}/bulletin").count() == 2
    assert spark.read.parquet(f"{output}/observations").count() == 5
    assert [r.reason for r in spark.read.parquet(f"{output}/quarantine").collect()] == ["too_few_fields"]


def test_the_merge_writes_a_new_observations_table(spark, tmp_path):
    tables, path = made_up_tables(spark, str(tmp_path / "tables")), str(tmp_path / "merged")
    got = feed.upsert_observation_feed(spark, tables, path)
    assert got.inputFiles() and all(path in f for f in got.inputFiles())
    assert {(r.station_id, r.obs_date): r.value for r in got.collect()}[("AB000000001", D(2017, 1, 2))] == 300


def test_files_without_a_header_and_with_an_earlier_time_field(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "a.csv").write_text("AB000000001,20170101,TMAX,1,,,0700\nAB000000001,20170102,TMAX,2,,,0800,W\n")
    read = lambda **options: sorted((r.value, r.obs_time) for r in text_files.read_observation_files(spark, str(tmp_path / "in"), **options).collect())
    assert read() == [(2, None)]
    assert read(time_field=6) == [(2, 800)]
    assert read(header=False, time_field=6) == [(1, 700), (2, 800)]


def test_no_line_is_in_both_readers(spark):
    t = dt.datetime(2017, 1, 3)
    lines = spark.createDataFrame([
        ("a.csv", 1, "ID,DATE,ELEMENT,VALUE,M,Q,S,T", t), ("a.csv", 2, "AB000000001,20170101,TMAX,1,,,W,", t),
        ("b.csv", 1, "AB000000001,20170102,TMAX,2,,,W,\r", t), ("b.csv", 1, "AB000000001,20170102,TMAX,2,,,W,\r", t),
        ("b.csv", 1, "AB000000001,20170102,TMAX,3,,,W,", t + dt.timedelta(days=1)), ("b.csv", 2, "AB000000001,20170103,TMAX,4,,,W,", t)], LINES)
    dropped, standard = ([r.value for r in read(lines).collect()] for read in (recover_first_lines, read_observation_lines))
    assert sorted(dropped) == [2, 3] and sorted(standard) == [1, 4]
    assert sorted(r.value for r in read_observation_lines(lines, header=False).collect()) == [1, 2, 3, 4]
