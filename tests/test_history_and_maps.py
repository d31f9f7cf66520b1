"""Reading versions, the published table, maps, similar stations and record alerts on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from meteoframe.plans import feed, history, inputs, maps, publication
from meteoframe.streaming import alerts
from meteoframe.streaming.feed import delivered_lines
from tests.test_quality_and_events import LINES, PLACES, km, obs

D = dt.date
FEED = ("station_id string, obs_date date, element string, value int, m_flag string, q_flag string, s_flag string, obs_time int, "
        "file_name string, line_no int, received_at timestamp")


def at(day: int) -> dt.datetime:
    return dt.datetime(2017, 2, day)


def delivered(spark, rows):
    """Readings of A's high on 1 January from (value, file, line, day of receipt)."""
    return spark.createDataFrame([("A", D(2017, 1, 1), "TMAX", v, None, None, None, None, f, n, at(day)) for v, f, n, day in rows], FEED)


def test_a_version_is_made_by_each_delivery_that_changes_a_reading(spark):
    base = obs(spark, [("A", D(2017, 1, 1), "TMAX", 5), ("A", D(2017, 1, 1), "TMAX", 10), ("B", D(2017, 1, 1), "TMAX", 7)])
    # 10 again changes nothing; of the third day's lines the last one of the greatest file counts.
    given = delivered(spark, [(10, "f1", 2, 1), (12, "f2", 2, 2), (99, "f2", 9, 3), (98, "f3", 2, 3), (10, "f3", 3, 3)])
    versions = history.versions_of(base, given)
    rows = [(r.station_id, r.version, r.value, r.known_from, r.known_to) for r in versions.orderBy("station_id", "version").collect()]
    assert rows == [("A", 1, 10, None, at(2)), ("A", 2, 12, at(2), at(3)), ("A", 3, 10, at(3), None), ("B", 1, 7, None, None)]
    stood = {day: sorted((r.station_id, r.value) for r in history.readings_as_of(versions, at(day)).collect()) for day in (1, 2, 3)}
    assert stood == {1: [("A", 10), ("B", 7)], 2: [("A", 12), ("B", 7)], 3: [("A", 10), ("B", 7)]}


def test_current_versions_are_the_merged_observations(spark, small_dir):
    current = history.reading_history(spark, small_dir).where("known_to is null")
    merged = feed.upsert_observation_feed(spark, small_dir).drop("origin")
    current = current.select(*merged.columns)
    assert current.count() == merged.count() and current.exceptAll(merged).isEmpty()


def test_the_weather_table_is_read_by_country_and_month(spark, small_dir, tmp_path):
    table = publication.daily_weather_table(spark, small_dir, str(tmp_path / "weather"))
    measured = table.select(sum(F.count(m[0]) for m in publication.MEASURES)).first()[0]
    latest = inputs.observations(spark, small_dir).where(F.col("element").isin([m[1] for m in publication.MEASURES]))
    assert measured == latest.select("station_id", "obs_date", "element").distinct().count()
    chosen = spark.read.parquet(str(tmp_path / "weather")).where("country_code = 'QW' and month = '2017-02'")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "country_code" in filters and "month" in filters


def test_weather_keeps_flagged_values_and_unlisted_stations(spark):
    given = obs(spark, [("12345678901", D(2017, 1, 1), "TMAX", -15), ("12345678901", D(2017, 1, 1), "SNWD", 30),
                        ("12345678901", D(2017, 1, 2), "TOBS", 1)], flags={1})
    nowhere = spark.createDataFrame([], "station_id string, lat double, lon double, elev double, state string, name string")
    row, = publication.daily_weather(given, nowhere, spark.createDataFrame([], "country_code string, country_name string")).collect()
    assert (row.country_code, row.high_c, row.low_c, row.snow_depth_mm, row.flagged, row.name) == ("12", -1.5, None, 30, True, None)


@pytest.mark.parametrize("radius", [150.0, 900.0])
def test_maps_equal_a_comparison_of_all_stations_and_grid_points(spark, radius):
    rng = random.Random(5)
    # Around the 180th meridian and both poles, on a pole and on the meridian itself.
    places = {"P": (90.0, 0.0), "Q": (-89.9, 20.0), "M": (10.0, 180.0), "N": (10.0, -180.0)}
    places |= {f"S{i}": (rng.uniform(8, 12), rng.choice((-1, 1)) * rng.uniform(177, 180)) for i in range(8)}
    highs = {s: rng.randint(-300, 300) for s in places}
    got = maps.temperature_map(obs(spark, [(s, D(2017, 1, 1), "TMAX", v) for s, v in highs.items()]),
                               spark.createDataFrame([(s, *p) for s, p in places.items()], PLACES), radius).collect()
    expected = {}
    for lat in (y - 89.5 for y in range(180)):
        for lon in (x - 179.5 for x in range(360)):
            near = [(max(km((lat, lon), p), 1) ** -2, highs[s]) for s, p in places.items() if km((lat, lon), p) <= radius]
            if near:
                expected[lat, lon] = len(near), sum(w * v for w, v in near) / sum(w for w, _ in near) / 10
    assert {(r.lat, r.lon): r.n_stations for r in got} == {p: n for p, (n, _) in expected.items()}
    assert all(math.isclose(r.high_c, expected[r.lat, r.lon][1], abs_tol=1e-9) for r in got) and len(got) == len(expected)


@pytest.mark.parametrize("compact_every", [1, 50])
def test_each_broken_record_raises_one_alert(spark, tmp_path, compact_every):
    records, raised, landing = (str(tmp_path / d) for d in ("records", "alerts", "landing"))
    alerts.initialize_records(obs(spark, [("A", D(2016, 1, 1), "TMAX", 100), ("A", D(2016, 1, 1), "TMIN", 900)]), records)

    def deliver(file_name, day, *values):
        rows = [(file_name, 1, "header", at(day))]
        rows += [(file_name, n, f"{s},201701{d:02},TMAX,{v},,,S,", at(day)) for n, (s, d, v) in enumerate(values, 2)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)
        alerts.start_record_alerts(delivered_lines(spark, landing), records, raised, str(tmp_path / "checkpoint"),
                                   compact_every=compact_every).awaitTermination()

    deliver("f1", 1, ("A", 1, 90), ("A", 3, 120), ("A", 2, 120), ("B", 1, 50))
    # Received at the same time as the first file, but in a batch of its own.
    deliver("f2", 1, ("A", 4, 110), ("B", 2, 60))
    deliver("f1", 2, ("A", 1, 90), ("A", 3, 120), ("A", 2, 120), ("B", 1, 50))
    deliver("f3", 3, ("A", 5, 121), ("B", 3, 61))
    got = sorted((r.station_id, r.received_at.day, r.value, r.obs_date.day, r.previous_record) for r in alerts.record_alerts(spark, raised).collect())
    assert got == [("A", 1, 120, 2, 100), ("A", 3, 121, 5, 120), ("B", 3, 61, 3, 60)]
