"""Laws that hold whatever the data, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from meteoframe.functions.units import tenths_to_celsius, tenths_to_fahrenheit
from meteoframe.operators.aggregates import correlate
from meteoframe.operators.graph import connected_components, with_smallest
from meteoframe.operators.joins import align_to_calendar, observations_with_station, pair_elements
from meteoframe.operators.readings import latest_readings
from meteoframe.operators.sets import reporting_stations, silent_stations
from meteoframe.plans import inputs, questions
from meteoframe.plans.proximity import proximity_groups


def test_reporting_plus_silent_is_everything_for_unique_ids(spark, medium_dir):
    stations = inputs.directory(spark, medium_dir)  # one row per id
    obs = inputs.observations(spark, medium_dir)
    assert reporting_stations(stations, obs).count() + silent_stations(stations, obs).count() == stations.count()


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    obs = inputs.observations(spark, medium_dir)
    a = sorted(latest_readings(obs).collect())
    b = sorted(latest_readings(obs.repartition(13, "seq")).collect())
    assert a == b


def test_swapping_elements_keeps_r(spark, medium_dir):
    obs = inputs.observations(spark, medium_dir)
    xy = {r.station_id: r.r for r in correlate(pair_elements(obs, "TMAX", "PRCP")).collect()}
    yx = {r.station_id: r.r for r in correlate(pair_elements(obs, "PRCP", "TMAX")).collect()}
    assert xy.keys() == yx.keys()
    for k in xy:
        if xy[k] is None:
            assert yx[k] is None
        else:
            assert xy[k] == pytest.approx(yx[k], abs=1e-9)
            assert -1.0 <= xy[k] <= 1.0


def test_constant_series_has_no_r(spark):
    # Made-up pairs: rain is always 0 at the first station.
    pairs = spark.createDataFrame([("A", 1, 0), ("A", 2, 0), ("A", 3, 0), ("B", 1, 1), ("B", 2, 3)],
                                  "station_id string, x_value int, y_value int")
    rows = {r.station_id: r for r in correlate(pairs).collect()}
    assert rows["A"].r is None and rows["A"].denominator == 0.0
    assert rows["B"].r == pytest.approx(1.0)


def test_calendar_rows_are_stations_times_days(spark, medium_dir):
    obs = inputs.observations(spark, medium_dir)
    ids = spark.createDataFrame([("NOT_A_STATION",), ("RBW00838171",)], "station_id string")
    rows = align_to_calendar(obs, ids, "TMAX", dt.date(2017, 2, 1), dt.date(2017, 2, 28)).collect()
    assert len(rows) == 2 * 28
    assert all(r.value is None for r in rows if r.station_id == "NOT_A_STATION")


def test_unit_conversions(spark):
    df = spark.createDataFrame([(239,), (-15,), (0,)], "v int")
    exact = [r[0] for r in df.select(tenths_to_celsius(F.col("v"))).collect()]
    whole = [r[0] for r in df.select(tenths_to_fahrenheit(F.col("v"), whole_celsius=True)).collect()]
    assert exact == [23.9, -1.5, 0.0]
    assert whole == [73.4, 30.2, 32.0]


def _python_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    questions.city_largest_warming, questions.temperature_rain_correlation,
    questions.station_temperature_series, questions.highest_temperature,
])
def test_plans_stay_in_the_jvm_and_scan_readings_once(spark, small_dir, job):
    plan = _python_plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("observations.parquet") == 1


def test_top_reading_is_a_distributed_top_one(spark, small_dir):
    plan = _python_plan(questions.highest_temperature(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def _brute_components(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n_nodes):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 60
    # A long path (deep component) plus random extra edges among the rest.
    edges = [(i, i + 1) for i in range(20)] + [(rng.randrange(21, n), rng.randrange(21, n)) for _ in range(30)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = _brute_components(n, edges)
    linked = {v for e in edges for v in e if e[0] != e[1]}
    assert got == {v: expected[v] for v in linked}


def test_edges_of_a_hub_stay_spread(spark):
    n = 40_000
    star = spark.range(1, n + 1, 1, 8).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
    ends = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
    sizes = [r["count"] for r in with_smallest(ends, n).where("u = 0").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n and max(sizes) <= n / 8
    labels = connected_components(star.select(F.col("u").alias("a"), F.col("v").alias("b")))
    assert labels.where("component = 0").count() == labels.count() == n + 1


def test_proximity_groups_match_brute_force(spark):
    # Made-up positions: a chain of stations 20 km apart along a meridian,
    # a tight cluster, a lone station, and a pair across the 180th meridian.
    rows = [(f"CH{i:09d}", 10.0 + i * 20.0 / 111.195, 30.0) for i in range(6)]
    rows += [(f"CL{i:09d}", -40.0 + i * 0.001, 100.0 + i * 0.001) for i in range(5)]
    rows += [("LONE0000000", 60.0, -20.0), ("DL000000001", 0.0, 179.95), ("DL000000002", 0.0, -179.95)]
    directory = spark.createDataFrame(rows, "station_id string, lat double, lon double")
    got = {r.station_id: (r.group_id, r.group_size) for r in proximity_groups(directory, 25.0).collect()}

    def km(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    index = {r[0]: i for i, r in enumerate(rows)}
    pairs = [(index[a[0]], index[b[0]]) for a, b in itertools.combinations(rows, 2) if km(a, b) <= 25.0]
    labels = _brute_components(len(rows), pairs)
    members = {}
    for i, r in enumerate(rows):
        members.setdefault(labels[i], []).append(r[0])
    expected = {sid: (min(m), len(m)) for m in members.values() for sid in m}
    assert got == expected
    assert got["CH000000005"] == ("CH000000000", 6)
    assert got["DL000000002"] == ("DL000000001", 2)


def test_busy_station_partition_is_split_when_not_broadcast(spark, medium_dir):
    """With broadcasting off, the join of readings to station details splits the
    partition of the station holding a tenth of all readings."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Spread the single stored file over many tasks, as a large table would be.
        obs = inputs.observations(spark, medium_dir).repartition(16)
        joined = observations_with_station(obs, inputs.directory(spark, medium_dir))
        rows = joined.collect()
        plan = _python_plan(joined)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    assert len(rows) == inputs.observations(spark, medium_dir).count()


def test_dense_area_groups_match_brute_force(spark):
    # Made-up positions: 300 stations packed into a few tens of kilometres, and
    # a sparse ring around them, so both certain and point-checked links occur.
    rng = random.Random(5)
    rows = [(f"DN{i:09d}", 45.0 + rng.uniform(0, 0.3), 7.0 + rng.uniform(0, 0.4)) for i in range(300)]
    rows += [(f"RG{i:09d}", 45.15 + 0.6 * math.sin(i / 3.0), 7.2 + 0.8 * math.cos(i / 3.0)) for i in range(20)]
    directory = spark.createDataFrame(rows, "station_id string, lat double, lon double")
    got = {r.station_id: (r.group_id, r.group_size) for r in proximity_groups(directory, 10.0).collect()}

    def km(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    pairs = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if km(rows[i], rows[j]) <= 10.0]
    labels = _brute_components(len(rows), pairs)
    members = {}
    for i, r in enumerate(rows):
        members.setdefault(labels[i], []).append(r[0])
    assert got == {sid: (min(m), len(m)) for m in members.values() for sid in m}


def test_small_station_table_is_broadcast_by_measured_size(spark, small_dir):
    joined = observations_with_station(inputs.observations(spark, small_dir), inputs.directory(spark, small_dir))
    joined.collect()
    plan = _python_plan(joined)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_daily_values_combine_map_side_in_a_hash_aggregate(spark, small_dir):
    from meteoframe.operators.readings import daily_values
    plan = _python_plan(daily_values(inputs.observations(spark, small_dir), ["TMAX"]))
    assert "HashAggregate" in plan and "partial_max_by" in plan
    assert "SortAggregate" not in plan


def test_filters_reach_the_parquet_scan(spark, small_dir):
    plan = _python_plan(questions.city_largest_warming(spark, small_dir))
    assert "PushedFilters: [IsNotNull(element), IsNotNull(obs_date), EqualTo(element,TMAX)" in plan
    assert "ReadSchema: struct<station_id:string,obs_date:date,element:string,value:int>" in plan


@pytest.mark.parametrize("job_name", ["station_inventory", "duplicate_readings", "quality_flag_summary"])
def test_report_aggregations_hash_and_never_sort(spark, small_dir, job_name):
    from meteoframe.plans import readings
    plan = _python_plan(getattr(readings, job_name)(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
