"""Plans whose memory must not grow with a task's input or on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoframe.operators import readings
from meteoframe.operators.ranking import highest_per_group, on_record_days
from meteoframe.operators.readings import latest_readings
from meteoframe.operators.spatial import linked_cells, with_cells
from meteoframe.plans import inputs
from meteoframe.plans.bulletin import station_months
from meteoframe.plans.feed import merge_ranked, ranked_base
from meteoframe.plans.quality import with_reasons
from meteoframe.schemas import OBSERVATION_COLUMNS


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sorts_before_shuffling(df: DataFrame) -> bool:
    """Whether a task that reads the table sorts what it has read."""
    return "Sort" in plan(df).split("Exchange")[-1]


def test_linked_cells_broadcast_nothing(spark):
    points = spark.createDataFrame([("A", 1.0, 1.0), ("B", 1.0, 1.1)], "station_id string, lat double, lon double")
    links = linked_cells(with_cells(points, 25.0), 25.0)
    assert "Broadcast" not in plan(links) and links.count() == 1


def test_latest_readings_are_shuffled_before_they_are_sorted(spark, small_dir):
    assert not sorts_before_shuffling(latest_readings(inputs.observations(spark, small_dir)))


def test_merged_readings_are_shuffled_before_they_are_sorted(spark, small_dir):
    assert not sorts_before_shuffling(merge_ranked(ranked_base(inputs.observations(spark, small_dir))))


def test_checked_readings_are_shuffled_before_they_are_sorted(spark, small_dir):
    assert not sorts_before_shuffling(with_reasons(latest_readings(inputs.observations(spark, small_dir))))


def test_few_readings_are_left_to_rank_by_element(spark, small_dir):
    obs = inputs.observations(spark, small_dir)
    left = on_record_days(obs, ["element"])
    assert left.count() < obs.count() / 10
    highest = lambda df: sorted(highest_per_group(df, ["element"], OBSERVATION_COLUMNS).collect(), key=lambda r: r.element)
    assert highest(left) == highest(obs)


def test_large_tables_are_spread_over_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(readings, "TASK_READINGS", 500)
    obs = inputs.observations(spark, small_dir)
    least = obs.count() // 500
    current = latest_readings(obs)
    assert current.rdd.getNumPartitions() >= least
    assert with_reasons(current, obs.count()).rdd.getNumPartitions() >= least
    assert merge_ranked(ranked_base(obs), n_readings=obs.count()).rdd.getNumPartitions() >= least
    assert station_months(current).rdd.getNumPartitions() >= least


def test_first_day_of_the_largest_value_is_found(spark):
    rows = [("A", "2017-01-09", -5), ("A", "2017-01-03", -5), ("A", "2017-01-01", -6), ("B", "0001-01-02", 2**31 - 1), ("C", "9999-12-31", -2**31)]
    current = spark.createDataFrame(rows, "station_id string, obs_date string, value int").selectExpr(
        "station_id", "date(obs_date) AS obs_date", "'TMAX' AS element", "value")
    found = {r.station_id: (r.day, r.value) for r in station_months(current).selectExpr("*", "string(obs_date) AS day").collect()}
    assert found == {"A": ("2017-01-03", -5), "B": ("0001-01-02", 2**31 - 1), "C": ("9999-12-31", -2**31)}
