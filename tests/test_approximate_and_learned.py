"""Jobs whose answers are approximate or learned, checked against exact
computations and held-out quality bars."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meteoframe.plans import clusters, inputs, models, readings, regions
from tests.conftest import duck_over


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_daily_reporting_estimate_within_five_percent(spark, small_dir, odd_dir, folder):
    tables = small_dir if folder == "small" else odd_dir
    got = {r.obs_date: r for r in readings.approx_daily_reporting_stations(spark, tables).collect()}
    exact = duck_over(tables).execute(
        "SELECT obs_date, count(DISTINCT station_id), count(*) FROM observations GROUP BY obs_date").fetchall()
    assert len(got) == len(exact)
    for day, n_ids, n_rows in exact:
        assert abs(got[day].n_stations_approx - n_ids) <= 0.05 * n_ids
        assert got[day].n_readings == n_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_state_quantiles_within_one_percent_of_rank(spark, small_dir, odd_dir, folder):
    tables = small_dir if folder == "small" else odd_dir
    got = {r.state: r for r in regions.approx_tmax_quantiles_by_state(spark, tables).collect()}
    sql = """WITH """ + regions.STATIONS_SQL_CTES + """
        SELECT d.state, list(o.value ORDER BY o.value) FROM observations o JOIN directory d USING (station_id)
        WHERE o.element = 'TMAX' AND d.state IS NOT NULL GROUP BY d.state"""
    exact = duck_over(tables).execute(sql).fetchall()
    assert set(got) == {s for s, _ in exact}
    for state, values in exact:
        n = len(values)
        assert got[state].n == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = getattr(got[state], name)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (state, name)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_quality_flag_scores_rank_flagged_readings_first(spark, small_dir, medium_dir, folder):
    tables = small_dir if folder == "small" else medium_dir
    scores = models.quality_flag_model(spark, tables)
    obs = inputs.observations(spark, tables)
    labels = obs.select("seq", F.col("q_flag").isNotNull().cast("double").alias("label"))
    test_rows = obs.where(F.col("element").isin("TMAX", "TMIN") & (F.col("obs_date") >= "2017-10-01")).count()
    scored = scores.join(labels, "seq")
    assert scores.count() == test_rows
    assert scored.where((F.col("p_flag") < 0) | (F.col("p_flag") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_flag", labelCol="label").evaluate(scored)
    assert auc >= 0.80


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_next_day_forecast_beats_persistence(spark, small_dir, medium_dir, folder):
    tables = small_dir if folder == "small" else medium_dir
    predicted = models.next_day_tmax_model(spark, tables)
    examples = models.forecast_examples(inputs.observations(spark, tables)).select(
        "station_id", "obs_date", "label", "persistence")
    joined = predicted.join(examples, ["station_id", "obs_date"])
    assert joined.count() == predicted.count() == examples.where(F.col("obs_date") >= "2017-10-01").count()
    row = joined.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("persistence") - F.col("label")) ** 2)).alias("persistence")).collect()[0]
    assert row.model <= 0.95 * row.persistence


def test_forecast_features_use_no_future_readings(spark):
    # Made-up series: a single station whose highs climb by 10 a day.
    rows = [("AB000000001", f"2017-01-{d:02d}", "TMAX", 100 + 10 * d, None, None, None, None, d) for d in range(1, 11)]
    obs = spark.createDataFrame(rows, "station_id string, obs_date string, element string, value int, m_flag string, "
                                      "q_flag string, s_flag string, obs_time int, seq long").withColumn(
        "obs_date", F.to_date("obs_date"))
    ex = {r.obs_date.day: r for r in models.forecast_examples(obs).collect()}
    # The example for day 5 is built from day 4: its 3-day mean is days 2..4.
    assert ex[5].persistence == 140.0
    assert ex[5].d_mean3 == pytest.approx(130.0 - 140.0)
    assert ex[5].label == 150.0


def test_climate_zones_cover_stations_with_profiles(spark, small_dir):
    zones = clusters.climate_zone_clusters(spark, small_dir, k=3).collect()
    profiles = clusters.climate_profiles(inputs.observations(spark, small_dir)).count()
    assert len(zones) == profiles
    assert {z.zone for z in zones} <= {0, 1, 2}
    assert not any(math.isnan(float(z.zone)) for z in zones)


def test_climate_zones_separate_profiles(spark, medium_dir):
    from pyspark.ml.evaluation import ClusteringEvaluator
    profiles = clusters.climate_profiles(inputs.observations(spark, medium_dir))
    zoned = clusters.fit_climate_zones(profiles, 6).transform(profiles)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="zone").evaluate(zoned)
    assert silhouette > 0.15


def test_climate_zones_with_fewer_stations_than_zones(spark, small_dir):
    zones = clusters.climate_zone_clusters(spark, small_dir, k=50).collect()
    assert len(zones) == clusters.climate_profiles(inputs.observations(spark, small_dir)).count()
