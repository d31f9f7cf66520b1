"""Learned models over the readings: quality-flag scoring and next-day highs.

Features are built with DataFrame aggregations and windows over each
station's daily series, and the models are Spark MLlib estimators, so both
training and scoring run as distributed jobs.  Examples dated before the
cut-off train; the rest are scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.joins import lookup_table
from meteoframe.operators.readings import daily_series, select_elements
from meteoframe.plans import inputs
from meteoframe.plans.params import MODEL_CUTOFF
from meteoframe.schemas import TMAX, TMIN

# -- Which temperature readings get a quality flag ---------------------------

FLAG_FEATURES = ("abs_z_month", "abs_z_station", "abs_jump", "range_gap", "n_same_key", "is_tmax", "abs_value")


def flag_features(obs: DataFrame) -> DataFrame:
    """Per TMAX/TMIN reading: how unusual its value is, never using any q_flag.

    - abs_z_month, abs_z_station: distance from the station's mean for that
      element and month (and over all months), in standard deviations;
    - abs_jump: distance from the mean of the neighbouring days' values;
    - range_gap: how far the day's high sits below its low (0 when consistent);
    - n_same_key: readings sharing the station, day and element;
    - is_tmax, abs_value.

    Everything but the reading's own value is gathered into one table keyed by
    station, element and day (bounded by the calendar, not by the number of
    readings), which is materialised and joined to the readings once.
    """
    temps = select_elements(obs, [TMAX, TMIN]).withColumn("month", F.month("obs_date"))
    v = F.col("value").cast("double")

    def z_stats(keys, suffix):
        return temps.groupBy(*keys).agg(
            F.avg(v).alias(f"mean_{suffix}"), F.stddev_pop(v).alias(f"std_{suffix}"))

    per_day = temps.groupBy("station_id", "element", "obs_date").agg(
        F.max_by("value", "seq").alias("day_value"), F.count("*").alias("n_same_key"))
    w = Window.partitionBy("station_id", "element").orderBy("obs_date")
    prev_v, next_v = F.lag("day_value").over(w), F.lead("day_value").over(w)
    day_range = Window.partitionBy("station_id", "obs_date")
    per_key = (
        per_day.select(
            "station_id", "element", "obs_date", "n_same_key",
            ((F.coalesce(prev_v, next_v) + F.coalesce(next_v, prev_v)) / F.lit(2.0)).alias("around"),
            F.max(F.when(F.col("element") == TMAX, F.col("day_value"))).over(day_range).alias("day_tmax"),
            F.max(F.when(F.col("element") == TMIN, F.col("day_value"))).over(day_range).alias("day_tmin"),
        )
        .withColumn("month", F.month("obs_date"))
        .join(z_stats(["station_id", "element", "month"], "m"), ["station_id", "element", "month"])
        .join(z_stats(["station_id", "element"], "s"), ["station_id", "element"])
    )

    def safe_z(mean, std):
        return F.coalesce(F.abs(v - F.col(mean)) / F.when(F.col(std) > 0, F.col(std)), F.lit(0.0))

    return (
        temps.drop("month").join(lookup_table(per_key), ["station_id", "element", "obs_date"])
        .select(
            "seq", "obs_date", "q_flag",
            safe_z("mean_m", "std_m").alias("abs_z_month"),
            safe_z("mean_s", "std_s").alias("abs_z_station"),
            F.coalesce(F.abs(v - F.col("around")), F.lit(0.0)).alias("abs_jump"),
            F.coalesce(F.greatest(F.col("day_tmin") - F.col("day_tmax"), F.lit(0)), F.lit(0)).cast("double")
            .alias("range_gap"),
            F.col("n_same_key").cast("double"),
            (F.col("element") == TMAX).cast("double").alias("is_tmax"),
            F.abs(v).alias("abs_value"),
        )
    )


def score_quality_flags(obs: DataFrame, cutoff: dt.date = MODEL_CUTOFF, reg_param: float = 0.1) -> DataFrame:
    """(seq, p_flag) for every TMAX/TMIN reading dated on or after the cut-off.

    A regularised logistic regression over standardised features learns from
    the earlier readings whether a reading carries a quality flag.  Flags are
    rare, and the penalty keeps the few flagged training rows from being
    memorised, so the scores rank held-out readings well at any data size.
    """
    examples = flag_features(obs).withColumn("label", F.col("q_flag").isNotNull().cast("double"))
    train = examples.where(F.col("obs_date") < F.lit(cutoff))
    test = examples.where(F.col("obs_date") >= F.lit(cutoff)).drop("label", "q_flag")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FLAG_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(regParam=reg_param),
    ]).fit(train)
    return model.transform(test).select("seq", vector_to_array("probability")[1].alias("p_flag"))


def quality_flag_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores held-out temperature readings by how likely they are to carry a quality flag."""
    return score_quality_flags(inputs.observations(spark, tables_dir))


# -- Next-day daily high -----------------------------------------------------

FORECAST_FEATURES = ("d_mean3", "d_mean7", "d_mean30", "d_tmin", "d_prev", "season_sin", "season_cos",
                     "lat_season")


def forecast_examples(obs: DataFrame, directory: DataFrame | None = None) -> DataFrame:
    """(station_id, obs_date = d+1, label, persistence, features) for days d with a next-day high.

    Every feature uses readings dated d or earlier (or the calendar of d+1 and
    the station's latitude): trailing means of the daily high, the day's low
    and the previous high, all as differences from the day's high.
    """
    highs = daily_series(obs, TMAX, value_name="tmax")
    lows = daily_series(obs, TMIN, value_name="tmin")
    days = highs.join(lows, ["station_id", "obs_date"], "left")
    order = F.unix_date("obs_date")
    w = Window.partitionBy("station_id").orderBy(order)

    def trailing(n):
        return F.avg("tmax").over(w.rangeBetween(-(n - 1), 0))

    feats = days.select(
        "station_id", "obs_date", F.col("tmax").cast("double").alias("tmax"),
        F.lead("tmax").over(w).cast("double").alias("next_tmax"),
        F.lead("obs_date").over(w).alias("next_date"),
        trailing(3).alias("mean3"), trailing(7).alias("mean7"), trailing(30).alias("mean30"),
        F.col("tmin").cast("double").alias("tmin"),
        F.lag("tmax").over(w).cast("double").alias("prev"),
    ).where(F.datediff("next_date", "obs_date") == 1)
    if directory is not None:
        feats = feats.join(directory.select("station_id", "lat"), "station_id", "left")
    else:
        feats = feats.withColumn("lat", F.lit(None).cast("double"))
    angle = F.lit(2.0 * 3.141592653589793 / 365.25) * F.dayofyear("next_date")
    t = F.col("tmax")
    return feats.select(
        "station_id", F.col("next_date").alias("obs_date"), F.col("next_tmax").alias("label"),
        t.alias("persistence"),
        (F.col("mean3") - t).alias("d_mean3"),
        (F.col("mean7") - t).alias("d_mean7"),
        (F.col("mean30") - t).alias("d_mean30"),
        F.coalesce(F.col("tmin") - t, F.lit(0.0)).alias("d_tmin"),
        F.coalesce(F.col("prev") - t, F.lit(0.0)).alias("d_prev"),
        F.sin(angle).alias("season_sin"),
        F.cos(angle).alias("season_cos"),
        (F.sin(angle) * F.coalesce(F.col("lat"), F.lit(0.0)) / F.lit(90.0)).alias("lat_season"),
    )


def forecast_next_day_tmax(obs: DataFrame, directory: DataFrame | None = None,
                           cutoff: dt.date = MODEL_CUTOFF) -> DataFrame:
    """(station_id, obs_date, predicted): the next-day high for every test day.

    A linear model learns the change from today's high, so a model with no
    skill falls back to persistence.  Examples whose next day is before the
    cut-off train.
    """
    examples = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        forecast_examples(obs, directory).withColumn("delta", F.col("label") - F.col("persistence")))
    train = examples.where(F.col("obs_date") < F.lit(cutoff))
    test = examples.where(F.col("obs_date") >= F.lit(cutoff))
    model = LinearRegression(featuresCol="features", labelCol="delta", regParam=0.01).fit(train)
    return model.transform(test).select(
        "station_id", "obs_date", (F.col("persistence") + F.col("prediction")).alias("predicted"))


def next_day_tmax_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts each station's next-day high (raw tenths) for days on or after the cut-off."""
    return forecast_next_day_tmax(inputs.observations(spark, tables_dir), inputs.directory(spark, tables_dir))
