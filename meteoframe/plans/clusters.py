"""Climate zones: stations clustered by their monthly temperature and rain profile."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.plans import inputs
from meteoframe.plans.climate import monthly_station_climate_of

MONTHS = list(range(1, 13))
PROFILE_MEASURES = ("tmax", "tmin", "prcp")


def climate_profiles(obs: DataFrame) -> DataFrame:
    """One row per station: mean high, mean low and mean monthly rain for each calendar month.

    Built from the monthly climate table (one row per station and month), so
    the pivot handles at most twelve values per station.  Every station is kept;
    `n_months` counts its months that have both a high and rain.
    """
    monthly = monthly_station_climate_of(obs).withColumn("m", F.month("month"))
    profile = monthly.groupBy("station_id").pivot("m", MONTHS).agg(
        F.avg("tmax_mean_c").alias("tmax"), F.avg("tmin_mean_c").alias("tmin"),
        F.avg("prcp_total_mm").alias("prcp"))
    both = F.col("tmax_mean_c").isNotNull() & F.col("prcp_total_mm").isNotNull()
    return profile.join(monthly.groupBy("station_id").agg(F.count_if(both).alias("n_months")), "station_id")


def fit_climate_zones(profiles: DataFrame, k: int = 6, seed: int = 11) -> PipelineModel:
    """Fit the zone model: fill missing months, standardise, k-means.

    Missing months are filled with the mean of that month over all stations, and
    months that no station has are left out;
    the distributed k-means|| initialisation and Lloyd iterations run in MLlib.
    The fitted model adds `features` and `zone` to a profiles DataFrame.
    """
    columns = [f"{m}_{measure}" for m in MONTHS for measure in PROFILE_MEASURES]
    known = profiles.agg(*[F.count(c).alias(c) for c in columns]).first()
    columns = [c for c in columns if known[c]]
    filled = [f"{c}_f" for c in columns]
    return Pipeline(stages=[
        Imputer(inputCols=columns, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone"),
    ]).fit(profiles)


def cluster_climates(obs: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """(station_id, zone, n_months): k-means zones over standardised monthly profiles.

    There can't be more zones than profiles that differ.  A station without any
    high, low or rain gets the zone of an average one, a lone station zone 0.
    """
    profiles = climate_profiles(obs).persist()
    distinct = profiles.drop("station_id", "n_months").distinct().count()
    if distinct < 2:
        return profiles.select("station_id", F.lit(0).alias("zone"), "n_months")
    model = fit_climate_zones(profiles, min(k, distinct), seed)
    return model.transform(profiles).select("station_id", F.col("zone").cast("int"), "n_months")


def climate_zone_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Stations clustered into k climate zones from monthly highs, lows and rain."""
    return cluster_climates(inputs.observations(spark, tables_dir), k)
