"""Grouped aggregations over readings.

All of these are plain `groupBy().agg()` calls with built-in aggregate
functions, so Spark combines partial results map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.operators.readings import DateLike, as_list, select_elements, select_period


def daily_mean(obs: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Mean value per group and day; a station that reports twice counts twice.

    Output: *by, obs_date, mean_value (double), n_readings.
    """
    return obs.groupBy(*by, "obs_date").agg(
        F.avg(F.col(value).cast("double")).alias("mean_value"),
        F.count("*").alias("n_readings"),
    )


def stations_with_coverage(obs: DataFrame, elements: str | Iterable[str], min_count: int = 365,
                           start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Stations with at least `min_count` rows of every listed element (rows, not days).

    Output: station_id, n_min (the smallest per-element count), and one
    n_<element> column per element (numbered where elements differ only in case).
    """
    elements = as_list(elements)
    if not elements:
        raise ValueError("elements must not be empty")
    picked = select_period(select_elements(obs, elements), start, end)
    # Columns differ in more than case; elements may not.
    names: list[str] = []
    for i, e in enumerate(elements):
        name = f"n_{e.lower()}"
        names.append(f"{name}_{i + 1}" if name in names else name)
    counts = picked.groupBy("station_id").agg(
        *[F.count_if(F.col("element") == e).alias(n) for e, n in zip(elements, names)])
    n_min = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    return counts.withColumn("n_min", n_min).where(F.col("n_min") >= min_count).select(
        "station_id", "n_min", *names)


def correlate(pairs: DataFrame, by: Sequence[str] = ("station_id",),
              x: str = "x_value", y: str = "y_value") -> DataFrame:
    """Pearson correlation of paired values per group.

    numerator = sum((x - mean x)(y - mean y)); denominator = sqrt(sum((x - mean
    x)^2) * sum((y - mean y)^2)); r is null when the denominator is 0, which is
    the case of a constant series (e.g. a station where it never rained).
    Spark's population moments are computed with a numerically stable update,
    not from raw sums of squares.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.count("*")
    agg = pairs.groupBy(*by).agg(
        n.alias("n"),
        (n * F.covar_pop(xd, yd)).alias("numerator"),
        (n * F.stddev_pop(xd) * F.stddev_pop(yd)).alias("denominator"),
    )
    # Rounding can push |r| a hair past 1 for perfectly linear pairs.  The clamp
    # sits inside the `when` because least/greatest skip nulls.
    ratio = F.col("numerator") / F.col("denominator")
    r = F.when(F.col("denominator") != 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return agg.withColumn("r", r)


def pivot_series(series: DataFrame, station_ids: Sequence[str], column: str,
                 index: str = "day_index") -> DataFrame:
    """One row per index value and one column per station, for side-by-side plots.

    The station ids are passed explicitly so Spark needs no extra job to find
    the pivot values.
    """
    return (
        series.groupBy(index).pivot("station_id", list(station_ids)).agg(F.max(column))
        .orderBy(index)
    )


def station_inventory(obs: DataFrame) -> DataFrame:
    """Per station and element: first and last day, readings, distinct days, flagged rows.

    Two plain aggregations: readings are first counted per station, element and
    day (a busy station's repeats collapse map-side), then the days are rolled
    up, so the distinct day count needs no separate distinct aggregation.
    """
    days = obs.groupBy("station_id", "element", "obs_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("q_flag").isNotNull()).alias("flagged"))
    return days.groupBy("station_id", "element").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sum("n").alias("n_readings"),
        F.count("*").alias("n_days"),
        F.sum("flagged").alias("n_flagged"),
    )


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Keys (station, day, element) with two or more rows and how far their values disagree.

    Rows are first counted per key and value, then rolled up per key: the
    number of distinct values is the number of value rows, and the last value
    is the one whose latest row has the highest seq.
    """
    per_value = obs.groupBy("station_id", "obs_date", "element", "value").agg(
        F.count("*").alias("n"), F.max("seq").alias("last_seq"))
    return (
        per_value.groupBy("station_id", "obs_date", "element")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max_by("value", "last_seq").alias("last_value"),
        )
        .where(F.col("n_rows") >= 2)
    )


def quality_flag_summary(obs: DataFrame) -> DataFrame:
    """Readings and distinct stations per element and quality flag; null is its own group."""
    per_station = obs.groupBy("element", "q_flag", "station_id").agg(F.count("*").alias("n"))
    return per_station.groupBy("element", "q_flag").agg(
        F.sum("n").alias("n_readings"),
        F.count("*").alias("n_stations"),
    )


def approx_daily_reporting_stations(obs: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per day: an estimate of the distinct reporting stations and the exact reading count.

    HyperLogLog sketches are merged map-side, so the estimate needs no shuffle of
    station ids.  With 2^14 registers the error stays well under 5 percent, and small
    counts are nearly exact.
    """
    return obs.groupBy("obs_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", sketch_bits)).alias("n_stations_approx"),
        F.count("*").alias("n_readings"),
    )
