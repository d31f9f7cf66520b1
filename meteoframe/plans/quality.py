"""Quality control: set readings that can't be right apart from the clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.readings import latest_readings, spread
from meteoframe.plans import inputs
from meteoframe.schemas import OBSERVATION_COLUMNS, PRCP, TMAX, TMIN
from meteoframe.session import scratch_path

QUARANTINE_COLUMNS = ("seq", "reason", "station_id", "obs_date", "element", "value", "q_flag")

# The lowest and highest raw values that were ever measured on Earth, with a little room.
TEMPERATURE_RANGE = (-892, 567)
RAINFALL_RANGE = (0, 18250)
# A temperature this far (raw tenths) above or below both neighbouring days is a spike.
SPIKE = 250


def with_reasons(current: DataFrame, n_readings: int = 0) -> DataFrame:
    """Current readings (one per station, day and element) with `reasons`, all checks they fail.

    - flagged: the reading carries a quality flag;
    - range: a temperature or rainfall beyond what is possible;
    - inverted: the day's TMIN exceeds its TMAX; both readings fail;
    - spike: a TMAX or TMIN far above, or far below, those of the day before and the
      day after.  Without both there is no spike.

    Neighbours count even if they fail a check themselves.  `n_readings` says about how
    many readings there are, so that enough tasks share them.
    """
    value, element = F.col("value").cast("long"), F.col("element")
    is_temperature = element.isin(TMAX, TMIN)

    # Windows by station and element, or by station and day, are bounded by the calendar.
    # Both lie within a station, so one shuffle serves them.
    series = Window.partitionBy("station_id", "element").orderBy("obs_date")
    day = Window.partitionBy("station_id", "obs_date")
    from_before = F.when(F.lag("obs_date").over(series) == F.date_sub("obs_date", 1), value - F.lag("value").over(series))
    from_after = F.when(F.lead("obs_date").over(series) == F.date_add("obs_date", 1), value - F.lead("value").over(series))
    high, low = (F.max(F.when(element == e, value)).over(day) for e in (TMAX, TMIN))
    checks = {
        "flagged": F.col("q_flag").isNotNull(),
        "range": (is_temperature & ~value.between(*TEMPERATURE_RANGE)) | ((element == PRCP) & ~value.between(*RAINFALL_RANGE)),
        "inverted": is_temperature & (F.col("_low") > F.col("_high")),
        "spike": is_temperature & ((F.least("_from_before", "_from_after") >= SPIKE) | (F.greatest("_from_before", "_from_after") <= -SPIKE))
                 & F.col("_from_before").isNotNull() & F.col("_from_after").isNotNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for reason, failed in checks.items()]))
    return (
        spread(current, n_readings, "station_id").withColumns({"_from_before": from_before, "_from_after": from_after})
        .withColumns({"_high": high, "_low": low})
        .withColumn("reasons", reasons).drop("_from_before", "_from_after", "_high", "_low")
    )


def write_checked_readings(current: DataFrame, quarantine_path: str, clean_path: str, n_readings: int = 0) -> None:
    """Check current readings and write them as two tables: every reading lies in exactly one of them.

    The quarantine table has a row per reading and reason.  Both tables follow from
    the readings alone, so another run, into new folders, gives the same rows.
    """
    checked = with_reasons(current, n_readings).persist()
    quarantined = checked.where(F.size("reasons") > 0).withColumn("reason", F.explode("reasons"))
    quarantined.select(*QUARANTINE_COLUMNS).write.parquet(quarantine_path)
    checked.where(F.size("reasons") == 0).select(*OBSERVATION_COLUMNS).write.parquet(clean_path)
    checked.unpersist()


def quality_control_readings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every current reading; write `quarantine` and `clean` tables and return the quarantine.

    They go to `output_dir`, by default a new folder beside the checkpoints.
    """
    output = output_dir or scratch_path(spark, "quality-control")
    obs = inputs.observations(spark, tables_dir)
    write_checked_readings(latest_readings(obs), f"{output}/quarantine", f"{output}/clean", obs.count())
    return spark.read.parquet(f"{output}/quarantine")


QUALITY_CONTROL_READINGS_SQL = """
WITH current AS (
    SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY seq DESC) = 1
),
temperatures AS (SELECT * FROM current WHERE element IN ('TMAX', 'TMIN')),
failed AS (
    SELECT seq, 'flagged' AS reason FROM current WHERE q_flag IS NOT NULL
    UNION ALL
    SELECT seq, 'range' FROM temperatures WHERE value NOT BETWEEN -892 AND 567
    UNION ALL
    SELECT seq, 'range' FROM current WHERE element = 'PRCP' AND value NOT BETWEEN 0 AND 18250
    UNION ALL
    SELECT unnest([a.seq, b.seq]), 'inverted' FROM temperatures a JOIN temperatures b USING (station_id, obs_date)
    WHERE a.element = 'TMIN' AND b.element = 'TMAX' AND a.value > b.value
    UNION ALL
    SELECT t.seq, 'spike' FROM temperatures t
    JOIN temperatures b ON b.station_id = t.station_id AND b.element = t.element AND b.obs_date = t.obs_date - 1
    JOIN temperatures a ON a.station_id = t.station_id AND a.element = t.element AND a.obs_date = t.obs_date + 1
    WHERE (t.value - b.value >= 250 AND t.value - a.value >= 250) OR (b.value - t.value >= 250 AND a.value - t.value >= 250)
)
SELECT seq, reason, station_id, obs_date, element, value, q_flag FROM failed JOIN current USING (seq)"""
