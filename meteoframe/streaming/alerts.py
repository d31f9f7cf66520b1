"""Alerts for broken records, raised while deliveries of readings arrive.

The job keeps two tables.  The records table has, per station and element, the
largest value of the latest receipt and the largest of all earlier ones.  The
alerts table is only ever appended to.  Both are written batch by batch, and a
batch looks at the batches before it alone, so one that is replayed after a
failure replaces its own output with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoframe.schemas import PRCP, TMAX
from meteoframe.sources.observation_lines import classify_lines
from meteoframe.streaming.feed import start_batches
from meteoframe.streaming.tables import COMPACT_EVERY, batch_path, compact, read_batches

SERIES = ("station_id", "element")
RECORDS_SCHEMA = "station_id string, element string, received_at timestamp, value int"
ALERTS_SCHEMA = "station_id string, element string, received_at timestamp, value int, obs_date date, previous_record int"

#: Receipt time of the readings that were there before the first delivery.
_BEFORE_ALL = dt.datetime(1, 1, 2)


def initialize_records(observations: DataFrame, records_path: str) -> None:
    """Write the records of the readings that are there before the job first starts."""
    known = observations.where(F.col("element").isin(TMAX, PRCP)).groupBy(*SERIES).agg(F.max("value").alias("value"))
    known.select(*SERIES, F.lit(_BEFORE_ALL).alias("received_at"), "value").write.mode("overwrite").parquet(batch_path(records_path, -1))


def _latest_and_before(records: DataFrame) -> DataFrame:
    """At most two rows per station and element: the record at its latest receipt, and the one before."""
    latest = F.max("received_at").over(Window.partitionBy(*SERIES))
    return (records.withColumn("is_latest", F.col("received_at") == latest).groupBy(*SERIES, "is_latest")
            .agg(F.max("received_at").alias("received_at"), F.max("value").alias("value")).drop("is_latest"))


def start_record_alerts(lines: DataFrame, records_path: str, alerts_path: str, checkpoint_path: str, available_now: bool = True,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Append an alert for each arriving daily high or rainfall above its station's record.

    The record is the largest value received before, even if that reading was
    corrected since; a station's first value breaks none.  Deliveries must arrive in
    the order of their receipt times.  Those received at one time may be spread over
    batches: they are all measured by the record before that time.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], ALERTS_SCHEMA).write.mode("ignore").parquet(batch_path(alerts_path, -1))
    valid = classify_lines(lines.where(F.col("line_no") != 1)).where(F.col("reason").isNull() & F.col("element").isin(TMAX, PRCP))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Before anything else, so that the snapshot never holds a batch that may be replayed.
        if batch_id and batch_id % compact_every == 0:
            compact(spark, records_path, RECORDS_SCHEMA, batch_id - 1, _latest_and_before)
        highest = F.max_by("obs_date", F.struct("value", -F.unix_date("obs_date")))
        arrived = batch.groupBy(*SERIES, "received_at").agg(F.max("value").alias("value"), highest.alias("obs_date")).persist()
        known = read_batches(spark, records_path, RECORDS_SCHEMA, batch_id - 1).join(
            arrived.select(*SERIES).distinct(), list(SERIES), "left_semi")
        earlier = Window.partitionBy(*SERIES).orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
        compared = known.withColumn("obs_date", F.lit(None).cast("date")).unionByName(arrived).withColumn(
            "previous_record", F.max("value").over(earlier))
        alerts = compared.where(F.col("obs_date").isNotNull() & (F.col("value") > F.col("previous_record")))
        alerts.select(*SERIES, "received_at", "value", "obs_date", "previous_record").write.mode("overwrite").parquet(
            batch_path(alerts_path, batch_id))
        _latest_and_before(arrived.drop("obs_date")).write.mode("overwrite").parquet(batch_path(records_path, batch_id))
        arrived.unpersist()

    return start_batches(valid, write_batch, checkpoint_path, "append", available_now, "record_alerts")


def record_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts, one per station, element and receipt time.

    Where files received at one time were spread over batches, the highest value
    counts, and the earliest date that had it.
    """
    appended = spark.read.schema(ALERTS_SCHEMA).parquet(alerts_path)
    best = F.max_by(F.struct("value", "obs_date", "previous_record"), F.struct("value", -F.unix_date("obs_date")))
    return appended.groupBy(*SERIES, "received_at").agg(best.alias("alert")).select(*SERIES, "received_at", "alert.*")
