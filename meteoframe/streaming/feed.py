"""Continuous ingestion of delivered observation files with Structured Streaming.

Deliveries land as files in a folder (each file holds rows of file_name,
line_no, line and received_at); Spark's file source picks them up oldest
first.  Three long-running jobs are built on that stream:

- `start_feed_ingestion` parses and validates every line once and appends
  valid readings to a readings table and invalid lines to a quarantine table;
- `start_daily_element_counts` keeps running counts of arriving readings per
  day and element, on time or late, counting each line's earliest delivery;
- `start_latest_readings` adds each batch's latest readings to an observations
  table that keeps one reading per station, day and element when it is read.

The last two keep batch tables (see `streaming.tables`): every so many batches
they are compacted, so that a read doesn't grow with the age of the job.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped.  Each micro-batch writes its output under a folder named for
its batch id with overwrite semantics, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it: every line lands
exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoframe.operators.readings import latest_readings
from meteoframe.plans.feed import MERGED_COLUMNS, merge_ranked, ranked_base, ranked_feed
from meteoframe.schemas import OBS_LINES_SCHEMA
from meteoframe.sources.observation_lines import (
    DELIVERY_KEY, FEED_COLUMNS, QUARANTINE_COLUMNS, classify_lines, collapse_copies, utc_date,
)
from meteoframe.streaming.tables import COMPACT_EVERY, batch_path, compact, read_batches


def delivered_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered lines as a stream, oldest files first, with a fixed schema."""
    reader = spark.readStream.schema(OBS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_batches(frame: DataFrame, handler, checkpoint_path: str, output_mode: str, available_now: bool,
                  name: str) -> StreamingQuery:
    """Start a query that hands each micro-batch to `handler`: all that has landed, or for good once a minute."""
    writer = (
        frame.writeStream.queryName(name).outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path).foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- Ingest each line once ----------------------------------------------------

def start_feed_ingestion(lines: DataFrame, readings_path: str, quarantine_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Parse and validate each delivered line once; append readings and quarantined lines.

    A delivery logged twice carries the same receipt time, so copies are
    dropped by a streaming de-duplication on (file_name, line_no, received_at).
    Its state keeps the key of every line for good, since a delivery may land
    however late, and none may be lost or counted twice.
    """
    fresh = (
        lines.dropDuplicates(list(DELIVERY_KEY))
        .where(F.col("line_no") != 1)
    )
    checked = classify_lines(fresh)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNull()).select(*FEED_COLUMNS).write.mode("overwrite").parquet(
            batch_path(readings_path, batch_id))
        batch.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
            batch_path(quarantine_path, batch_id))
        batch.unpersist()

    return start_batches(checked, write_batch, checkpoint_path, "append", available_now, "feed_ingestion")


def ingested_readings(spark: SparkSession, readings_path: str) -> DataFrame:
    """Every reading the ingestion job has committed, one row per valid line and delivery."""
    return spark.read.parquet(readings_path).select(*FEED_COLUMNS)


def quarantined_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS)


# -- Running counts per day and element --------------------------------------

LINE_LOG_SCHEMA = ("file_name string, line_no int, received_at timestamp, is_valid boolean, obs_date date, element string, "
                   "station_id string")
COUNTS_SCHEMA = "obs_date date, element string, station_id string, n_on_time long, n_late long"


def start_daily_element_counts(lines: DataFrame, log_path: str, counts_path: str, checkpoint_path: str, on_time_days: int = 2,
                               available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep running counts of readings per day, element and station, each line counted as first delivered.

    A valid line is on time when the UTC date it was received is at most
    `on_time_days` after its reading date.  Every batch compares its lines with
    the log of earliest deliveries at `log_path`, adds those that are new or
    earlier than known to it, and writes only the differences they make to the
    counts at `counts_path`: one more where a line now counts, one less where it
    was counted before.  The log is only read for the range of file names in the
    batch.  A batch replayed after a failure looks at the batches before it alone
    and replaces its own output, so nothing is counted twice.
    """
    spark = lines.sparkSession
    # So that there is a table to read before the first batch.
    spark.createDataFrame([], LINE_LOG_SCHEMA).write.mode("ignore").parquet(batch_path(log_path, -1))
    spark.createDataFrame([], COUNTS_SCHEMA).write.mode("ignore").parquet(batch_path(counts_path, -1))
    details = ["received_at", "is_valid", "obs_date", "element", "station_id"]
    checked = classify_lines(lines.where(F.col("line_no") != 1)).select(
        "file_name", "line_no", F.struct("received_at", F.col("reason").isNull().alias("is_valid"), *details[2:]).alias("now"))

    def count(sign: int, column: str) -> Column:
        on_time = utc_date(F.col(f"{column}.received_at")) <= F.date_add(F.col(f"{column}.obs_date"), on_time_days)
        return F.when(F.col(f"{column}.is_valid"), F.struct(
            *[F.col(f"{column}.{c}").alias(c) for c in details[2:]],
            F.when(on_time, sign).otherwise(0).alias("on_time"), F.when(on_time, 0).otherwise(sign).alias("late")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy("file_name", "line_no").agg(F.min("now").alias("now")).persist()
        first, last = arrived.agg(F.min("file_name"), F.max("file_name")).first()
        log = spark.read.schema(f"{LINE_LOG_SCHEMA}, batch_id long").parquet(log_path)
        known = log.where((F.col("batch_id") < batch_id) & F.col("file_name").between(F.lit(first), F.lit(last)))
        before = known.groupBy("file_name", "line_no").agg(F.min(F.struct(*details)).alias("before"))
        changed = arrived.join(before, ["file_name", "line_no"], "left").where("before is null or now < before").persist()
        # Sorted by name, so that the next look at the log can skip most of it.
        changed.select("file_name", "line_no", "now.*").sortWithinPartitions("file_name").write.mode("overwrite").parquet(
            batch_path(log_path, batch_id))
        differences = changed.select(F.explode(F.array_compact(F.array(count(1, "now"), count(-1, "before")))).alias("d"))
        differences.groupBy("d.obs_date", "d.element", "d.station_id").agg(
            F.sum("d.on_time").alias("n_on_time"), F.sum("d.late").alias("n_late")).write.mode("overwrite").parquet(
            batch_path(counts_path, batch_id))
        changed.unpersist()
        arrived.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact(spark, counts_path, COUNTS_SCHEMA, batch_id, _summed)

    return start_batches(checked, write_batch, checkpoint_path, "append", available_now, "daily_element_counts")


def _summed(counts: DataFrame) -> DataFrame:
    """The running counts by station from their differences."""
    totals = counts.groupBy("obs_date", "element", "station_id").agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"))
    return totals.where("n_on_time != 0 or n_late != 0")


def daily_element_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """(obs_date, element, n_on_time, n_late, n_stations) over every counted line.

    n_stations counts distinct stations among on-time lines.  Only the stored
    counts are read, not the lines.
    """
    return _summed(read_batches(spark, counts_path, COUNTS_SCHEMA)).groupBy("obs_date", "element").agg(
        F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"), F.count_if(F.col("n_on_time") > 0).alias("n_stations"))


# -- Merge deliveries into the observations table ----------------------------

def initialize_observation_table(observations: DataFrame, table_path: str) -> None:
    """Write the starting observations table: one ranked row per key.

    Ranks are added after the shuffle, which so moves no more than the readings.
    """
    ranked_base(latest_readings(observations)).write.mode("overwrite").parquet(batch_path(table_path, -1))


def start_latest_readings(lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Add the latest reading per key of every micro-batch to the observations table.

    A batch writes its winners to a folder of its own and touches no other, so a
    job that dies in mid-write loses nothing: the batch is replayed and replaces
    its own folder.  `current_observations` merges the folders.  Because the merge
    is a maximum over ranks, a delivery logged twice changes nothing.  Every
    `compact_every` batches, all batches so far are merged into a snapshot.
    """
    spark = lines.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        feed = classify_lines(collapse_copies(batch.where(F.col("line_no") != 1)))
        merged = merge_ranked(ranked_feed(feed.where(F.col("reason").isNull())))
        merged.write.mode("overwrite").parquet(batch_path(table_path, batch_id))
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table_path, merged.schema, batch_id, _merged)

    return start_batches(lines, merge_batch, checkpoint_path, "append", available_now, "latest_readings")


def _merged(stored: DataFrame) -> DataFrame:
    return merge_ranked(stored, n_readings=stored.count())


def current_observations(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged observations table: one reading per key and where it came from."""
    schema = spark.read.parquet(table_path).drop("batch_id").schema
    return _merged(read_batches(spark, table_path, schema)).select(*MERGED_COLUMNS)
