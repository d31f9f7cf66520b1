"""Reading delivered text files from storage as numbered lines.

The parsers in this package work on tables of (file_name, line_no, line,
received_at).  This module builds such a table straight from files on disk or
object storage, so raw deliveries (observation CSVs, the fixed-width station
and country lists, city summaries) need no conversion step.

Spark splits large files into blocks that are read in parallel, and a text
line carries no number.  Lines are numbered without reading any file in a
single task: every row keeps its split (file and block start) and an id that
increases along the split; the lines of each split are counted, a running sum
over the splits of a file gives each split's first line number, and a line's
number is that offset plus its position in the split.  Only the per-split
counts (one row per split) are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.sources.country_list import read_country_list
from meteoframe.sources.daily_summaries import read_daily_summaries
from meteoframe.sources.observation_lines import TIME_FIELD, read_observation_lines
from meteoframe.sources.station_list import read_station_list


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """(file_name, line_no, line, received_at) for every line of every file under `path`.

    line_no is 1-based within each file.  received_at is the file's
    modification time, the moment it was delivered.  Line ends may be \\n,
    \\r\\n or \\r.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("n_lines"))
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "block_start", "first_row_id",
        F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("lines_before"),
    )
    return (
        raw.join(offsets, ["file_name", "block_start"])
        .select(
            "file_name",
            (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).cast("int").alias("line_no"),
            "line",
            "received_at",
        )
    )


def read_plain_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line) for every line under `path`, for layouts that need no line numbers."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select(F.col("value").alias("line"))


def read_observation_files(spark: SparkSession, path: str, header: bool = True, time_field: int = TIME_FIELD) -> DataFrame:
    """Typed readings from delivered observation CSV files (each file one delivery).

    `header` says whether their first lines are headers, `time_field` in which
    field (from 0) they hold the observation time.
    """
    return read_observation_lines(read_text_lines(spark, path), header, time_field)


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed station rows from fixed-width station list files."""
    return read_station_list(read_plain_lines(spark, path))


def read_country_file(spark: SparkSession, path: str) -> DataFrame:
    """Country codes and names from fixed-width country list files."""
    return read_country_list(read_plain_lines(spark, path))


def read_summary_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed daily rows from city daily-summary CSV files, preambles skipped per file."""
    return read_daily_summaries(read_text_lines(spark, path))
