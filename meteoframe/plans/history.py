"""Versions of every reading as deliveries correct it, and the table as it stood at any time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.readings import KEY, latest_readings
from meteoframe.plans import inputs
from meteoframe.plans.feed import CHECKED_LINES_SQL_CTES, write_table
from meteoframe.schemas import READING_COLUMNS
from meteoframe.session import scratch_path

PAYLOAD = tuple(c for c in READING_COLUMNS if c not in KEY)


def versions_of(base: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per version of each (station_id, obs_date, element), numbered from 1.

    The base reading with the highest seq comes first, known since ever
    (`known_from` null).  Each receipt time of the feed then brings one candidate,
    by the greatest file name and the highest line in it.  A candidate that
    changes nothing makes no version.  A version holds until the next one's
    `known_from`, which is its `known_to`; the current one has null there.

    Candidates are picked before the windows run, so a key costs as many rows as
    it has deliveries, however often its lines are repeated.
    """
    payload = F.struct(*PAYLOAD)
    delivered = (
        feed.groupBy(*KEY, "received_at").agg(F.max_by(payload, F.struct("file_name", "line_no")).alias("reading"))
        .select(*KEY, "reading", F.col("received_at").alias("known_from")))
    known = latest_readings(base).select(*KEY, payload.alias("reading"), F.lit(None).cast("timestamp").alias("known_from"))
    in_order = Window.partitionBy(*KEY).orderBy(F.col("known_from").asc_nulls_first())
    return (
        known.unionByName(delivered)
        .withColumn("before", F.lag("reading").over(in_order))
        .where(~F.col("reading").eqNullSafe(F.col("before")))
        .select(*KEY, F.row_number().over(in_order).alias("version"), *[f"reading.{c}" for c in PAYLOAD],
                "known_from", F.lead("known_from").over(in_order).alias("known_to")))


def readings_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The observations as they stood at a moment: at most one reading per station, day and element."""
    started = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(moment))
    ended = F.coalesce(F.col("known_to") <= F.lit(moment), F.lit(False))
    return history.where(started & ~ended).select(*READING_COLUMNS)


def reading_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every version of each reading, from the observations and the whole feed, as a table and return it.

    The table goes to `path`, by default a new folder beside the checkpoints.
    """
    history = versions_of(inputs.observations(spark, tables_dir), inputs.feed(spark, tables_dir))
    return write_table(history, path or scratch_path(spark, "reading-history"))


READING_HISTORY_SQL = "WITH " + CHECKED_LINES_SQL_CTES + """,
candidates AS (
    SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, NULL::TIMESTAMPTZ AS known_from
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY seq DESC) = 1
    UNION ALL
    SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, received_at
    FROM checked WHERE line_no <> 1 AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element, received_at
                               ORDER BY file_name DESC, line_no DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER w = 1
              OR value IS DISTINCT FROM lag(value) OVER w OR m_flag IS DISTINCT FROM lag(m_flag) OVER w
              OR q_flag IS DISTINCT FROM lag(q_flag) OVER w OR s_flag IS DISTINCT FROM lag(s_flag) OVER w
              OR obs_time IS DISTINCT FROM lag(obs_time) OVER w AS is_new
    FROM candidates
    WINDOW w AS (PARTITION BY station_id, obs_date, element ORDER BY known_from NULLS FIRST)
)
SELECT station_id, obs_date, element, CAST(row_number() OVER w AS INTEGER) AS version,
       value, m_flag, q_flag, s_flag, obs_time, known_from, lead(known_from) OVER w AS known_to
FROM compared WHERE is_new
WINDOW w AS (PARTITION BY station_id, obs_date, element ORDER BY known_from NULLS FIRST)"""
