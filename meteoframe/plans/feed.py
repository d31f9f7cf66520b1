"""Jobs over the delivered observation feed: parsing, quarantine, lateness and merging.

The merge keeps the observations table current: each station, day and element
keeps exactly one reading, the latest one.  It is a single aggregation over
the union of the table and the parsed feed, so it needs no update-in-place
storage and reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators.readings import spread
from meteoframe.plans import inputs
from meteoframe.schemas import READING_COLUMNS
from meteoframe.session import scratch_path
from meteoframe.sources import observation_lines as lines

MERGED_COLUMNS = (*READING_COLUMNS, "origin")


def read_observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from every valid non-first line of every delivery."""
    return lines.read_observation_lines(inputs.obs_lines(spark, tables_dir))


def recover_first_line_readings(spark: SparkSession, tables_dir: str, time_field: int = lines.TIME_FIELD) -> DataFrame:
    """Readings on the first line of deliveries without a header, which the standard reader drops."""
    return lines.recover_first_lines(inputs.obs_lines(spark, tables_dir), time_field)


def validate_observation_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the invalid lines, with the first rule each breaks, as a quarantine table and return it.

    The table goes to `path`, by default a new folder beside the checkpoints.  It
    follows from the delivered lines alone, so that another run gives the same rows.
    """
    return write_table(lines.validate_observation_lines(inputs.obs_lines(spark, tables_dir)), path or scratch_path(spark, "quarantine"))


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table to `path`, where nothing may be yet, and return it as read back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def feed_lateness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines, valid and invalid lines, and how late its readings arrived."""
    return lines.feed_lateness_summary(inputs.obs_lines(spark, tables_dir))


# Reference SQL for the parsed feed: every non-first line of every delivery
# with the first rule it breaks (null when valid).
CHECKED_LINES_SQL_CTES = r"""
delivered AS (
    SELECT DISTINCT file_name, line_no, received_at, regexp_replace(line, '\r$', '') AS line
    FROM obs_lines
),
split_lines AS (
    SELECT *, list_transform(string_split(line, '"'),
                             lambda piece, i: CASE WHEN i % 2 = 0 THEN replace(piece, ',', chr(1)) ELSE piece END)
              AS pieces
    FROM delivered
),
fielded AS (
    SELECT file_name, line_no, received_at, line,
           list_transform(string_split(array_to_string(pieces, ''), ','), lambda f: replace(f, chr(1), ',')) AS f
    FROM split_lines
),
typed AS (
    SELECT file_name, line_no, received_at, line, len(f) AS n_fields,
           f[1] AS station_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN try_strptime(f[2], '%Y%m%d')::DATE END AS obs_date,
           f[3] AS element,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS value,
           nullif(f[5], '') AS m_flag, nullif(f[6], '') AS q_flag, nullif(f[7], '') AS s_flag,
           CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS obs_time
    FROM fielded
),
checked AS (
    SELECT *, CASE WHEN n_fields < 7 THEN 'too_few_fields'
                   WHEN coalesce(station_id, '') = '' THEN 'empty_id'
                   WHEN obs_date IS NULL THEN 'bad_date'
                   WHEN value IS NULL THEN 'bad_value' END AS reason
    FROM typed
)"""

READ_OBSERVATION_LINES_SQL = "WITH " + CHECKED_LINES_SQL_CTES + """
SELECT file_name, line_no, received_at, station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time
FROM checked WHERE line_no <> 1 AND reason IS NULL"""

VALIDATE_OBSERVATION_LINES_SQL = "WITH " + CHECKED_LINES_SQL_CTES + """
SELECT file_name, line_no, received_at, line, reason FROM checked WHERE line_no <> 1 AND reason IS NOT NULL"""

RECOVER_FIRST_LINE_READINGS_SQL = "WITH " + CHECKED_LINES_SQL_CTES + """
SELECT file_name, line_no, received_at, station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time
FROM checked WHERE line_no = 1 AND reason IS NULL"""

FEED_LATENESS_SUMMARY_SQL = "WITH " + CHECKED_LINES_SQL_CTES + """,
measured AS (
    SELECT *, line_no <> 1 AS counted, line_no <> 1 AND reason IS NULL AS valid,
           CASE WHEN line_no <> 1 AND reason IS NULL
                THEN CAST(timezone('UTC', received_at) AS DATE) - obs_date END AS lateness
    FROM checked
)
SELECT file_name, received_at, count(*) FILTER (WHERE counted) AS n_lines,
       count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE counted AND NOT valid) AS n_invalid,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days, count(*) FILTER (WHERE lateness > 3) AS n_late
FROM measured GROUP BY file_name, received_at"""


def ranked_base(base: DataFrame) -> DataFrame:
    """Base readings with their merge rank; a base without `seq` (an earlier
    merge result) ranks all its rows alike, which is safe as it holds one row per key."""
    seq = F.col("seq") if "seq" in base.columns else F.lit(0).cast("long")
    rank = F.struct(
        F.lit(0).alias("is_feed"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        seq.cast("long").alias("seq"))
    return base.select(*READING_COLUMNS, rank.alias("rank"), F.lit("base").alias("origin"))


def ranked_feed(feed: DataFrame) -> DataFrame:
    """Parsed feed readings with their merge rank: any feed row outranks every base row."""
    rank = F.struct(
        F.lit(1).alias("is_feed"), F.col("received_at"), F.col("file_name"), F.col("line_no"),
        F.lit(0).cast("long").alias("seq"))
    return feed.select(*READING_COLUMNS, rank.alias("rank"), F.lit("feed").alias("origin"))


def merge_ranked(*ranked: DataFrame, n_readings: int = 0) -> DataFrame:
    """The highest-ranked reading per (station_id, obs_date, element), rank kept.

    Merging is a maximum over ranks, so it is associative and idempotent:
    merging deliveries one batch at a time, in any grouping, or merging one
    twice, gives the same rows as merging the whole feed at once.

    Readings are shuffled before they are sorted by key, so that the memory of a
    task doesn't depend on how much of the table it reads.  `n_readings` says about
    how many there are, so that enough tasks share them.
    """
    both = ranked[0]
    for more in ranked[1:]:
        both = both.unionByName(more)
    payload = [c for c in READING_COLUMNS if c not in ("station_id", "obs_date", "element")]
    return (
        spread(both, n_readings, "station_id", "obs_date", "element").groupBy("station_id", "obs_date", "element")
        .agg(F.max_by(F.struct(*payload, "origin", "rank"), "rank").alias("w"))
        .select("station_id", "obs_date", "element", *[f"w.{c}" for c in payload], "w.origin", "w.rank")
    )


def merge_feed(base: DataFrame, feed: DataFrame, n_readings: int = 0) -> DataFrame:
    """One row per (station_id, obs_date, element) present in either input: the winner.

    Any feed row beats every base row; among feed rows the latest received_at
    wins, then the greater file name, then the higher line number; among base
    rows the highest seq wins.  A base without `seq` (such as an earlier merge
    result) is accepted, so merging again with the same feed changes nothing.
    """
    return merge_ranked(ranked_base(base), ranked_feed(feed), n_readings=n_readings).select(*MERGED_COLUMNS)


def upsert_observation_feed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the whole parsed feed into the observations, write them as a new table and return it.

    It has the latest reading per key.  The table goes to `path`, by default a new
    folder beside the checkpoints.  Nothing is replaced: readers change over to
    the new table once it is complete.
    """
    obs = inputs.observations(spark, tables_dir)
    merged = merge_feed(obs, inputs.feed(spark, tables_dir), obs.count() + inputs.obs_lines(spark, tables_dir).count())
    return write_table(merged, path or scratch_path(spark, "observations"))


UPSERT_OBSERVATION_FEED_SQL = "WITH " + CHECKED_LINES_SQL_CTES + """,
feed AS (
    SELECT * FROM checked WHERE line_no <> 1 AND reason IS NULL
),
candidates AS (
    SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, 'base' AS origin,
           0 AS is_feed, NULL::TIMESTAMPTZ AS received_at, NULL::VARCHAR AS file_name, NULL::INTEGER AS line_no, seq
    FROM observations
    UNION ALL
    SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, 'feed',
           1, received_at, file_name, line_no, 0
    FROM feed
)
SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, origin FROM candidates
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element
                           ORDER BY is_feed DESC, received_at DESC NULLS LAST, file_name DESC NULLS LAST,
                                    line_no DESC NULLS LAST, seq DESC) = 1"""
