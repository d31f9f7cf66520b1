"""The fixed-width station list.

Layout, 1-based columns: 1-11 id, 13-20 latitude, 22-30 longitude, 32-37
elevation, 39-40 state, 42-71 name; later columns (network flags, WMO id) are
ignored.  Lines may have their trailing blanks stripped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.text import fixed_width, parse_decimal
from meteoframe.schemas import STATION_COLUMNS, UNKNOWN_ELEVATION

# Lines shorter than this cannot hold the elevation and are invalid.
MIN_LINE_LENGTH = 37

# Reference SQL (DuckDB) for the parsed station list, as common table
# expressions over a `station_lines` view: `stations` holds every valid line,
# `directory` the valid line with the smallest text per id.
STATIONS_SQL_CTES = r"""
station_fields AS (
    SELECT line,
           trim(substring(line, 1, 11)) AS station_id,
           trim(substring(line, 13, 8)) AS lat_text,
           trim(substring(line, 22, 9)) AS lon_text,
           trim(substring(line, 32, 6)) AS elev_text,
           nullif(trim(substring(line, 39, 2)), '') AS state,
           trim(substring(line, 42, 30)) AS name
    FROM station_lines
),
station_checks AS (
    SELECT *,
           coalesce(length(line) >= 37
               AND station_id <> ''
               AND regexp_full_match(lat_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
               AND regexp_full_match(lon_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
               AND regexp_full_match(elev_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false) AS is_valid
    FROM station_fields
),
stations AS (
    SELECT station_id,
           CAST(lat_text AS DOUBLE) AS lat,
           CAST(lon_text AS DOUBLE) AS lon,
           CAST(elev_text AS DOUBLE) AS elev,
           state, name, line
    FROM station_checks
    WHERE is_valid
),
directory AS (
    SELECT station_id, lat, lon, elev, state, name
    FROM stations
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line) = 1
)"""

READ_STATION_LIST_SQL = "WITH " + STATIONS_SQL_CTES + """
SELECT station_id, lat, lon, elev, state, name FROM stations"""

VALIDATE_STATION_LIST_SQL = "WITH " + STATIONS_SQL_CTES + """,
issues AS (
    SELECT nullif(station_id, '') AS station_id, 'bad_line' AS issue FROM station_checks WHERE NOT is_valid
    UNION ALL
    SELECT station_id, 'unknown_elevation' FROM stations WHERE elev = -999.9
    UNION ALL
    SELECT station_id, 'bad_position' FROM stations
    WHERE NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
)
SELECT station_id, issue, count(*) AS n FROM issues GROUP BY station_id, issue
UNION ALL
SELECT station_id, 'duplicate_id', count(*) FROM stations GROUP BY station_id HAVING count(*) >= 2"""


def _fields(line: Column) -> list[Column]:
    return [
        fixed_width(line, 1, 11).alias("station_id"),
        fixed_width(line, 13, 20).alias("lat_text"),
        fixed_width(line, 22, 30).alias("lon_text"),
        fixed_width(line, 32, 37).alias("elev_text"),
        F.nullif(fixed_width(line, 39, 40), F.lit("")).alias("state"),
        fixed_width(line, 42, 71).alias("name"),
    ]


def _checked(station_lines: DataFrame) -> DataFrame:
    """Every line with its fields parsed and a flag telling whether it is valid."""
    parsed = (
        station_lines.select("line", *_fields(F.col("line")))
        .withColumn("lat", parse_decimal(F.col("lat_text")))
        .withColumn("lon", parse_decimal(F.col("lon_text")))
        .withColumn("elev", parse_decimal(F.col("elev_text")))
    )
    valid = (
        (F.length("line") >= MIN_LINE_LENGTH)
        & (F.col("station_id") != "")
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("elev").isNotNull()
    )
    return parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def parse_station_lines(station_lines: DataFrame) -> DataFrame:
    """Valid station rows, keeping the raw `line` for choosing one listing per id."""
    return _checked(station_lines).where("is_valid").select(*STATION_COLUMNS, "line")


def read_station_list(station_lines: DataFrame) -> DataFrame:
    """Typed station rows, one per valid line; a line listed twice gives two rows.

    A line is invalid when it is shorter than 37 characters, its id is blank, or
    its latitude, longitude or elevation is not a plain decimal number.
    """
    return parse_station_lines(station_lines).select(*STATION_COLUMNS)


def station_directory(station_lines: DataFrame) -> DataFrame:
    """One listing per station id: its valid line with the smallest text.

    This is the dimension that readings are joined to.  It is an aggregate over
    the station list only, so it has one row per distinct id.
    """
    details = F.struct(*[F.col(c) for c in STATION_COLUMNS[1:]])
    return (
        parse_station_lines(station_lines)
        .groupBy("station_id")
        .agg(F.min_by(details, F.col("line")).alias("d"))
        .select("station_id", "d.*")
    )


def validate_station_list(station_lines: DataFrame) -> DataFrame:
    """Problems in the station list, one row per (station_id, issue) with a line count.

    Issues: bad_line (invalid line; id null when blank), duplicate_id (an id on
    two or more valid lines), unknown_elevation (-999.9) and bad_position
    (latitude outside -90..90 or longitude outside -180..180).
    """
    checked = _checked(station_lines)
    bad = checked.where(~F.col("is_valid")).select(
        F.nullif(F.col("station_id"), F.lit("")).alias("station_id"), F.lit("bad_line").alias("issue"))
    valid = checked.where("is_valid")
    per_line = valid.select(
        "station_id",
        F.explode(F.array_compact(F.array(
            F.when(F.col("elev") == F.lit(UNKNOWN_ELEVATION), F.lit("unknown_elevation")),
            F.when(~(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)),
                   F.lit("bad_position")),
        ))).alias("issue"),
    )
    duplicates = (
        valid.groupBy("station_id").agg(F.count("*").alias("n"))
        .where("n >= 2").select("station_id", F.lit("duplicate_id").alias("issue"), "n")
    )
    counted = bad.unionByName(per_line).groupBy("station_id", "issue").agg(F.count("*").alias("n"))
    return counted.unionByName(duplicates)
