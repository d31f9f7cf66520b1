"""Column layouts and element codes shared by every module.

Readings are long-format: one row per station, day and element.  Values stay in
the raw unit of their element (tenths of a degree Celsius for temperatures,
tenths of a millimetre for rainfall) until a caller converts them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Element codes used throughout the library.
TMAX = "TMAX"
TMIN = "TMIN"
PRCP = "PRCP"

# The seven codes that count as "temperature data" when asking which stations
# reported temperatures at all.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN", "MDTN", "MDTX", "MNPN", "MXPN", "TOBS")

# Elements measured in tenths of a degree Celsius (unit conversion to C or F).
TENTHS_CELSIUS_ELEMENTS = ("TMAX", "TMIN", "TAVG", "TOBS", "MDTX", "MDTN", "MNPN", "MXPN")

# Elements measured in tenths of a millimetre (unit conversion to mm or inches).
TENTHS_MM_ELEMENTS = ("PRCP", "MDPR")

OBSERVATION_COLUMNS = (
    "station_id", "obs_date", "element", "value",
    "m_flag", "q_flag", "s_flag", "obs_time", "seq",
)

# A reading without its file position.
READING_COLUMNS = OBSERVATION_COLUMNS[:-1]

STATION_COLUMNS = ("station_id", "lat", "lon", "elev", "state", "name")

# Station details attached to a reading by a lookup on its id.
STATION_DETAIL_COLUMNS = ("lat", "lon", "elev", "state", "name")

OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

OBS_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("elev", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Elevation written in the station list when it is not known.
UNKNOWN_ELEVATION = -999.9

EARTH_RADIUS_KM = 6371.0
