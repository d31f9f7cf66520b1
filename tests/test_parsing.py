"""Readers of the delivered text: the rules for valid and invalid lines.

Every line here is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from meteoframe.sources.country_list import read_country_list
from meteoframe.sources.daily_summaries import read_daily_summaries
from meteoframe.sources.observation_lines import (
    feed_lateness_summary, read_observation_lines, validate_observation_lines,
)
from meteoframe.sources.station_list import read_station_list, station_directory, validate_station_list

RECEIVED = dt.datetime(2017, 1, 10, 3, 0, 0)


def obs_lines(spark, texts, file_name="f.csv", received=RECEIVED, first=1):
    return spark.createDataFrame(
        [(file_name, first + i, t, received) for i, t in enumerate(texts)],
        "file_name string, line_no int, line string, received_at timestamp")


def test_reasons_in_rule_order(spark):
    lines = obs_lines(spark, [
        "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
        "AB000000001,20170230,TMAX,10,,,W,",        # 30 February
        "AB000000001,20170101,TMAX,1a,,,W,",        # value not a number
        "AB000000001,20170101,TMAX,,,,W,",          # value missing
        "AB000000001,20170101,TMAX,7",              # ends after its value
        ",20170101,TMAX,7,,,W",                     # empty id
        "AB000000001,2017-01-01,TMAX,7,,,W",        # dashed date
        "AB000000001,20170101,TMAX,2147483648,,,W",  # beyond 32 bits
        "AB000000001,20170101,tmax,7,,,W,0700,extra\r",  # valid: extra field, lower case, CR
    ])
    reasons = {r.line_no: r.reason for r in validate_observation_lines(lines).collect()}
    assert reasons == {2: "bad_date", 3: "bad_value", 4: "bad_value", 5: "too_few_fields",
                       6: "empty_id", 7: "bad_date", 8: "bad_value"}
    valid = read_observation_lines(lines).collect()
    assert len(valid) == 1
    row = valid[0]
    assert (row.element, row.value, row.obs_time, row.s_flag) == ("tmax", 7, 700, "W")


def test_first_line_dropped_per_delivery_and_copies_collapsed(spark):
    first = obs_lines(spark, ["AB000000001,20170101,PRCP,1,,,W", "AB000000001,20170102,PRCP,2,,,W"])
    copy = first  # the same delivery logged twice
    again = obs_lines(spark, ["AB000000001,20170101,PRCP,1,,,W", "AB000000001,20170102,PRCP,3,,,W"],
                      received=RECEIVED + dt.timedelta(days=2))
    rows = read_observation_lines(first.unionByName(copy).unionByName(again)).collect()
    assert sorted((r.received_at, r.value) for r in rows) == [
        (RECEIVED, 2), (RECEIVED + dt.timedelta(days=2), 3)]


def test_quoted_fields(spark):
    lines = obs_lines(spark, ["header", 'AB000000001,20170101,PRCP,5,"B,T","X",W,0700'])
    row = read_observation_lines(lines).collect()[0]
    assert (row.m_flag, row.q_flag, row.s_flag, row.obs_time) == ("B,T", "X", "W", 700)


def test_lateness_summary(spark):
    lines = obs_lines(spark, ["header", "AB000000001,20170101,PRCP,5,,,W", "AB000000001,20170109,PRCP,5,,,W",
                              "junk"])
    row = feed_lateness_summary(lines).collect()[0]
    assert (row.n_lines, row.n_valid, row.n_invalid, row.max_lateness_days, row.n_late) == (3, 2, 1, 9, 1)
    header_only = feed_lateness_summary(obs_lines(spark, ["header"], file_name="g.csv")).collect()[0]
    assert (header_only.n_lines, header_only.max_lateness_days) == (0, None)


def test_station_list_rules(spark):
    lines = spark.createDataFrame([(s,) for s in [
        "AB000000001  10.0000   20.0000  100.0 KO NAME ONE",
        "AB000000001  10.0000   20.0000  100.0 KO NAME ONE",                  # listed twice
        "AB000000001  10.0000   20.0000  105.0 KO NAME ONE REVISED",
        "AB000000002  95.0000   20.0000 -999.9    FAR AWAY",
        "AB000000003      NaN   20.0000  100.0    BAD LAT",
        "AB000000004  10.0000   20.0000",                                     # too short
        "AB000000005  10.5000   20.5000   10.0",                              # no state, no name
        "             10.0000   20.0000  100.0    NO ID",
    ]], "line string")
    rows = read_station_list(lines).collect()
    assert len(rows) == 5
    blank = [r for r in rows if r.station_id == "AB000000005"][0]
    assert blank.state is None and blank.name == ""
    directory = {r.station_id: r for r in station_directory(lines).collect()}
    assert directory["AB000000001"].elev == 100.0  # smallest line text wins
    issues = {(r.station_id, r.issue): r.n for r in validate_station_list(lines).collect()}
    assert issues == {
        ("AB000000001", "duplicate_id"): 3,
        ("AB000000002", "unknown_elevation"): 1,
        ("AB000000002", "bad_position"): 1,
        ("AB000000003", "bad_line"): 1,
        ("AB000000004", "bad_line"): 1,
        (None, "bad_line"): 1,
    }


def test_country_list_keeps_both_names(spark):
    lines = spark.createDataFrame([("KW Dorfen (former)",), ("KW Kelquindor Kel   ",), ("GQ Ålwésmi",)], "line string")
    rows = sorted((r.country_code, r.country_name) for r in read_country_list(lines).collect())
    assert rows == [("GQ", "Ålwésmi"), ("KW", "Dorfen (former)"), ("KW", "Kelquindor Kel")]


def test_daily_summaries_reject_malformed_lines(spark):
    lines = spark.createDataFrame([("c.csv", i + 1, s) for i, s in enumerate([
        "Daily summary, SOME CITY area",
        "day,doy,month,unused,year,precip,tave,tmax,tmin",
        "1,32,2,2/1/2009,2009,0.10,36,48,24\r",
        "2,33,2,2/2/2009,2009,T,35.5,43,28",
        "3,34,2,2/3/2009,2009,0.38,35,51,",
        "4,35,2,2/4/2009,2009,0.15,47,63,31,a long note",
        "5,36,2,2/5/2009,2009",
    ])], "file_name string, line_no int, line string")
    rows = sorted((r.line_no, r.day, r.precip, r.tmin) for r in read_daily_summaries(lines).collect())
    assert rows == [(3, 1, 0.10, 24.0), (6, 4, 0.15, 31.0)]
