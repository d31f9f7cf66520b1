"""Streaming jobs: each line once, restarts resume, results equal the batch jobs.

Deliveries are made up for the test; each is appended to a landing folder as
its own file, the way files arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteoframe.plans.feed import merge_feed
from meteoframe.sources.observation_lines import read_observation_lines
from meteoframe.streaming import feed as streaming
from meteoframe.streaming import tables
from tests.conftest import canonical

T0 = dt.datetime(2017, 1, 3, 2, 0, 0)

DELIVERIES = [
    ("a.csv", T0, ["ID,DATE", "AB000000001,20170101,TMAX,100,,,W", "AB000000002,20170101,TMAX,90,,,W"]),
    # The same delivery logged twice.
    ("a.csv", T0, ["ID,DATE", "AB000000001,20170101,TMAX,100,,,W", "AB000000002,20170101,TMAX,90,,,W"]),
    ("b.csv", T0 + dt.timedelta(days=1), ["ID,DATE", "AB000000001,20170102,TMAX,120,,,W", "broken line"]),
    # Sent again days later under the same name, with a corrected value.
    ("a.csv", T0 + dt.timedelta(days=5), ["ID,DATE", "AB000000001,20170101,TMAX,105,,,W",
                                          "AB000000002,20170101,TMAX,90,,,W"]),
    ("c.csv", T0 + dt.timedelta(days=40), ["ID,DATE", "AB000000003,20161215,PRCP,3,,,W"]),
]

SCHEMA = "file_name string, line_no int, line string, received_at timestamp"


def _frame(spark, deliveries):
    return spark.createDataFrame(
        [(name, i + 1, text, at) for name, at, texts in deliveries for i, text in enumerate(texts)], SCHEMA)


def _land(spark, landing, deliveries):
    for name, at, texts in deliveries:
        _frame(spark, [(name, at, texts)]).coalesce(1).write.mode("append").parquet(landing)


def _run_twice(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    for part in (DELIVERIES[:2], DELIVERIES[2:]):
        _land(spark, landing, part)
        start(streaming.delivered_lines(spark, landing, max_files_per_trigger=1)).awaitTermination()


def test_ingestion_lands_each_line_once_across_restarts(spark, tmp_path):
    readings, quarantine = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    _run_twice(spark, tmp_path, lambda lines: streaming.start_feed_ingestion(
        lines, readings, quarantine, str(tmp_path / "ckpt")))
    got = streaming.ingested_readings(spark, readings).collect()
    expected = read_observation_lines(_frame(spark, DELIVERIES)).collect()
    assert canonical(got) == canonical(expected)
    assert len(got) == 6
    assert [r.reason for r in streaming.quarantined_lines(spark, quarantine).collect()] == ["too_few_fields"]


def test_daily_counts_use_each_lines_earliest_delivery(spark, tmp_path):
    log, counts = str(tmp_path / "log"), str(tmp_path / "counts")
    _run_twice(spark, tmp_path, lambda lines: streaming.start_daily_element_counts(
        lines, log, counts, str(tmp_path / "ckpt"), compact_every=2))
    rows = {(r.obs_date, r.element): (r.n_on_time, r.n_late, r.n_stations)
            for r in streaming.daily_element_counts(spark, counts).collect()}
    assert rows == {
        (dt.date(2017, 1, 1), "TMAX"): (2, 0, 2),
        (dt.date(2017, 1, 2), "TMAX"): (1, 0, 1),
        (dt.date(2016, 12, 15), "PRCP"): (0, 1, 0),
    }


def test_an_earlier_delivery_that_lands_later_moves_the_counts(spark, tmp_path):
    log, counts, landing = str(tmp_path / "log"), str(tmp_path / "counts"), str(tmp_path / "landing")
    day = dt.timedelta(days=1)
    sent = [("a.csv", T0 + 9 * day, ["ID,DATE", "AB000000001,20170101,TMAX,100,,,W", "AB000000002,20170101,TMAX,1,,,W"]),
            ("a.csv", T0, ["ID,DATE", "AB000000001,20170101,TMAX,100,,,W", "broken line"])]
    found = []
    for delivery in sent:
        _land(spark, landing, [delivery])
        streaming.start_daily_element_counts(streaming.delivered_lines(spark, landing), log, counts, str(tmp_path / "ckpt")).awaitTermination()
        found.append([tuple(r)[2:] for r in streaming.daily_element_counts(spark, counts).collect()])
    # First both lines were late; then one turns out to be on time, the other to be broken when first sent.
    assert found == [[(0, 2, 0)], [(1, 0, 1)]]


def test_a_replayed_batch_counts_nothing_twice(spark, tmp_path):
    """The checkpoint is lost between the output of a batch and its commit, so the batch runs again."""
    log, counts, landing = str(tmp_path / "log"), str(tmp_path / "counts"), str(tmp_path / "landing")
    _land(spark, landing, DELIVERIES)
    totals = []
    for attempt in ("one", "two"):
        streaming.start_daily_element_counts(streaming.delivered_lines(spark, landing), log, counts, str(tmp_path / attempt)).awaitTermination()
        totals.append(canonical(streaming.daily_element_counts(spark, counts).collect()))
    assert totals[0] == totals[1] and len(totals[0]) == 3


def test_reads_take_the_snapshot_and_later_batches_only(spark, tmp_path):
    table = str(tmp_path / "table")
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    for batch in range(4):
        spark.createDataFrame([("a", 1), ("b", batch)], "k string, n long").write.parquet(tables.batch_path(table, batch))
        if batch == 2:
            tables.compact(spark, table, "k string, n long", batch, total)
    # What a snapshot holds is not read again, so that changes to old batches don't show.
    spark.createDataFrame([("a", 1000)], "k string, n long").write.mode("overwrite").parquet(tables.batch_path(table, 0))
    rows = tables.read_batches(spark, table, "k string, n long")
    assert sorted(map(tuple, total(rows).collect())) == [("a", 4), ("b", 6)]
    assert rows.count() == 4


def test_streaming_merge_equals_batch_merge(spark, tmp_path):
    base = spark.createDataFrame([
        ("AB000000001", dt.date(2017, 1, 1), "TMAX", 99, None, None, "W", None, 1),
        ("AB000000001", dt.date(2017, 1, 1), "TMAX", 98, None, None, "W", None, 2),
        ("AB000000009", dt.date(2016, 12, 31), "PRCP", 7, None, None, "W", None, 3),
    ], "station_id string, obs_date date, element string, value int, m_flag string, q_flag string, "
       "s_flag string, obs_time int, seq long")
    table = str(tmp_path / "observations")
    streaming.initialize_observation_table(base, table)
    _run_twice(spark, tmp_path, lambda lines: streaming.start_latest_readings(
        lines, table, str(tmp_path / "ckpt"), compact_every=2))
    got = streaming.current_observations(spark, table).collect()
    expected = merge_feed(base, read_observation_lines(_frame(spark, DELIVERIES))).collect()
    assert canonical(got) == canonical(expected)
    winner = [r for r in got if r.station_id == "AB000000001" and r.obs_date == dt.date(2017, 1, 1)][0]
    assert (winner.value, winner.origin) == (105, "feed")


def test_merge_again_changes_nothing(spark):
    feed_rows = read_observation_lines(_frame(spark, DELIVERIES))
    base = spark.createDataFrame([("AB000000001", dt.date(2017, 1, 1), "TMAX", 99, None, None, "W", None, 1)],
                                 "station_id string, obs_date date, element string, value int, m_flag string, "
                                 "q_flag string, s_flag string, obs_time int, seq long")
    once = merge_feed(base, feed_rows)
    twice = merge_feed(once.drop("origin"), feed_rows)
    assert canonical(once.collect()) == canonical(twice.collect())


def test_merged_table_round_trip_is_stable(spark, tmp_path):
    from meteoframe.plans.feed import write_table
    feed_rows = read_observation_lines(_frame(spark, DELIVERIES))
    base = spark.createDataFrame([("AB000000009", dt.date(2016, 12, 31), "PRCP", 7, None, None, "W", None, 3)],
                                 "station_id string, obs_date date, element string, value int, m_flag string, "
                                 "q_flag string, s_flag string, obs_time int, seq long")
    first, second = str(tmp_path / "v1"), str(tmp_path / "v2")
    write_table(merge_feed(base, feed_rows), first)
    stored = spark.read.parquet(first)
    write_table(merge_feed(stored.drop("origin"), feed_rows), second)
    assert canonical(spark.read.parquet(second).collect()) == canonical(stored.collect())


def test_quarantine_table_is_written(spark, tmp_path):
    from meteoframe.plans.feed import validate_observation_lines
    tables = str(tmp_path / "tables")
    _frame(spark, DELIVERIES).write.parquet(f"{tables}/obs_lines.parquet")
    validate_observation_lines(spark, tables, str(tmp_path / "quarantine"))
    written = spark.read.parquet(str(tmp_path / "quarantine"))
    assert canonical(written.collect()) == canonical(validate_observation_lines(spark, tables).collect())
    assert [r.line for r in written.collect()] == ["broken line"]


def test_a_delivery_that_lands_days_late_is_ingested(spark, tmp_path):
    early = ("old.csv", T0, ["ID,DATE", "AB000000002,20170101,TMAX,5,,,W"])
    late = ("new.csv", T0 + dt.timedelta(days=20), ["ID,DATE", "AB000000003,20170101,TMAX,5,,,W"])
    landing, out = str(tmp_path / "landing"), str(tmp_path / "readings")
    for part in ([late], [early], [early]):
        _land(spark, landing, part)
        streaming.start_feed_ingestion(streaming.delivered_lines(spark, landing), out, str(tmp_path / "bad"),
                                       str(tmp_path / "ckpt")).awaitTermination()
    assert sorted(r.station_id for r in streaming.ingested_readings(spark, out).collect()) == ["AB000000002", "AB000000003"]


def test_command_line_runs_all_jobs(spark, tmp_path):
    from meteoframe.streaming import run
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    base = str(tmp_path / "base")
    spark.createDataFrame([("AB000000001", dt.date(2017, 1, 1), "TMAX", 99, None, None, "W", None, 1)],
                          "station_id string, obs_date date, element string, value int, m_flag string, "
                          "q_flag string, s_flag string, obs_time int, seq long").write.parquet(base)
    _land(spark, landing, DELIVERIES)
    run.main(["--landing", landing, "--output", out, "--base-observations", base, "--available-now"])
    assert spark.read.parquet(f"{out}/readings").count() == 6
    assert streaming.daily_element_counts(spark, f"{out}/counts").count() == 3
    merged = {(r.station_id, r.obs_date): r.value for r in streaming.current_observations(spark, f"{out}/observations")
              .where("element = 'TMAX'").collect()}
    assert merged[("AB000000001", dt.date(2017, 1, 1))] == 105
