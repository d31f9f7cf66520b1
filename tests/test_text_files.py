"""Reading raw delivered files from disk.  The file contents are made up for the test."""

from __future__ import annotations

import os

from meteoframe.sources import text_files


def _write(path, lines, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(newline.join(lines) + newline)


def test_line_numbers_survive_file_splits(spark, tmp_path):
    big = [f"AB{i:09d},20170101,TMAX,{i % 400},,,W," for i in range(1, 3001)]
    _write(str(tmp_path / "in" / "a.csv"), ["ID,DATE,ELEMENT,VALUE,M,Q,S,T", *big])
    _write(str(tmp_path / "in" / "sub" / "b.csv"), ["AB000000001,20170102,PRCP,5,,,W,", "AB000000001,20170103,PRCP,7,,,W,"],
           newline="\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = text_files.read_text_lines(spark, str(tmp_path / "in"))
        rows = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
        n_splits = lines.select("file_name").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert n_splits > 2
    assert len(rows) == 3001 + 2
    assert rows[("a.csv", 1)].startswith("ID,DATE")
    assert all(rows[("a.csv", i + 1)] == big[i - 1] for i in range(1, 3001))
    assert rows[("b.csv", 2)] == "AB000000001,20170103,PRCP,7,,,W,"


def test_raw_files_parse_like_the_tables(spark, tmp_path):
    _write(str(tmp_path / "obs" / "d1.csv"), ["AB000000001,20170101,TMAX,1,,,W,", "AB000000001,20170102,TMAX,2,,,W,"])
    _write(str(tmp_path / "obs" / "d2.csv"), ["ID,DATE", "AB000000001,20170103,TMAX,3,,,W,", "bad"])
    _write(str(tmp_path / "stations.txt"), ["AB000000001  10.0000   20.0000  100.0 KO SOME NAME"])
    _write(str(tmp_path / "countries.txt"), ["AB Abland"])
    _write(str(tmp_path / "sums" / "c.csv"), ["Daily summary, A CITY", "day,doy,month,unused,year,precip,tave,tmax,tmin",
                                            "1,1,1,1/1/2000,2000,0,40,50,30"])
    obs = text_files.read_observation_files(spark, str(tmp_path / "obs"))
    assert sorted(r.value for r in obs.collect()) == [2, 3]
    assert [r.state for r in text_files.read_station_file(spark, str(tmp_path / "stations.txt")).collect()] == ["KO"]
    assert [r.country_name for r in text_files.read_country_file(spark, str(tmp_path / "countries.txt")).collect()] == [
        "Abland"]
    assert [r.tmax for r in text_files.read_summary_files(spark, str(tmp_path / "sums")).collect()] == [50.0]


def test_line_ends_and_empty_files(spark, tmp_path):
    folder = tmp_path / "mixed"
    folder.mkdir()
    (folder / "cr.csv").write_bytes(b"header\rAB000000001,20170101,TMAX,1,,,W\rAB000000001,20170102,TMAX,2,,,W\r")
    (folder / "empty.csv").write_bytes(b"")
    (folder / "no_final_newline.csv").write_bytes(b"header\nAB000000002,20170101,TMAX,3,,,W")
    lines = text_files.read_text_lines(spark, str(folder)).collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines)
    assert got == [
        ("cr.csv", 1, "header"), ("cr.csv", 2, "AB000000001,20170101,TMAX,1,,,W"),
        ("cr.csv", 3, "AB000000001,20170102,TMAX,2,,,W"),
        ("no_final_newline.csv", 1, "header"), ("no_final_newline.csv", 2, "AB000000002,20170101,TMAX,3,,,W"),
    ]
    values = sorted(r.value for r in text_files.read_observation_files(spark, str(folder)).collect())
    assert values == [1, 2, 3]
