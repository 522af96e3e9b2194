"""Text, CSV and JSON sources write and read rows exactly; sinks honour their save modes."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from faultlens.schema import TICKET_SCHEMA
from faultlens.sources.csv import read_csv, write_csv
from faultlens.sources.json import read_json, write_json
from faultlens.sources.text import read_text, write_text

# Made-up tickets with awkward text: padding, quotes, commas, empty text and leading zeros.
ODD_TICKETS = [
    ("T1", "江苏", "南京", "U1", "0001", dt.date(2016, 1, 5), 1, 2, 3, "焦急", "宽带", "报修", "断纤", "线路", "FTTH", "长河路1号"),
    ("T2", " 江苏 ", "南京　", "U2", "", dt.date(2019, 12, 31), -1, 0, 2147483647, "无", "a,b", 'say "hi"', "x", "y", "z", ""),
    ("T4", "a\nb", "c\rd", "\r\n", "\n", dt.date(2020, 3, 1), 0, 0, 0, 'x"\n"y', "\\", "\\\"\n", "f,\n", "t\\", "a", "\n\n"),
    ("T3", "浙江", "杭州", "U3", "000", dt.date(2020, 2, 29), 0, 0, 0, "无", "s", "d", "f", "t", "a", "１号"),
]


@pytest.fixture()
def tickets(spark):
    return spark.createDataFrame(ODD_TICKETS, TICKET_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_text_round_trip_with_crlf(spark, scratch):
    lines = ["a\tb", "", "'FD1'\t中文　", "last"]
    path = os.path.join(scratch, "out")
    write_text(spark.createDataFrame([(l,) for l in lines], "line string"), path, line_sep="\r\n")
    assert sorted(r.value for r in read_text(spark, path, "\r\n").collect()) == sorted(lines)


def test_text_sink_fails_if_folder_exists(spark, scratch):
    path = os.path.join(scratch, "out")
    df = spark.createDataFrame([("x",)], "line string")
    write_text(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_text(df, path)
    assert sorted(os.listdir(path)) == before


def test_csv_round_trip_keeps_text_exactly(spark, tickets, scratch):
    path = os.path.join(scratch, "csv")
    write_csv(tickets, path)
    assert _rows(read_csv(spark, path, schema=TICKET_SCHEMA)) == _rows(tickets)
    as_text = read_csv(spark, path)
    assert all(t == "string" for _, t in as_text.dtypes)
    assert {r.user_number for r in as_text.collect()} == {"0001", "", "000", "\n"}


def test_csv_overwrite_single_file_with_header(spark, tickets, scratch):
    path = os.path.join(scratch, "csv")
    write_csv(tickets.limit(1), path)
    write_csv(tickets, path, single_file=True)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(TICKET_SCHEMA.fieldNames())
    assert len(read_csv(spark, path).collect()) == len(ODD_TICKETS)


def test_json_lines_round_trip_and_whole_file_reading(spark, tickets, scratch):
    path = os.path.join(scratch, "json")
    write_json(tickets.coalesce(1), path)
    assert _rows(read_json(spark, path, multi_line=False, schema=TICKET_SCHEMA)) == _rows(tickets)
    assert len(read_json(spark, path, multi_line=True).collect()) == 1
    with pytest.raises(Exception):
        write_json(tickets, path)


def test_json_documents_object_or_array(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    with open(os.path.join(scratch, "one.json"), "w", encoding="utf-8") as f:
        f.write('{\n  "fault_id": "T1",\n  "value1": 3\n}\n')
    with open(os.path.join(scratch, "many.json"), "w", encoding="utf-8") as f:
        f.write('[\n  {"fault_id": "T2", "value1": 1},\n  {"fault_id": "T3", "value1": 2}\n]\n')
    df = read_json(spark, scratch)
    assert dict(df.dtypes) == {"fault_id": "string", "value1": "bigint"}
    assert sorted((r.fault_id, r.value1) for r in df.collect()) == [("T1", 3), ("T2", 1), ("T3", 2)]


def test_export_line_numbers_across_file_splits(spark, scratch):
    from faultlens.sources.exports import read_export_lines

    # Made-up export files; small split sizes force each file into several splits.
    expected = []
    for f in range(3):
        name = f"fault_export_2024010{f}_00001.txt"
        lines = [f"江苏\t南京\t'FD{f}{i:05d}'\tU{i}" for i in range(1, 120)]
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\r\n" for line in lines))
        expected += [(name, i + 1, line) for i, line in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = sorted(tuple(r) for r in read_export_lines(spark, scratch).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(expected)


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    from pyspark.sql import functions as F

    from faultlens.sources.text import read_text

    path, sc = f"{scratch}/exports", spark.sparkContext
    lines = spark.range(60).select(F.col("id").alias("export_file"), F.col("id").cast("string").alias("line"))
    lines.coalesce(1).write.partitionBy("export_file").text(path)
    sc.setJobGroup("listing", "listing")
    try:
        found = read_text(spark, path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [i for job in tracker.getJobIdsForGroup("listing") for i in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(i).numTasks <= sc.defaultParallelism for i in stages)
    assert found.count() == 60
