"""Deliveries of export files against a full ingest of each file's newest one. All lines are made up."""

from __future__ import annotations

import os
import random

from faultlens.plans import deliveries, scheduled


def _line(rng):
    fault_id = rng.choice(["", *[f"'FD{i}'" for i in range(12)]])
    day = rng.choice(["2019-03-04", "2019-3-5", "2019/03/04", "2018-12-31"])
    return "\t".join(["江苏", "南京市", fault_id, rng.choice("UV"), "0001", day, "1", "2", "3", "无", "宽带"])


def _deliver(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\r\n" for line in lines))
    return folder


def test_newest_delivery_of_each_file_counts(spark, scratch):
    rng = random.Random(4)
    names = [f"fault_export_2019030{i}_00001.txt" for i in range(4)]
    work, current = os.path.join(scratch, "work"), {}
    changes = [names, names[:2], names[1:3]]
    for i, changed in enumerate(changes):
        files = {name: [_line(rng) for _ in range(rng.randint(1, 8))] for name in changed}
        if i == 2:
            files[names[2]] = []  # a corrected file may be empty
        current |= files
        raw = deliveries.apply_delivery(spark, _deliver(os.path.join(scratch, f"in{i}"), files), work)
        whole = _deliver(os.path.join(scratch, f"all{i}"), current)
        rejected = os.path.join(scratch, f"rejected{i}")
        expected = scheduled.ingest_exports(spark, whole, os.path.join(scratch, f"raw{i}"), rejected, strict=False)
        order = lambda rows: sorted(rows, key=str)
        assert order(map(tuple, raw.collect())) == order(map(tuple, expected.collect()))
        quarantined = [(r.export_file, r.line_no, r.reason) for r in deliveries.quarantined_lines(spark, work).collect()]
        lines = spark.read.parquet(rejected).collect()
        assert sorted(quarantined) == sorted((r.export_file, r.line_no, r.reason) for r in lines)
    again = deliveries.apply_delivery(spark, os.path.join(scratch, "in2"), work)
    assert order(map(tuple, again.collect())) == order(map(tuple, expected.collect()))
    assert deliveries.applied_deliveries(spark, work) == [1, 2, 3, 4]
