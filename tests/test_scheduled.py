"""Scheduled jobs: ingest export files, load the fault tables, publish the reports.

Export lines below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest

from faultlens.plans import batch, scheduled
from faultlens.schema import TICKET_COLUMNS
from faultlens.sources.store import FolderStore

AS_OF = dt.datetime(2024, 1, 2, 6, 0, 0)


def _line(fault_id, user="U1", day="2019-03-04", acs="FTTH", detail="青云县白石镇1号", mood="无"):
    return "\t".join(["江苏", "南京市", f"'{fault_id}'", user, "0001", day, "1", "2", "3", mood, "宽带", "报修",
                      "断纤", "线路", acs, detail])


def _write_exports(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(l + "\r\n" for l in lines))


GOOD = {
    "fault_export_20190304_00001.txt": [_line("FD1"), _line("FD2", user="U2"), _line("FD1", day="2019-03-05")],
    "fault_export_20190305_00001.txt": [_line("FD3"), _line("FD4", acs="线路故障"), _line("FD5", mood="焦急")],
}


def test_strict_ingest_fails_and_writes_nothing(spark, scratch):
    exports = os.path.join(scratch, "exports")
    _write_exports(exports, {**GOOD, "fault_export_20190306_00001.txt": [_line("FD6", day="2019/03/06")]})
    raw = os.path.join(scratch, "raw")
    with pytest.raises(Exception, match="invalid ticket line"):
        scheduled.ingest_exports(spark, exports, raw)
    assert not glob.glob(os.path.join(raw, "*.parquet"))


def test_permissive_ingest_quarantines_with_line_numbers(spark, scratch):
    exports = os.path.join(scratch, "exports")
    bad = {"fault_export_20190306_00001.txt": [_line("FD6"), _line("FD7", day="2019/03/06"), "too\tshort"]}
    _write_exports(exports, {**GOOD, **bad})
    raw = scheduled.ingest_exports(spark, exports, os.path.join(scratch, "raw"), os.path.join(scratch, "q"), strict=False)
    assert sorted(r.fault_id for r in raw.collect()) == ["FD1", "FD2", "FD3", "FD4", "FD5", "FD6"]
    assert {r.fault_id: r.fault_time for r in raw.collect()}["FD1"] == dt.date(2019, 3, 4)
    quarantined = sorted((r.export_file, r.line_no, r.reason) for r in spark.read.parquet(os.path.join(scratch, "q")).collect())
    assert quarantined == [
        ("fault_export_20190306_00001.txt", 2, "bad_date"),
        ("fault_export_20190306_00001.txt", 3, "field_count"),
    ]


def test_load_twice_appends_batch_and_returns_same_statistics(spark, scratch):
    exports = os.path.join(scratch, "exports")
    _write_exports(exports, GOOD)
    raw = scheduled.ingest_exports(spark, exports, os.path.join(scratch, "raw"))
    store = FolderStore(os.path.join(scratch, "serving"))
    first = sorted(tuple(r) for r in scheduled.load_fault_tables(spark, raw, store, AS_OF, os.path.join(scratch, "s1")).collect())
    second = sorted(tuple(r) for r in scheduled.load_fault_tables(spark, raw, store, AS_OF, os.path.join(scratch, "s2")).collect())
    assert first == second
    assert {r[-1] for r in first} == {AS_OF}
    clean = 4  # FD4 names a fault as its access method
    assert store.read(spark, "source_data").count() == 2 * clean
    # FD1, FD3 and FD5 are one customer at one place: one site with three tickets.
    assert sorted(r.num for r in store.read(spark, "fault_data").collect()) == [1, 3]
    assert sorted(store.read(spark, "source_data").columns) == sorted(TICKET_COLUMNS)


def test_upsert_replaces_published_tickets_once(spark, scratch, odd):
    store = FolderStore(os.path.join(scratch, "serving"))
    raw = spark.read.parquet(os.path.join(odd, "raw_tickets.parquet"))
    store.write(spark.read.parquet(os.path.join(odd, "source_data.parquet")), "source_data", "overwrite")
    first = sorted(map(tuple, scheduled.upsert_published_tickets(spark, raw, store).collect()))
    assert first == sorted(map(tuple, batch.upsert_source_data(spark, odd).collect()))
    assert sorted(map(tuple, scheduled.upsert_published_tickets(spark, raw, store).collect())) == first
    assert sorted(map(tuple, store.read(spark, "source_data").collect())) == first


def test_late_export_files_are_ingested(spark, scratch):
    exports, work = os.path.join(scratch, "exports"), os.path.join(scratch, "work")
    _write_exports(exports, GOOD)
    assert scheduled.ingest_exports_incrementally(spark, exports, work).count() == 5
    _write_exports(exports, {"fault_export_20190201_00001.txt": [_line("FD9")]})
    a_month_ago = time.time() - 30 * 86_400
    os.utime(os.path.join(exports, "fault_export_20190201_00001.txt"), (a_month_ago, a_month_ago))
    assert scheduled.ingest_exports_incrementally(spark, exports, work).count() == 6


def test_refresh_publishes_every_table(spark, scratch):
    exports = os.path.join(scratch, "exports")
    _write_exports(exports, GOOD)
    store = FolderStore(os.path.join(scratch, "serving"))
    work = os.path.join(scratch, "work")
    counts = {r.table_name: r.row_count for r in scheduled.refresh_fault_reports(spark, exports, store, work, AS_OF).collect()}
    assert list(counts)[:4] == ["raw", "source_data", "fault_data", "statistics"]
    assert set(counts) == {"raw", "source_data", "fault_data", "statistics", *scheduled.REPORT_TABLES}
    assert counts["raw"] == 5 and counts["source_data"] == 4 and counts["portrait"] == 1
    for name in scheduled.REPORT_TABLES:
        assert store.read(spark, name).count() == counts[name]
        parts = glob.glob(os.path.join(work, "csv", name, "part-*.csv"))
        with open(parts[0], encoding="utf-8") as f:
            assert f.readline().strip() == ",".join(store.read(spark, name).columns)
