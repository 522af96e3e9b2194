"""The command line lists the jobs and runs one over a tables folder."""

from __future__ import annotations

import os

from faultlens.__main__ import main


def test_list_and_run(spark, tiny, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "fault_statistics" in listed and "jdbc_scan" not in listed
    out = os.path.join(scratch, "site_count")
    assert main(["run", "site_count", "--tables", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{tiny}/source_data.parquet").select(
        "province", "city", "acs_way", "fault"
    ).distinct().count()
