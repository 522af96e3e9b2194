"""Every job that has a reference statement returns exactly its rows (as a multiset)."""

from __future__ import annotations

import datetime as dt

import pytest

import compare
from faultlens.plans import batch, reference_sql

AS_OF = dt.datetime(2024, 1, 2, 3, 4, 5)

# Jobs stamped with a load time: compared without the stamp, which is checked separately.
STAMPED = {"fault_sites", "fault_statistics", "history_fault_statistics"}

NAMES = [n for n in reference_sql.available() if hasattr(batch, n)]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job = getattr(batch, name)
    df = job(spark, tables_dir, as_of=AS_OF) if name in STAMPED else job(spark, tables_dir)
    con = compare.duck(tables_dir)
    compare.assert_same(df, con, reference_sql.load(name), drop=("insert_time",))
    if name in STAMPED:
        stamps = {r[0] for r in df.select("insert_time").distinct().collect()}
        assert stamps <= {AS_OF}
