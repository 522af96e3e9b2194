"""Approximate measures stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

import compare
from faultlens.plans import batch


def _within(est, exact):
    if exact <= 10:
        return est == exact
    return abs(est - exact) <= 0.2 * exact


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_users_per_city_estimates(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = compare.duck(tables_dir)
    exact = dict(
        ((p, c), n)
        for p, c, n in con.execute(
            "SELECT province, city, count(DISTINCT user_id) FROM raw_tickets "
            "WHERE province IS NOT NULL AND city IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {(r.province, r.city): r.est_users for r in batch.approx_users_per_city(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_site_num_percentiles_ranks(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = compare.duck(tables_dir)
    nums = {}
    for province, num in con.execute(
        "SELECT province, count(*) FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault"
    ).fetchall():
        nums.setdefault(province, []).append(num)
    got = {r.province: r for r in batch.approx_site_num_percentiles(spark, tables_dir).collect()}
    assert got.keys() == nums.keys()
    for province, values in nums.items():
        values.sort()
        row = got[province]
        assert row.n_sites == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a num value"
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values)
