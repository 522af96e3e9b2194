"""Repeat and history jobs against plain Python over the same tickets."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest

from faultlens.plans import batch
from faultlens.schema import SITE_KEY, TICKET_COLUMNS, UNKNOWN_ADDRESS


@pytest.fixture(scope="module", params=["tiny", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tickets(spark, tables_dir):
    return batch.upsert_source_data(spark, tables_dir).collect()


def test_hot_accounts(spark, tables_dir):
    repeats, provinces = Counter(), defaultdict(list)
    for site in batch.repeat_sites(spark, tables_dir).collect():
        repeats[site.province, site.user_id] += site.repeats
    for (province, user), n in repeats.items():
        provinces[province].append((-n, user))
    expected = {
        (p, user, -n, -n / -sum(x for x, _ in users), rank)
        for p, users in provinces.items()
        for rank, (n, user) in enumerate(sorted(users), 1)
    }
    assert {tuple(r) for r in batch.hot_accounts(spark, tables_dir).collect()} == expected


def test_repeat_fault_intervals(spark, tables_dir, tickets):
    sites = defaultdict(list)
    for t in tickets:
        sites[tuple(t[c] for c in SITE_KEY)].append(t.fault_time)
    expected = set()
    for site, days in sites.items():
        days.sort()
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        if gaps:
            expected.add((*site, len(days), float(statistics.median(gaps)), max(gaps)))
    assert {tuple(r) for r in batch.repeat_fault_intervals(spark, tables_dir).collect()} == expected


def test_fault_follow_ups(spark, tables_dir, tickets):
    placed = [t for t in tickets if t.detail != UNKNOWN_ADDRESS]
    premises = defaultdict(set)
    for t in placed:
        premises[t.province, t.city, t.user_id, t.detail].add((t.fault_time, t.fault))
    followed, overall = Counter(), Counter()
    for t in placed:
        near = premises[t.province, t.city, t.user_id, t.detail]
        for fault in {f for day, f in near if 1 <= (day - t.fault_time).days <= 30}:
            followed[t.fault, fault] += 1
            overall[fault] += 1
    totals = Counter(t.fault for t in placed)
    rows = {(r.fault, r.next_fault): r for r in batch.fault_follow_ups(spark, tables_dir).collect()}
    assert rows.keys() == followed.keys()
    for (fault, after), r in rows.items():
        share = followed[fault, after] / totals[fault]
        assert (r.tickets, r.followed) == (totals[fault], followed[fault, after])
        assert r.share == pytest.approx(share) and r.lift == pytest.approx(share / (overall[after] / len(placed)))


def test_ticket_history(spark, tables_dir):
    def order(values):
        """Smaller values first, nulls last."""
        return [(v is None, 0 if v is None else v) for v in values]

    padding = "".join(map(chr, range(0x21)))
    records = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(f"{tables_dir}/raw_tickets.parquet").collect():
        values = tuple((r[c].strip(padding) or None) if isinstance(r[c], str) else r[c] for c in TICKET_COLUMNS)
        if values[0] is not None:
            records[values[0]][r.received_at].append(values)
    expected = set()
    for moments in records.values():
        versions = []
        for at in sorted(moments):
            values = min(moments[at], key=order)
            if not versions or versions[-1][0] != values:
                versions.append((values, at))
        ends = [at for _, at in versions[1:]] + [None]
        expected |= {(*values, i, at, end) for i, ((values, at), end) in enumerate(zip(versions, ends), 1)}
    assert {tuple(r) for r in batch.ticket_history(spark, tables_dir).collect()} == expected
