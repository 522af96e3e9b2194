"""Outages, trend breaks, sequences, rolling customers, reported statistics and predictions against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from faultlens.operators import outages, prediction, reported, sequences, trends
from faultlens.plans import batch
from faultlens.schema import SITE_KEY, STAT_KEY, TICKET_DEFAULTS, UNKNOWN_ADDRESS

DAY = dt.timedelta(1)


@pytest.fixture(scope="module")
def tickets(spark, odd):
    return batch.upsert_source_data(spark, odd).collect()


def expected_outages(tickets):
    """Day by day over the calendar of every city."""
    cities = defaultdict(lambda: defaultdict(list))
    for t in tickets:
        cities[t["province"], t["city"]][t["fault_time"]].append(t)
    first = min(t["fault_time"] for t in tickets)
    found = set()
    for city, days in cities.items():
        users = lambda day: len({t["user_id"] for t in days.get(day, [])})
        run = []
        for day in [min(days) + i * DAY for i in range((max(days) - min(days)).days + 2)]:
            mean = sum(users(day - i * DAY) for i in range(1, 29)) / 28
            if day >= first + 28 * DAY and users(day) >= 3 and users(day) > mean + 3 * math.sqrt(mean):
                run.append(day)
            elif run:
                rows = [t for d in run for t in days[d]]
                counts = Counter(t["fault"] for t in rows)
                main = min(counts, key=lambda f: (-counts[f], f))
                found.add((*city, run[0], run[-1], len({t["user_id"] for t in rows}), len(rows), main))
                run = []
    return found


def test_detect_outages(spark, odd, tickets):
    expected = expected_outages([t.asDict() for t in tickets])
    assert expected and {tuple(r) for r in batch.detect_outages(spark, odd).collect()} == expected


def test_outages_of_made_up_cities(spark):
    rng = random.Random(1)
    start = dt.date(2020, 1, 1)
    rows = [(f"P{c}", "C", f"U{rng.randrange(60)}", start + rng.randrange(200) * DAY, rng.choice("ab")) for c in range(3) for _ in range(150 * c)]
    rows += [("P1", "C", f"U{i}", start + (60 + i // 9) * DAY, rng.choice("ab")) for i in range(27)]
    rows += [("P2", "C", "U1", start + 80 * DAY, "a")] * 50  # one busy customer is no outage
    df = spark.createDataFrame(rows, "province string, city string, user_id string, fault_time date, fault string")
    expected = expected_outages([dict(zip(df.columns, r)) for r in rows])
    assert any(last > first for _, _, first, last, *_ in expected)
    assert {tuple(r) for r in outages.detect_outages(df).collect()} == expected
    assert outages.detect_outages(df.limit(0)).collect() == []


def best_by_trying_all(counts):
    """The best segmentation among all, cheapest first, then fewest cuts, then earliest cuts."""
    n = len(counts)
    price = 3 * np.mean(np.diff(counts) ** 2) / 2 * math.log(n)
    tried = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            runs = np.split(counts, list(cuts))
            tried.append((sum(((r - r.mean()) ** 2).sum() for r in runs) + k * price, k, list(cuts)))
    least = min(tried)[0]
    return min((k, cuts) for cost, k, cuts in tried if cost <= least * (1 + 1e-9) + 1e-12)[1]


def test_best_cuts():
    rng = np.random.default_rng(3)
    series = [rng.integers(0, 4, rng.integers(2, 11)) * 1.0 for _ in range(60)]
    series += [np.repeat([3.0, 90.0, 20.0], 4) + rng.normal(size=12), np.repeat([1.0, 0.0], 5), np.zeros(6), np.ones(1)]
    for counts in series:
        expected = best_by_trying_all(counts) if len(counts) > 1 else []
        assert trends.best_cuts(counts) == expected, counts
        assert trends.best_cuts(counts * 7) == expected


def test_trend_breaks_fill_gaps(spark):
    # Made-up provinces: one with steady tickets, one whose level rises in 2017-01, one that falls silent.
    months = [f"{y}-{m:02d}" for y in (2016, 2017) for m in range(1, 13)]
    rows = [("flat", m, 5) for m in months]
    rows += [("up", m, (10 if m < "2017" else 60) + i % 2) for i, m in enumerate(months)]
    rows += [("gone", m, 40 + i % 3) for i, m in enumerate(months[:9])]
    df = spark.createDataFrame(rows, "province string, fault_time string, count long")
    got = {(r.province, r.month): (r.before, r.after) for r in trends.trend_breaks(df, "2016-01").collect()}
    assert got == {("up", "2017-01"): (10.5, 60.5), ("gone", "2016-10"): (41.0, 0.0)}
    assert trends.trend_breaks(df.limit(0), "2016-01").collect() == []


def occurs(sequence, days):
    """Whether days (sets of faults, in order) hold the sequence, each fault on a later day."""
    at = 0
    for faults in days:
        at += at < len(sequence) and sequence[at] in faults
    return at == len(sequence)


def test_fault_sequences(spark, tiny):
    histories = defaultdict(lambda: defaultdict(set))
    for t in batch.upsert_source_data(spark, tiny).collect():
        if t.detail != UNKNOWN_ADDRESS:
            histories[t.province, t.city, t.user_id, t.detail][t.fault_time].add(t.fault)
    base = [[days[d] for d in sorted(days)] for days in histories.values() if len(days) > 1]
    faults = {f for days in base for day in days for f in day}
    expected, grown = {}, [()]
    while grown:  # a sequence can only be frequent if it is without its last fault
        counts = {(*s, f): sum(occurs((*s, f), days) for days in base) for s in grown for f in faults}
        grown = [s for s, n in counts.items() if n >= 0.05 * len(base)]
        expected |= {s: (counts[s], counts[s] / len(base)) for s in grown if len(s) > 1}
    got = {tuple(r.faults): (r.premises, r.share) for r in batch.fault_sequences(spark, tiny, min_share=0.05).collect()}
    assert expected and got == expected
    nothing = spark.createDataFrame([], "sequence array<array<string>>")
    assert sequences.fault_sequences(nothing).collect() == []


def test_rolling_distinct_accounts(spark, odd):
    users = defaultdict(lambda: defaultdict(set))
    for t in spark.read.parquet(f"{odd}/source_data.parquet").collect():
        users[t.province][t.fault_time].add(t.user_id)
    last = max(max(days) for days in users.values())
    got = {(r.province, r.day): (r.accounts_30, r.accounts_365) for r in batch.rolling_distinct_accounts(spark, odd).collect()}
    assert len(got) == sum((last - min(days)).days + 1 for days in users.values())
    errors = []
    for (province, day), estimates in got.items():
        for estimate, length in zip(estimates, (30, 365)):
            exact = len(set().union(*(users[province].get(day - i * DAY, ()) for i in range(length))))
            assert abs(estimate - exact) <= max(1, 0.15 * exact) and (exact or not estimate)
            errors += [(estimate / exact - 1) ** 2] if exact >= 100 else []
    assert not errors or math.sqrt(sum(errors) / len(errors)) <= 0.03


def test_statistics_as_reported(spark, odd):
    versions = batch.ticket_history(spark, odd).collect()
    month_after = lambda t: dt.datetime(t.year + t.month // 12, t.month % 12 + 1, 1)
    at, last = (month_after(f(v.valid_from for v in versions)) for f in (min, max))
    expected = {}
    while at <= last:
        sites = Counter()
        for v in versions:
            if v.valid_from <= at and (v.valid_to is None or v.valid_to > at):
                t = {c: TICKET_DEFAULTS.get(c) if x is None else x for c, x in v.asDict().items()}
                if None in (t["fault_id"], t["province"], t["city"], t["user_id"], t["fault_time"]) or "故障" in t["acs_way"]:
                    continue
                if len(t["province"]) <= 2 and len(t["city"]) <= 10 and len(t["fault_type"]) <= 4:
                    sites[tuple(t[c] for c in SITE_KEY)] += 1
        for site, n in sites.items():
            group = dict(zip(SITE_KEY, site))
            row = expected.setdefault((at, *(group[c] for c in STAT_KEY)), [0, 0, 0, 0])
            for i, x in enumerate([1, n > 1, n, n - 1]):
                row[i] += x
        at = month_after(at)
    got = {tuple(r)[:5]: list(r)[5:] for r in batch.statistics_as_reported(spark, odd).collect()}
    assert got == expected
    assert reported.statistics_as_reported(batch.ticket_history(spark, odd).limit(0)).collect() == []


def test_predict_repeat_faults(spark, odd, tickets):
    rows = {tuple(r[c] for c in SITE_KEY): r for r in batch.predict_repeat_faults(spark, odd).collect()}
    cutoff = max(t.fault_time for t in tickets) - 90 * DAY
    sites = defaultdict(list)
    for t in tickets:
        sites[tuple(t[c] for c in SITE_KEY)].append(t.fault_time)
    known = {s: sum(d <= cutoff for d in days) for s, days in sites.items() if min(days) <= cutoff}
    assert {s: r.num for s, r in rows.items()} == known
    assert all(r.repeated == any(cutoff < d <= cutoff + 90 * DAY for d in sites[s]) for s, r in rows.items())
    share = sum(r.repeated for r in rows.values()) / len(rows)
    error = sum((r.score - r.repeated) ** 2 for r in rows.values()) / len(rows)
    assert sum(r.repeated for r in rows.values()) >= 100 and error < 0.95 * share * (1 - share)


def test_later_tickets_change_no_score(spark):
    rng = random.Random(8)
    start = dt.date(2020, 1, 1)
    rows = [(*["x"] * 6, str(s), start + rng.randrange(500) * DAY, 1) for s in range(80) for _ in range(1 + s % 7)]
    schema = ", ".join(f"{c} string" for c in SITE_KEY) + ", fault_time date, tickets long"
    cutoff = start + 400 * DAY
    scores = []
    for known in (rows, [r for r in rows if r[-2] <= cutoff]):
        result = prediction.predict_repeat_faults(spark.createDataFrame(known, schema).coalesce(1), cutoff).collect()
        scores.append({r.fault: r.score for r in result})
    assert scores[0] == pytest.approx(scores[1]) and len(set(scores[0].values())) > 10
    single = prediction.predict_repeat_faults(spark.createDataFrame(rows[:1], schema), dt.date(2030, 1, 1)).collect()
    assert len(single) == 1 and 0 <= single[0].score <= 1
