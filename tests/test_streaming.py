"""Streaming jobs follow the cleansing rule across micro-batches and restarts.

All tickets below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

from faultlens.schema import RAW_SCHEMA
from faultlens.streaming import jobs


def _ticket(fault_id, day, detail="A", user="U1", acs="FTTH", province="江苏", received=0):
    values = dict.fromkeys(RAW_SCHEMA.fieldNames())
    values.update(
        fault_id=fault_id, province=province, city="南京市", user_id=user, fault_time=day, fault="断纤",
        fault_type="线路", acs_way=acs, detail=detail, received_at=dt.datetime(2020, 1, 1) + dt.timedelta(hours=received),
    )
    return tuple(values[c] for c in RAW_SCHEMA.fieldNames())


BATCHES = [
    [_ticket("T1", dt.date(2019, 5, 1), received=0), _ticket("T2", dt.date(2019, 5, 2), received=1)],
    # A later copy of T1 with an earlier fault day wins and moves it to another site and month.
    [_ticket("T1", dt.date(2019, 4, 1), detail="B", received=2)],
    [
        _ticket("T3", dt.date(2019, 5, 3), acs="线路故障", received=3),
        _ticket("T4", dt.date(2019, 5, 3), province="黑龙江", received=4),
        _ticket("T5", dt.date(2019, 5, 4), received=5),
        _ticket("T6", dt.date(2019, 5, 5), received=6),
    ],
]


def _replay(spark, scratch, start):
    source, out = os.path.join(scratch, "arriving"), jobs.Output(os.path.join(scratch, "out"))
    for wave in (BATCHES[:2], BATCHES[2:]):
        for rows in wave:
            spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        start(stream, out).awaitTermination()
    return out


def test_sites_follow_replaced_survivors(spark, scratch):
    out = _replay(spark, scratch, jobs.start_fault_sites)
    got = {(r.detail, r.num) for r in jobs.fault_sites(spark, out).collect()}
    assert got == {("A", 3), ("B", 1)}


def test_statistics_and_trend_follow_replaced_survivors(spark, scratch):
    out = _replay(spark, scratch, jobs.start_fault_statistics)
    (row,) = jobs.fault_statistics(spark, out).collect()
    assert (row.fault_address_num, row.again_address_num, row.fault_num, row.again_num) == (2, 1, 4, 2)
    trend_out = _replay(spark, os.path.join(scratch, "trend"), jobs.start_monthly_trend)
    trend = {(r.fault_time, r["count"]) for r in jobs.monthly_trend(spark, trend_out).collect()}
    assert trend == {("2019-04", 1), ("2019-05", 3)}


def test_first_arrivals_and_alerts(spark, scratch):
    out = _replay(spark, scratch, jobs.start_first_arrivals)
    first = {r.fault_id: r.detail for r in jobs.first_arrivals(spark, out).collect()}
    assert first["T1"] == "A" and len(first) == 6
    alerts_out = _replay(spark, os.path.join(scratch, "alerts"), jobs.start_repeat_alerts)
    alerts = [(r.fault_id, r.detail) for r in jobs.repeat_alerts(spark, alerts_out).collect()]
    # Site A counts first arrivals T1, T2, T5, T6 (T3 and T4 fail the filters): T6 is the fourth.
    assert alerts == [("T6", "A")]


def test_first_arrivals_keep_their_state_on_disk(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    source = os.path.join(scratch, "arriving")
    spark.createDataFrame(BATCHES[0], RAW_SCHEMA).write.parquet(source)
    query = jobs.start_first_arrivals(spark.readStream.schema(RAW_SCHEMA).parquet(source), jobs.Output(f"{scratch}/out"))
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(setting) == before


def test_compacted_logs_give_the_same_results(spark, scratch):
    import functools

    cases = [
        (jobs.start_fault_statistics, jobs.fault_statistics),
        (jobs.start_monthly_trend, jobs.monthly_trend),
        (jobs.start_repeat_alerts, jobs.repeat_alerts),
        (jobs.start_first_arrivals, jobs.first_arrivals),
    ]
    for i, (start, read) in enumerate(cases):
        plain = _replay(spark, os.path.join(scratch, f"plain{i}"), functools.partial(start, compact_every=0))
        compacted = _replay(spark, os.path.join(scratch, f"compact{i}"), functools.partial(start, compact_every=1))
        assert sorted(map(tuple, read(spark, plain).collect())) == sorted(map(tuple, read(spark, compacted).collect()))
    assert os.path.isdir(os.path.join(scratch, "compact0", "out", "survivors", "_base"))


def test_a_small_batch_is_kept_in_one_part(spark, scratch):
    source, out = os.path.join(scratch, "arriving"), jobs.Output(os.path.join(scratch, "out"))
    rows = [_ticket(f"T{i}", dt.date(2019, 5, 1), received=i) for i in range(64)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(source)
    jobs.start_monthly_trend(spark.readStream.schema(RAW_SCHEMA).parquet(source), out).awaitTermination()
    assert [r["count"] for r in jobs.monthly_trend(spark, out).collect()] == [64]
    assert len(spark.read.parquet(out.path("survivors/batch_id=0")).inputFiles()) == 1
