"""A burst ends with the first gap of an hour, wherever the stream was cut or restarted. All tickets are made up."""

from __future__ import annotations

import datetime as dt
import os

from faultlens.schema import RAW_SCHEMA
from faultlens.streaming import jobs

START = dt.datetime(2024, 1, 1)


def _ticket(minutes, city, user, ticket="T"):
    row = {f.name: None for f in RAW_SCHEMA.fields}
    at = START + dt.timedelta(minutes=minutes)
    return row | {"fault_id": f"{ticket}{minutes}{user}", "province": "p", "city": city, "user_id": user, "received_at": at}


def test_bursts_across_batches_and_restarts(spark, scratch):
    just_under = 60 - 1 / 60_000_000
    batches = [
        [_ticket(0, "a", "u1"), _ticket(0, "a", "u1"), _ticket(0, "b", "u1"), _ticket(0, "c", "u1")],
        [_ticket(just_under, "a", "u2"), _ticket(60, "b", "u2"), _ticket(59, "c", "u1")],
        [_ticket(60, "b", "u3"), _ticket(100, "a", "u3"), _ticket(110, "b", "u4"), _ticket(118, "c", "u1")],
        [_ticket(10_000, "end", "u")],
    ]
    out, source = jobs.Output(os.path.join(scratch, "out")), os.path.join(scratch, "in")
    for rows in batches:
        spark.createDataFrame([tuple(r.values()) for r in rows], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.start_fault_bursts(spark.readStream.schema(RAW_SCHEMA).parquet(source), out).awaitTermination()
    minute = lambda m: START + dt.timedelta(minutes=m)
    # City b's second ticket comes a full hour after its first; city c has one customer only.
    assert sorted(map(tuple, jobs.fault_bursts(spark, out).collect())) == [
        ("p", "a", minute(0), minute(100), 3, 3),
        ("p", "b", minute(60), minute(110), 3, 3),
    ]
