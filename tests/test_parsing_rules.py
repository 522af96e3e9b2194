"""Line validation agrees with a plain Python statement of the rules on many generated fields."""

from __future__ import annotations

import calendar
import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from faultlens.functions.parsing import field_count, parse_date, parse_int
from faultlens.sources.jdbc import read_jdbc, write_jdbc


def python_date(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    if not m:
        return None
    y, mo, d = map(int, m.groups())
    if y < 1 or not 1 <= mo <= 12 or not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    return dt.date(y, mo, d)


def python_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def python_field_count(line):
    return max(1, len(line.rstrip("\t").split("\t"))) if line.rstrip("\t") else 1


def _samples(seed=11, n=3000):
    rng = random.Random(seed)
    alphabet = "0123456789-+/ :x\t１"
    fixed = ["2016-01-05", "2016-1-5", "2016-02-29", "2015-02-29", "2016-13-01", "2016-00-10", "0000-01-01",
             "2016-01-32", "20160105", "2016/01/05", " 2016-01-05", "2016-01-05 10:00:00", "未知", "",
             "+7", "-0", "007", "2147483647", "2147483648", "-2147483648", "-2147483649", " 3", "1.0", "x", "+", "-",
             "3\n", "3\r", "2020-01-05\n", "2020-01-05\r\n"]
    out = list(fixed)
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            out.append(f"{rng.randint(0, 9999):04d}-{rng.randint(0, 14)}-{rng.randint(0, 33)}")
        elif kind < 0.7:
            out.append(("+" if rng.random() < 0.2 else "-" if rng.random() < 0.2 else "") + str(rng.randint(0, 2**33)))
        else:
            out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))))
    return out


def test_date_and_int_rules_match_brute_force(spark):
    texts = _samples()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_date(F.col("t")).alias("d"), parse_int(F.col("t")).alias("i")).collect()
    for r in got:
        assert r.d == python_date(r.t), r.t
        assert r.i == python_int(r.t), r.t


def test_field_count_matches_brute_force(spark):
    rng = random.Random(5)
    lines = ["", "\t", "\t\t", "a", "a\t", "\ta", "a\t\r", "a\t\t\n"] + [
        "\t".join(rng.choice(["", "x", "y z"]) for _ in range(rng.randint(1, 20))) for _ in range(500)
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    for r in df.select("line", field_count(F.col("line")).alias("n")).collect():
        assert r.n == python_field_count(r.line), repr(r.line)


def test_jdbc_arguments_are_checked(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        write_jdbc(df, "jdbc:none://nowhere", "t", mode="upsert")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://nowhere", "t", column="x")
