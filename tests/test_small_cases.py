"""Hand-worked cases for parsing, cleansing, measures, reports and address splitting.

All ticket rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from faultlens.operators import address, cleanse, ingest, measures, reports
from faultlens.schema import RAW_SCHEMA, TICKET_COLUMNS

BASE = ["江苏", "南京", "'T1'", "U1", "0001", "2016-01-05", "1", "2", "3", "焦急", "宽带", "报修", "断纤", "线路", "FTTH", "长河路1号"]


def _line(fields):
    return "\t".join(fields)


def _parse(spark, lines, strict=False):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    return {r.line_id: r for r in ingest.parse_tickets(df, keep=["line_id"], strict=strict).collect()}


def _reasons(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r.reason for r in ingest.quarantine_lines(df).collect()}
    return [got.get(i) for i in range(len(lines))]


def test_parse_base_line(spark):
    row = _parse(spark, [_line(BASE)])[0]
    assert row.fault_id == "T1" and row.user_number == "0001"
    assert row.fault_time == dt.date(2016, 1, 5) and (row.value1, row.value2, row.value3) == (1, 2, 3)
    assert row.detail == "长河路1号" and row.province == "江苏"


def test_parse_field_variants(spark):
    lines = [
        _line(BASE[:9]),
        _line(BASE[:9] + [""] + BASE[10:]),
        _line(BASE) + "\t\t",
        _line(BASE[:5] + ["2016-1-5"] + BASE[6:]),
        _line([" 江苏 ", "南京　"] + BASE[2:]),
        _line(BASE[:2] + ["' T9 '"] + BASE[3:]),
    ]
    rows = _parse(spark, lines)
    assert all(getattr(rows[0], c) is None for c in TICKET_COLUMNS[9:])
    assert rows[1].mood is None and rows[1].service == "宽带" and rows[1].detail == "长河路1号"
    assert rows[2].asDict() == {**rows[2].asDict(), **{k: v for k, v in _parse(spark, [_line(BASE)])[0].asDict().items() if k != "line_id"}}
    assert rows[3].fault_time == dt.date(2016, 1, 5)
    assert rows[4].province == "江苏" and rows[4].city == "南京　"
    assert rows[5].fault_id == "T9"


def test_quarantine_reasons_in_rule_order(spark):
    lines = [
        _line(BASE),
        _line(BASE[:5] + ["2016/01/05"] + BASE[6:]),
        _line(BASE[:5] + ["2016-01-05 10:00:00"] + BASE[6:]),
        _line(BASE[:5] + ["2016-02-30"] + BASE[6:]),
        _line(BASE[:6] + [""] + BASE[7:]),
        _line(BASE[:6] + ["x"] + BASE[7:]),
        _line(BASE[:6] + [" 7"] + BASE[7:]),
        _line(BASE[:6] + ["2147483648"] + BASE[7:]),
        _line(BASE[:8]),
        _line(BASE + ["extra"]),
        "",
        _line(BASE[:5] + ["bad"] + ["x"] + BASE[7:]),
        _line(BASE[:6] + ["-5", "+3"] + BASE[8:]),
    ]
    assert _reasons(spark, lines) == [
        None, "bad_date", "bad_date", "bad_date", "bad_int", "bad_int", "bad_int", "bad_int",
        "field_count", "field_count", "field_count", "bad_date", None,
    ]


def test_strict_parse_fails_on_invalid_line(spark):
    with pytest.raises(Exception, match="invalid ticket line"):
        list(_parse(spark, [_line(BASE), _line(BASE[:8])], strict=True).values())


def _raw(spark, rows):
    full = []
    for r in rows:
        values = dict.fromkeys(RAW_SCHEMA.fieldNames())
        values.update(r)
        values.setdefault("received_at", dt.datetime(2020, 1, 1))
        full.append(tuple(values[c] for c in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_SCHEMA)


REQUIRED = {"fault_id": "T1", "province": "江苏", "city": "南京", "user_id": "U1", "fault_time": dt.date(2016, 1, 5)}


def test_cleanse_defaults_order_and_filters(spark):
    rows = [
        {},
        {**REQUIRED, "fault_id": None},
        REQUIRED,
        {**REQUIRED, "fault_id": "T2", "fault_time": dt.date(2016, 2, 1), "acs_way": "FTTH"},
        {**REQUIRED, "fault_id": "T2", "fault_time": dt.date(2016, 1, 5), "acs_way": "ADSL"},
        {**REQUIRED, "fault_id": "T3", "fault_time": dt.date(2016, 1, 1), "acs_way": "线路故障"},
        {**REQUIRED, "fault_id": "T3", "fault_time": dt.date(2016, 2, 1), "acs_way": "FTTH"},
        {**REQUIRED, "fault_id": "T4", "province": "黑龙江"},
        {**REQUIRED, "fault_id": "T5", "city": "一二三四五六七八九十"},
        {**REQUIRED, "fault_id": "T6", "city": "一二三四五六七八九十一"},
        {**REQUIRED, "fault_id": "T7", "fault_type": "过长的类型"},
        {**REQUIRED, "fault_id": " T8\t", "mood": "  "},
    ]
    clean = {r.fault_id: r for r in cleanse.cleanse_tickets(_raw(spark, rows)).collect()}
    assert set(clean) == {"T1", "T2", "T5", "T8"}
    t1 = clean["T1"]
    assert (t1.user_number, t1.value1, t1.mood, t1.service, t1.fault, t1.fault_type, t1.acs_way, t1.detail) == (
        "未预留电话", 0, "无", "未标注", "未知错误", "未知类型", "未知接入方式", "未知地址",
    )
    assert clean["T2"].acs_way == "ADSL"
    assert clean["T8"].mood == "无"


def test_step_counts_never_increase(spark):
    rows = [{}, REQUIRED, REQUIRED, {**REQUIRED, "fault_id": "T2", "acs_way": "x故障"}]
    counts = [r.rows_left for r in cleanse.cleanse_step_counts(_raw(spark, rows)).orderBy("step_no").collect()]
    assert counts == [4, 3, 3, 2, 2, 2, 1, 1]


SITES = [
    ("江苏", "南京", "a", "U1", "FTTH", "线路", "断纤", 5),
    ("江苏", "南京", "b", "U3", "FTTH", "线路", "断纤", 2),
    ("江苏", "南京", "a", "U2", "FTTH", "线路", "断纤", 1),
    ("江苏", "苏州", "c", "U4", "ADSL", "终端", "掉线", 1),
    ("浙江", "杭州", "d", "U5", "ADSL", "终端", "掉线", 3),
]


@pytest.fixture()
def sites(spark):
    return spark.createDataFrame(
        SITES, "province string, city string, detail string, user_id string, acs_way string, fault_type string, fault string, num long"
    )


def test_statistics_on_small_sites(sites):
    as_of = dt.datetime(2024, 1, 1)
    got = [
        (r.city, r.fault_address_num, r.again_address_num, r.fault_num, r.again_num, r.statistics_id, r.insert_time)
        for r in measures.fault_statistics(sites, as_of).orderBy("statistics_id").collect()
    ]
    assert got == [
        ("南京", 3, 2, 8, 5, 1, as_of),
        ("苏州", 1, 0, 1, 0, 2, as_of),
        ("杭州", 1, 1, 3, 2, 3, as_of),
    ]


def test_reports_on_small_sites(sites):
    stats = measures.unnumbered_statistics(sites)

    def rows(df, *cols):
        return [tuple(r[c] for c in cols) for r in df.orderBy("id").collect()]

    assert rows(reports.city_fault_totals(stats), "city", "fault_sum") == [("南京", 8), ("苏州", 1), ("杭州", 3)]
    assert rows(reports.city_site_totals(stats), "city", "address_sum") == [("南京", 3), ("苏州", 1), ("杭州", 1)]
    assert rows(reports.top_faults(sites), "fault", "sum") == [("断纤", 8), ("掉线", 4)]
    assert rows(reports.fault_type_totals(sites), "fault_type", "sum") == [("线路", 8), ("终端", 4)]
    assert rows(reports.top_access_methods(stats), "acs_way", "sum") == [("ADSL", 2), ("FTTH", 1)]
    for fn, expected in [
        (reports.province_sites, [("江苏", 4), ("浙江", 1)]),
        (reports.province_repeat_sites, [("江苏", 2), ("浙江", 1)]),
        (reports.province_faults, [("江苏", 9), ("浙江", 3)]),
        (reports.province_repeat_faults, [("江苏", 5), ("浙江", 2)]),
    ]:
        assert rows(fn(stats), "province", "sum") == expected
    assert rows(reports.risk_tiers(sites), "type", "count") == [
        ("中危用户", 1), ("低危用户", 1), ("高危用户", 1), ("普通用户", 2),
    ]
    singles = sites.filter("num = 1")
    assert rows(reports.risk_tiers(singles), "type", "count") == [("高危用户", None), ("普通用户", 2)]
    assert sorted(tuple(r) for r in reports.union_tiers(singles).collect()) == [("普通用户", 2), ("高危用户", None)]


def test_portrait_and_trend(spark):
    base = {"fault_id": "T", "province": "江苏", "city": "南京", "user_id": "U1", "user_number": "1",
            "detail": "d", "received_at": dt.datetime(2020, 1, 1)}
    days = [(dt.date(2015, 12, 31), "焦急"), (dt.date(2016, 1, 1), "焦急"), (dt.date(2016, 1, 31), "无"), (dt.date(2016, 3, 1), "无")]
    tickets = _raw(spark, [{**base, "fault_id": f"T{i}", "fault_time": d, "mood": m} for i, (d, m) in enumerate(days)])
    assert reports.user_portrait(tickets).count() == 2
    trend = [(r.fault_time, r["count"], r.id) for r in reports.monthly_trend(tickets).orderBy("id").collect()]
    assert trend == [("2016-01", 2, 1), ("2016-03", 1, 2)]


ADDRESSES = [
    ("青云县白石镇1号", "青云县", "白石镇", "1号"),
    ("东海青云区长河街道1号", "青云区", "长河街道", "1号"),
    ("市青云区长河路1号", "青云区", None, "长河路1号"),
    ("青云区长河街道办事处5号", "青云区", "长河街道办", "事处5号"),
    ("阳光小区2号", "阳光小区", None, "2号"),
    ("长河路3号", None, None, "长河路3号"),
    ("青云县白石镇", "青云县", None, "白石镇"),
    (" 青云县白石镇1号", "青云县", "白石镇", "1号"),
    ("", None, None, None),
    (None, None, None, None),
]


def test_address_segments(spark):
    df = spark.createDataFrame([(i, a[0]) for i, a in enumerate(ADDRESSES)], "i int, detail string")
    got = {r.i: (r.county, r.town, r.street) for r in address.segment_addresses(df).collect()}
    assert [got[i] for i in range(len(ADDRESSES))] == [a[1:] for a in ADDRESSES]


def test_filter_counties_drops_false_counties(spark):
    df = spark.createDataFrame([(i, a[0]) for i, a in enumerate(ADDRESSES)], "i int, detail string")
    terms = spark.createDataFrame([("小区", "住宅"), ("小区", "住宅"), ("超市", "商业")], "term string, kind string")
    kept = {r.i for r in address.filter_counties(address.segment_addresses(df), terms).collect()}
    assert kept == {0, 1, 2, 3, 6, 7}
