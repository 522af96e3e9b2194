"""Table schemas, column groups and the fixed values of the fault-ticket data model.

A *ticket* is one reported fault. A *site* is one distinct
(province, city, detail, user_id, acs_way, fault_type, fault): the same customer
reporting the same fault at the same place over the same access line. Sites with
more than one ticket are *repeat faults*.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 ticket columns, in published column order.
TICKET_COLUMNS = [
    "fault_id",
    "province",
    "city",
    "user_id",
    "user_number",
    "fault_time",
    "value1",
    "value2",
    "value3",
    "mood",
    "service",
    "service_detail",
    "fault",
    "fault_type",
    "acs_way",
    "detail",
]

# Landed tickets carry the time they arrived.
RAW_COLUMNS = TICKET_COLUMNS + ["received_at"]

INT_COLUMNS = ["value1", "value2", "value3"]
STRING_COLUMNS = [c for c in TICKET_COLUMNS if c not in INT_COLUMNS and c != "fault_time"]

# A ticket without these cannot be placed or dated, so cleansing drops it.
REQUIRED_COLUMNS = ["fault_id", "province", "city", "user_id", "fault_time"]

# Position of each ticket column within a tab-separated export line.
LINE_POSITIONS = {
    "province": 0,
    "city": 1,
    "fault_id": 2,
    "user_id": 3,
    "user_number": 4,
    "fault_time": 5,
    "value1": 6,
    "value2": 7,
    "value3": 8,
    "mood": 9,
    "service": 10,
    "service_detail": 11,
    "fault": 12,
    "fault_type": 13,
    "acs_way": 14,
    "detail": 15,
}

# One fault site.
SITE_KEY = ["province", "city", "detail", "user_id", "acs_way", "fault_type", "fault"]

# The grouping of the fault statistics table.
STAT_KEY = ["province", "city", "acs_way", "fault"]

MEASURE_COLUMNS = ["fault_address_num", "again_address_num", "fault_num", "again_num"]

# Default values that stand for a missing optional field in a clean ticket.
TICKET_DEFAULTS = {
    "user_number": "未预留电话",  # no phone on file
    "value1": 0,
    "value2": 0,
    "value3": 0,
    "mood": "无",  # no mood shown
    "service": "未标注",  # unlabelled
    "service_detail": "未标注",  # unlabelled
    "fault": "未知错误",  # unknown error
    "fault_type": "未知类型",  # unknown type
    "acs_way": "未知接入方式",  # unknown access method
    "detail": "未知地址",  # unknown address
}

NO_MOOD = TICKET_DEFAULTS["mood"]
UNKNOWN_ADDRESS = TICKET_DEFAULTS["detail"]

# An access-method value containing this word names a fault, not an access line.
ACCESS_METHOD_FAULT_TERM = "故障"

# Longest allowed province, city and fault type, in characters.
MAX_PROVINCE_LENGTH = 2
MAX_CITY_LENGTH = 10
MAX_FAULT_TYPE_LENGTH = 4

# Risk tier labels by tickets per site: 1, 2, 3 and more than 3.
RISK_TIER_LABELS = ["普通用户", "低危用户", "中危用户", "高危用户"]

_STRING = T.StringType()

TICKET_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DateType() if c == "fault_time" else T.IntegerType() if c in INT_COLUMNS else _STRING,
            True,
        )
        for c in TICKET_COLUMNS
    ]
)

RAW_SCHEMA = T.StructType(TICKET_SCHEMA.fields + [T.StructField("received_at", T.TimestampType(), True)])

# Export lines as delivered by the ticketing system.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("export_file", _STRING, False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", _STRING, False),
    ]
)
