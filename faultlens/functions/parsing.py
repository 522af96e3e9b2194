"""Column expressions that validate and parse tab-separated ticket export lines.

A line holds the ticket fields in a fixed order (see ``schema.LINE_POSITIONS``).
Validation follows the export format: 9 to 16 fields once trailing empty fields
are dropped, a ``yyyy-M-d`` calendar date in field 5 and decimal integers in
fields 6 to 8. Dates and integers are checked exactly as written; text fields
are stripped of padding and blank text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import INT_COLUMNS, LINE_POSITIONS, STRING_COLUMNS
from .strings import blank_to_null

MIN_FIELDS = 9
MAX_FIELDS = 16

# \z, not $, which would also match before a final line break.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Reasons a line is rejected, in the order they are checked.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"
REASON_BAD_INT = "bad_int"


def split_fields(line: Column) -> Column:
    """All tab-separated fields, trailing empty ones included."""
    return F.split(line, "\t", -1)


def field_count(line: Column) -> Column:
    """Fields once trailing empty fields are dropped; an empty line has one."""
    return F.size(F.split(F.rtrim(line, F.lit("\t")), "\t", -1))


def parse_date(text: Column) -> Column:
    """``yyyy-M-d`` (1-2 digit month and day) forming a real calendar date, else null."""
    matched = F.coalesce(text.rlike(DATE_PATTERN), F.lit(False))
    parts = F.split(text, "-", 3)
    year, month, day = (F.get(parts, i).try_cast("int") for i in range(3))
    month_ok = matched & (year >= 1) & month.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day.between(1, days_in_month), F.make_date(year, month, day)))


def parse_int(text: Column) -> Column:
    """An optional sign and decimal digits within the 32-bit range, else null."""
    return F.when(F.coalesce(text.rlike(INT_PATTERN), F.lit(False)), text.try_cast("int"))


def ticket_fields(fields: Column) -> dict[str, Column]:
    """The 16 ticket columns parsed from a line's fields; those that do not parse are null."""
    parsed = {}
    for name, pos in LINE_POSITIONS.items():
        raw = F.get(fields, pos)
        if name == "fault_id":
            parsed[name] = blank_to_null(F.translate(raw, "'", ""))
        elif name in STRING_COLUMNS:
            parsed[name] = blank_to_null(raw)
        elif name in INT_COLUMNS:
            parsed[name] = parse_int(raw)
        else:
            parsed[name] = parse_date(raw)
    return parsed


def rejection_reason(line: Column, fields: Column | None = None) -> Column:
    """The first rule a line breaks, or null for a valid line.

    ``fields`` is a column that already holds the line's fields; without it
    the line is split again for every check.
    """
    fields = split_fields(line) if fields is None else fields
    count = field_count(line)
    ints_ok = F.lit(True)
    for name in INT_COLUMNS:
        ints_ok = ints_ok & parse_int(F.get(fields, LINE_POSITIONS[name])).isNotNull()
    return (
        F.when((count < MIN_FIELDS) | (count > MAX_FIELDS), F.lit(REASON_FIELD_COUNT))
        .when(parse_date(F.get(fields, LINE_POSITIONS["fault_time"])).isNull(), F.lit(REASON_BAD_DATE))
        .when(~ints_ok, F.lit(REASON_BAD_INT))
    )
