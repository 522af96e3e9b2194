"""Cleansing: from landed tickets to clean tickets.

Each step is a ``DataFrame -> DataFrame`` function; ``cleanse_tickets`` chains
them in the order the published data depends on. Deduplication runs before the
validity filters, so an invalid surviving copy removes its ticket.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import Order, asc, keep_first
from ..functions.strings import blank_to_null
from ..schema import (
    ACCESS_METHOD_FAULT_TERM,
    MAX_CITY_LENGTH,
    MAX_FAULT_TYPE_LENGTH,
    MAX_PROVINCE_LENGTH,
    REQUIRED_COLUMNS,
    STRING_COLUMNS,
    TICKET_COLUMNS,
    TICKET_DEFAULTS,
)

# Columns after fault_id and fault_time, in table order: the tie-breakers of deduplication.
_TIE_BREAK_COLUMNS = [c for c in TICKET_COLUMNS if c not in ("fault_id", "fault_time")]

# Survivor rule of a clean ticket: earliest fault day, then the smaller values in table order.
CLEANSE_SURVIVOR_ORDER: list[Order] = asc("fault_time", *_TIE_BREAK_COLUMNS)


def stage_strings(df: DataFrame, columns: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    """Strip padding (code points up to U+0020) from text fields; blank text becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: blank_to_null(F.col(c)) for c in present})


def drop_blank_rows(df: DataFrame, columns: Sequence[str] = TICKET_COLUMNS) -> DataFrame:
    """Remove rows in which every ticket column is null (empty text is not null)."""
    return df.dropna(how="all", subset=list(columns))


def require_fields(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Remove rows missing any field a ticket cannot do without."""
    return df.dropna(how="any", subset=list(columns))


def dedup_tickets(df: DataFrame, prefer_complete: bool = True) -> DataFrame:
    """One row per fault_id (null ids form one group), the survivor chosen by a fixed rule.

    Survivor: a row with province, city, user_id and fault_time all present
    (when ``prefer_complete``), then the earliest fault_time, then the smaller
    values of the remaining columns in table order (binary text order, nulls
    last), then the earliest ``received_at`` when the table has it.
    """
    order: list[Order] = []
    if prefer_complete:
        complete = (
            F.col("province").isNotNull()
            & F.col("city").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("fault_time").isNotNull()
        )
        order.append(Order(~complete, nulls_last=True))
    order += asc("fault_time", *_TIE_BREAK_COLUMNS)
    if "received_at" in df.columns:
        order += asc("received_at")
    return keep_first(df, ["fault_id"], order)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = TICKET_DEFAULTS) -> DataFrame:
    """Replace nulls in the optional ticket fields by their default values."""
    return df.fillna({c: v for c, v in defaults.items() if c in df.columns})


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Remove rows that still hold a null in any column."""
    return df.dropna(how="any")


def filter_access_method(df: DataFrame, term: str = ACCESS_METHOD_FAULT_TERM) -> DataFrame:
    """Keep rows whose access method is present and does not contain ``term``."""
    acs = F.col("acs_way")
    return df.filter(acs.isNotNull() & ~acs.contains(term))


def filter_field_lengths(
    df: DataFrame,
    max_province: int = MAX_PROVINCE_LENGTH,
    max_city: int = MAX_CITY_LENGTH,
    max_fault_type: int = MAX_FAULT_TYPE_LENGTH,
) -> DataFrame:
    """Keep rows whose province, city and fault type are present and short enough (code points)."""
    return df.filter(
        (F.length("province") <= max_province)
        & (F.length("city") <= max_city)
        & (F.length("fault_type") <= max_fault_type)
    )


def cleanse_tickets(raw: DataFrame, **length_limits: int) -> DataFrame:
    """Landed tickets to clean tickets (16 columns, no nulls, one row per fault_id)."""
    staged = stage_strings(raw.select(*TICKET_COLUMNS))
    present = require_fields(drop_blank_rows(staged))
    survivors = keep_first(present, ["fault_id"], CLEANSE_SURVIVOR_ORDER)
    filled = drop_incomplete_rows(fill_defaults(survivors))
    return filter_field_lengths(filter_access_method(filled), **length_limits).select(*TICKET_COLUMNS)


CLEANSE_STEPS = [
    "input",
    "drop_blank_rows",
    "require_fields",
    "dedup_tickets",
    "fill_defaults",
    "drop_incomplete_rows",
    "filter_access_method",
    "filter_field_lengths",
]


def cleanse_step_counts(raw: DataFrame, **length_limits: int) -> DataFrame:
    """Rows left after each cleansing step: (step_no, step, rows_left).

    Two aggregations: conditional counts over the staged input for the row
    filters before deduplication, and over the survivors for those after it.
    """
    limits = {
        "max_province": MAX_PROVINCE_LENGTH,
        "max_city": MAX_CITY_LENGTH,
        "max_fault_type": MAX_FAULT_TYPE_LENGTH,
        **length_limits,
    }
    staged = stage_strings(raw.select(*TICKET_COLUMNS))
    not_blank = functools.reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in TICKET_COLUMNS])
    required = F.lit(True)
    for c in REQUIRED_COLUMNS:
        required = required & F.col(c).isNotNull()
    before = staged.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(not_blank).alias("s2"),
        F.count_if(not_blank & required).alias("s3"),
    )
    present = require_fields(drop_blank_rows(staged))
    filled = fill_defaults(keep_first(present, ["fault_id"], CLEANSE_SURVIVOR_ORDER))
    complete = F.lit(True)
    for c in filled.columns:
        complete = complete & F.col(c).isNotNull()
    acs_ok = F.col("acs_way").isNotNull() & ~F.col("acs_way").contains(ACCESS_METHOD_FAULT_TERM)
    lengths_ok = (
        (F.length("province") <= limits["max_province"])
        & (F.length("city") <= limits["max_city"])
        & (F.length("fault_type") <= limits["max_fault_type"])
    )
    after = filled.agg(
        F.count(F.lit(1)).alias("s4"),
        F.count(F.lit(1)).alias("s5"),
        F.count_if(complete).alias("s6"),
        F.count_if(complete & acs_ok).alias("s7"),
        F.count_if(complete & acs_ok & F.coalesce(lengths_ok, F.lit(False))).alias("s8"),
    )

    def stacked(agg: DataFrame, numbers: Sequence[int]) -> DataFrame:
        pairs = ", ".join(f"{n}, '{CLEANSE_STEPS[n - 1]}', s{n}" for n in numbers)
        return agg.selectExpr(f"stack({len(numbers)}, {pairs}) AS (step_no, step, rows_left)")

    return (
        stacked(before, [1, 2, 3])
        .unionByName(stacked(after, [4, 5, 6, 7, 8]))
        .select(F.col("step_no").cast("int"), "step", F.col("rows_left").cast("long"))
    )
