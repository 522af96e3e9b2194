"""Export lines to typed tickets, with a quarantine of lines that break the format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import rejection_reason, split_fields, ticket_fields
from ..schema import TICKET_COLUMNS


class InvalidTicketLine(RuntimeError):
    """Raised by strict parsing when an export line breaks the format."""


def _checked(lines: DataFrame, line_col: str, strict: bool, context: list[str]) -> DataFrame:
    if not strict:
        return lines
    reason = rejection_reason(F.col(line_col))
    where = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in context])
    failure = F.raise_error(F.concat(F.lit("invalid ticket line "), where, F.lit(": "), reason))
    # A filter, so column pruning cannot drop the check.
    return lines.filter(F.when(reason.isNull(), F.lit(True)).otherwise(failure.cast("boolean")))


def parse_tickets(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, strict: bool = True
) -> DataFrame:
    """One typed ticket per line: ``keep`` columns followed by the 16 ticket columns.

    Fields that do not parse are null. In strict mode any line the quarantine
    would reject fails the job instead.
    """
    keep = list(keep or [])
    checked = _checked(lines, line_col, strict, keep or [line_col])
    parsed = ticket_fields(F.col("_fields"))
    split = checked.select(*keep, split_fields(F.col(line_col)).alias("_fields"))
    return split.select(*keep, *[parsed[c].alias(c) for c in TICKET_COLUMNS])


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``reason``: the first rule it breaks, or null when it is valid."""
    # A column of its own, so that each line is split once and not for every check.
    split = lines.withColumn("_fields", split_fields(F.col(line_col)))
    return split.withColumn("reason", rejection_reason(F.col(line_col), F.col("_fields"))).drop("_fields")


def quarantine_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that break the format, with the first rule each breaks as ``reason``."""
    return lines.withColumn("reason", rejection_reason(F.col(line_col))).filter(F.col("reason").isNotNull())


def valid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that pass every rule."""
    return lines.filter(rejection_reason(F.col(line_col)).isNull())


def export_quality(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per export file: lines received, lines valid, and lines rejected by each rule."""
    from ..functions.parsing import REASON_BAD_DATE, REASON_BAD_INT, REASON_FIELD_COUNT

    reason = rejection_reason(F.col(line_col))
    tagged = lines.select("export_file", reason.alias("reason"))
    return tagged.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in (REASON_FIELD_COUNT, REASON_BAD_DATE, REASON_BAD_INT)],
    )
