"""Ticket history: merging batches into the published table, and all versions of a ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import Order, asc, keep_first
from ..schema import RAW_COLUMNS, TICKET_COLUMNS
from .cleanse import CLEANSE_SURVIVOR_ORDER, stage_strings


def upsert_tickets(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """One current row per fault_id: the batch row wins; otherwise the first existing row.

    Existing rows are ordered as in cleansing (earliest fault day, then the
    smaller values in table order), so exact repeats collapse. Running it again
    with the same batch changes nothing.
    """
    both = batch.select(*TICKET_COLUMNS, F.lit(0).alias("_origin")).unionByName(
        existing.select(*TICKET_COLUMNS, F.lit(1).alias("_origin"))
    )
    return keep_first(both, ["fault_id"], [Order("_origin")] + CLEANSE_SURVIVOR_ORDER).select(*TICKET_COLUMNS)


def ticket_history(landed: DataFrame) -> DataFrame:
    """Every version of each ticket with the time it was valid; the last one has no end.

    Padding alone is no change. Of records that landed at the same moment the
    one with the smaller values counts; a record equal to the one before it
    starts no new version. Records without a fault_id are left out.
    """
    records = stage_strings(landed.select(*RAW_COLUMNS)).filter(F.col("fault_id").isNotNull())
    records = keep_first(records, ["fault_id", "received_at"], asc(*TICKET_COLUMNS))
    timeline = Window.partitionBy("fault_id").orderBy("received_at")
    content = F.struct(*TICKET_COLUMNS)
    changed = records.withColumn("_changed", ~content.eqNullSafe(F.lag(content).over(timeline))).filter("_changed")
    return changed.select(
        *TICKET_COLUMNS,
        F.row_number().over(timeline).cast("long").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(timeline).alias("valid_to"),
    )
