"""Batch jobs over the ticket tables.

Every job takes the session and the folder holding the tables, reads what it
needs (Spark prunes columns and pushes filters into the Parquet scan) and
returns the result lazily. Jobs that publish stamped tables take ``as_of``;
left out, it is the run's load time, read once per session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timestamps
from ..functions.timestamps import resolve_as_of
from ..functions.ordering import asc, desc
from ..operators import (
    address,
    approx,
    cleanse,
    history,
    ingest,
    measures,
    outages,
    prediction,
    premises,
    recurrence,
    relational,
    reported,
    reports,
    rolling,
    sequences,
    trends,
)
from ..schema import SITE_KEY
from ..session import work_folder
from .tables import read_table, written


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_data")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_tickets")



def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.count_sites(_source(spark, tables_dir))


def _statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.unnumbered_statistics(_sites(spark, tables_dir))


# Cleansing steps over landed tickets, values as stored.


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.drop_blank_rows(_raw(spark, tables_dir))


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.require_fields(_raw(spark, tables_dir))


def dedup_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.dedup_tickets(_raw(spark, tables_dir))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.fill_defaults(_raw(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.drop_incomplete_rows(_raw(spark, tables_dir))


def filter_access_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.filter_access_method(_raw(spark, tables_dir))


def filter_field_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.filter_field_lengths(_raw(spark, tables_dir))


def cleanse_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed tickets to the clean-ticket table."""
    return written(cleanse.cleanse_tickets(_raw(spark, tables_dir)), "clean-tickets")


def cleanse_step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.cleanse_step_counts(_raw(spark, tables_dir))


# Sites and measures over published clean tickets.


def fault_sites(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return measures.fault_sites(_source(spark, tables_dir), resolve_as_of(spark, as_of))


def site_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.site_count(_sites(spark, tables_dir))


def repeat_site_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.repeat_site_count(_sites(spark, tables_dir))


def fault_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.fault_count(_sites(spark, tables_dir))


def repeat_fault_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.repeat_fault_count(_sites(spark, tables_dir))


def fault_statistics(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    return measures.fault_statistics(_sites(spark, tables_dir), resolve_as_of(spark, as_of))


def join_repeat_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = _sites(spark, tables_dir)
    return measures.join_repeat_measures(measures.site_count(sites), measures.repeat_site_count(sites))


def join_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = _sites(spark, tables_dir)
    site_side = measures.join_repeat_measures(measures.site_count(sites), measures.repeat_site_count(sites))
    ticket_side = measures.join_repeat_measures(measures.fault_count(sites), measures.repeat_fault_count(sites))
    return measures.join_all_measures(site_side, ticket_side)


# Reports.


def city_fault_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_fault_totals(_statistics(spark, tables_dir))


def city_site_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_site_totals(_statistics(spark, tables_dir))


def top_faults(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.top_faults(_sites(spark, tables_dir), k)


def fault_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fault_type_totals(_sites(spark, tables_dir))


def top_access_methods(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return reports.top_access_methods(_statistics(spark, tables_dir), k)


def province_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.province_sites(_statistics(spark, tables_dir))


def province_repeat_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.province_repeat_sites(_statistics(spark, tables_dir))


def province_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.province_faults(_statistics(spark, tables_dir))


def province_repeat_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.province_repeat_faults(_statistics(spark, tables_dir))


def province_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.province_contrast(_statistics(spark, tables_dir))


def user_portrait(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_portrait(_source(spark, tables_dir))


def portrait_mood_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portrait_mood_counts(_source(spark, tables_dir))


def risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_tiers(_sites(spark, tables_dir))


def union_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.union_tiers(_sites(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(_source(spark, tables_dir))


def repeat_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_sites(_sites(spark, tables_dir))


def user_fault_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_fault_summary(_source(spark, tables_dir))


# Generic relational operators applied to the ticket tables.

# Order of the numbered clean-ticket listing: province, newest first, then all other columns.
TICKET_LISTING_ORDER = (
    asc("province")
    + desc("fault_time")
    + asc(
        "fault_id", "city", "user_id", "user_number", "value1", "value2", "value3", "mood",
        "service", "service_detail", "fault", "fault_type", "acs_way", "detail",
    )
)


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tickets numbered 1..n by province, newest fault day first."""
    numbered = relational.number_rows(_source(spark, tables_dir), TICKET_LISTING_ORDER, "row_id")
    return numbered.select("fault_id", "province", "fault_time", "row_id")


def top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` sites with the most tickets."""
    order = desc("num") + asc(*SITE_KEY)
    return relational.top_k(_sites(spark, tables_dir), order, k, "rank")


def stamp_load_time(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    return timestamps.stamp_load_time(_source(spark, tables_dir), resolve_as_of(spark, as_of))


# Export lines.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.spread(read_table(spark, tables_dir, "ticket_lines"))


def parse_tickets(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every export line as a typed ticket keyed by line_id; unparsable fields are null.

    Permissive by default, for inspecting a delivery; pass ``strict=True`` to
    fail on the first invalid line instead.
    """
    return ingest.parse_tickets(_lines(spark, tables_dir), keep=["line_id"], strict=strict)


def quarantine_ticket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: export lines that break the format, with the first rule each breaks."""
    rejected = ingest.quarantine_lines(_lines(spark, tables_dir))
    return written(rejected.select("line_id", "export_file", "line_no", "line", "reason"), "quarantine")


# Addresses.


def segment_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    tickets = _source(spark, tables_dir).select("fault_id", "detail")
    return address.segment_addresses(tickets).select("fault_id", "detail", "county", "town", "street")


def filter_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    segments = segment_addresses(spark, tables_dir)
    return address.filter_counties(segments, read_table(spark, tables_dir, "county_terms"))


def county_fault_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = read_table(spark, tables_dir, "county_terms")
    return address.county_fault_statistics(_source(spark, tables_dir), terms)


def town_fault_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address.town_fault_statistics(_source(spark, tables_dir))


# Approximate measures.


def approx_site_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_site_count(_source(spark, tables_dir))


def approx_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_users_per_city(_raw(spark, tables_dir))


def approx_site_num_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_site_num_percentiles(_source(spark, tables_dir))


# Ticket history.


def upsert_source_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published clean tickets merged with the cleansed batch: one current row per fault_id."""
    batch_clean = cleanse.cleanse_tickets(_raw(spark, tables_dir))
    return history.upsert_tickets(batch_clean, _source(spark, tables_dir))


def history_fault_statistics(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Fault statistics over the whole history: published tickets plus the batch, each ticket once."""
    tickets = upsert_source_data(spark, tables_dir)
    return measures.fault_statistics(measures.count_sites(tickets), resolve_as_of(spark, as_of))


def premise_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets grouped into clusters of shared customers or premises."""
    from ..operators import clusters

    return clusters.premise_clusters(_source(spark, tables_dir))


def repeat_fault_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of repeat tickets per city."""
    return reports.repeat_fault_rate(_source(spark, tables_dir))


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines received, valid, and rejected by rule."""
    return ingest.export_quality(_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed tickets per province and fault month that arrived more than 30 days late."""
    return reports.late_arrivals(_raw(spark, tables_dir))


# How faults come back.


def hot_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's accounts ranked by repeat tickets."""
    return recurrence.hot_accounts(_sites(spark, tables_dir))


def repeat_fault_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and longest days between the tickets of each site with repeats."""
    return recurrence.repeat_fault_intervals(upsert_source_data(spark, tables_dir))


def fault_follow_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which faults follow which at the same premises within 30 days."""
    # The counts are used three times; storing their few columns saves merging the tables again.
    tickets = upsert_source_data(spark, tables_dir).select(*recurrence.PREMISES, "fault_time", "fault")
    path = work_folder(spark, "current-tickets")
    tickets.write.parquet(path)
    return recurrence.fault_follow_ups(spark.read.parquet(path))


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each landed ticket, written as the history table and read back."""
    path = work_folder(spark, "ticket-history")
    history.ticket_history(_raw(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# Warnings and outlooks.


def _current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Some columns of all current tickets, stored because the jobs read them several times."""
    return written(upsert_source_data(spark, tables_dir).select(*columns), "current-tickets")


def detect_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which unusually many customers of a city reported faults."""
    return outages.detect_outages(_current(spark, tables_dir, "province", "city", "user_id", "fault_time", "fault"))


def predict_repeat_faults(spark: SparkSession, tables_dir: str, cutoff: dt.date | str | None = None) -> DataFrame:
    """How likely each site known on ``cutoff`` repeats within 90 days; by default 90 days before the last ticket."""
    tickets = upsert_source_data(spark, tables_dir)
    site_days = written(tickets.groupBy(*SITE_KEY, "fault_time").agg(F.count(F.lit(1)).alias("tickets")), "site-days")
    if cutoff is None:
        latest = site_days.agg(F.max("fault_time")).first()[0] or dt.date.today()
        cutoff = latest - dt.timedelta(prediction.HORIZON_DAYS)
    return prediction.predict_repeat_faults(site_days, dt.date.fromisoformat(str(cutoff)))


def fault_sequences(spark: SparkSession, tables_dir: str, min_share: float = sequences.MIN_SHARE) -> DataFrame:
    """Sequences of faults, each on a later day, that many premises went through."""
    histories = sequences.premises_histories(upsert_source_data(spark, tables_dir))
    return sequences.fault_sequences(written(histories, "premises-histories"), min_share)


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a province's number of tickets changed for good."""
    trend = written(monthly_trend(spark, tables_dir), "monthly-trend")
    return trends.trend_breaks(trend, f"{reports.TREND_START:%Y-%m}")


def rolling_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated customers with faults in the last 30 and 365 days, from one stored sketch per province and day."""
    return rolling.rolling_accounts(written(rolling.daily_accounts(_source(spark, tables_dir)), "daily-accounts"))


def statistics_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fault statistics as they stood at the start of every past month."""
    return reported.statistics_as_reported(ticket_history(spark, tables_dir))


def fuzzy_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket addresses matched to the official address register."""
    return premises.match_premises(_source(spark, tables_dir), read_table(spark, tables_dir, "address_register"))
