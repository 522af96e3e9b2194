"""Address enrichment: county, town and street, and fault measures below city level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.address import address_parts, substrings
from ..schema import SITE_KEY
from .measures import count_sites, site_measures


def segment_addresses(df: DataFrame, address_col: str = "detail") -> DataFrame:
    """Add ``county``, ``town`` and ``street`` split from the address column."""
    return df.withColumns(address_parts(F.col(address_col)))


def false_counties(counties: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Distinct county values that contain any of the terms as a substring.

    Works on distinct values only: every substring of each distinct county is
    matched against the distinct terms with an equi-join, so the cost grows
    with the vocabulary, not with the ticket count, and no pair of county and
    term is ever enumerated. Substrings longer than the longest term are not
    generated.
    """
    vocabulary = terms.select(F.col(term_col).alias("_term")).filter(F.col("_term") != "").distinct()
    longest = vocabulary.agg(F.max(F.length("_term"))).first()[0] or 0
    distinct = counties.select("county").filter(F.col("county").isNotNull()).distinct()
    pieces = distinct.select("county", F.explode(substrings(F.col("county"), F.lit(longest))).alias("_term"))
    return pieces.join(vocabulary, "_term", "left_semi").select("county").distinct()


def filter_counties(segments: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Keep rows whose county is present and contains none of the terms."""
    present = segments.filter(F.col("county").isNotNull())
    return present.join(false_counties(present, terms, term_col), "county", "left_anti").select(*segments.columns)


COUNTY_KEY = ["province", "city", "county", "acs_way", "fault"]
TOWN_KEY = ["province", "city", "county", "town"]


def county_fault_statistics(tickets: DataFrame, terms: DataFrame) -> DataFrame:
    """Fault measures per (province, city, county, acs_way, fault) over tickets with a true county."""
    kept = filter_counties(segment_addresses(tickets), terms)
    # The county is a function of the address, so adding it keeps the sites unchanged.
    sites = count_sites(kept, SITE_KEY + ["county"])
    return site_measures(sites, COUNTY_KEY)


def town_fault_statistics(tickets: DataFrame) -> DataFrame:
    """Fault measures per (province, city, county, town) over tickets whose address names a town."""
    with_town = segment_addresses(tickets).filter(F.col("town").isNotNull())
    sites = count_sites(with_town, SITE_KEY + ["county", "town"])
    return site_measures(sites, TOWN_KEY)
