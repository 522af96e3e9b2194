"""Splitting a free-text address into county, town and street.

Addresses read ``[county][town]street``. The pattern is matched from the start
with lazy quantifiers: an optional stray leading 县/市/区 or white space, a
county of 1-5 characters plus 县/区/市, a town of 1-6 characters plus one of
乡/镇/街道办/街道/办事处/地区 (tried in that order), then the rest as the street
(at least one character). A county match of 5 or 6 characters loses its first
two, which are usually the tail of a city name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The address pattern (Java regular expression; \s is ASCII white space).
ADDRESS_PATTERN = r"^(\s+|县|市|区)?(.{1,5}?(县|区|市))?(.{1,6}?(乡|镇|街道办|街道|办事处|地区))?(.+)"

_COUNTY_GROUP, _TOWN_GROUP, _STREET_GROUP = 2, 4, 6
_CITY_TAIL = 2  # characters dropped from a county match of 5 or 6 characters


def _group(address: Column, idx: int) -> Column:
    return F.nullif(F.regexp_extract(address, ADDRESS_PATTERN, idx), F.lit(""))


def address_parts(address: Column) -> dict[str, Column]:
    """county, town and street of an address; unmatched parts and null or empty input give null."""
    county = _group(address, _COUNTY_GROUP)
    return {
        "county": F.when(F.length(county) >= 5, F.substring(county, _CITY_TAIL + 1, 8)).otherwise(county),
        "town": _group(address, _TOWN_GROUP),
        "street": _group(address, _STREET_GROUP),
    }


def substrings(text: Column, max_length: Column | None = None) -> Column:
    """Every non-empty substring of ``text`` (up to ``max_length`` characters), as an array."""
    n = F.length(text)
    longest = n if max_length is None else F.least(n, max_length)
    every = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.transform(
                F.sequence(F.lit(0), F.least(longest, n - i + 1) - 1),
                lambda k: F.substring(text, i, k + 1),
            ),
        )
    )
    return F.when(n > 0, every).otherwise(F.array().cast("array<string>"))
