"""String cleanup expressions shared by parsing and cleansing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: controls, tab, line breaks and space.
# U+3000 (ideographic space) is text, not padding, and is kept.
PADDING_CHARACTERS = "".join(chr(code) for code in range(0x21))


def strip_padding(col: Column) -> Column:
    """Remove leading and trailing characters with a code point at most U+0020."""
    return F.trim(col, F.lit(PADDING_CHARACTERS))


def blank_to_null(col: Column) -> Column:
    """Strip padding and turn the empty result into null."""
    return F.nullif(strip_padding(col), F.lit(""))
