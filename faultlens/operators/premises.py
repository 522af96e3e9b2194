"""Matching ticket addresses, misspelt ones included, to the official address register.

Two addresses can only match if they lie in the same city, hold the same numbers
and differ in few characters. Such texts share most of their character pairs, so
at least one of the rarest few pairs of each must be common to both. Addresses
are therefore joined on city, numbers and a rare pair, and only those that meet
are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import UNKNOWN_ADDRESS

EDIT_SHARE = 5  # one edit for every five characters
_PLACE = ["province", "city"]
_BLOCK = [*_PLACE, "numbers"]
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_SPACES = "\t\n\x0b\x0c\r 　"


def comparable(address: Column) -> Column:
    """An address with plain digits and without white space."""
    return F.translate(address, _FULL_WIDTH_DIGITS + _SPACES, "0123456789")


def _texts(rows: DataFrame, address_col: str) -> DataFrame:
    text = comparable(F.col(address_col))
    numbers = F.concat_ws(",", F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)))
    return rows.withColumn("text", text).withColumn("numbers", numbers)


def _rare_pairs(texts: DataFrame) -> DataFrame:
    """Each text with every one of its rarest pairs of neighbouring characters, its start counting as one.

    A text of m characters and one that matches it are at most k = m / 4 edits
    apart. Each edit spoils two pairs, so the rarest pair they have in common is
    among the 2k + 1 rarest of both.
    """
    marked = F.concat(F.lit("^"), F.col("text"))
    places = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)))
    pairs = F.array_distinct(F.transform(places, lambda i: F.substring(marked, i, F.lit(2))))
    found = texts.select("*", F.explode(pairs).alias("pair"))
    found = found.withColumn("uses", F.count(F.lit(1)).over(Window.partitionBy(*_BLOCK, "pair")))
    ordered = found.groupBy(*texts.columns).agg(F.sort_array(F.collect_list(F.struct("uses", "pair"))).alias("ordered"))
    rarest = F.slice("ordered", F.lit(1), 2 * F.floor(F.length("text") / 4).cast("int") + 1)
    return ordered.select(*texts.columns, F.explode(rarest["pair"]).alias("pair"))


def match_premises(tickets: DataFrame, register: DataFrame, edit_share: int = EDIT_SHARE) -> DataFrame:
    """Every ticket address with the registered premises it most likely means.

    A match is in the same city, holds the same numbers and is at most one edit
    (a character more, less or replaced) for every ``edit_share`` characters of
    the longer text away. The fewest edits win, on a tie the smaller premises_id;
    without a match premises_id, address and edits are null. Unknown addresses
    are left out. tickets counts the distinct tickets of the address.
    """
    known = tickets.filter(F.col("detail") != UNKNOWN_ADDRESS)
    details = _texts(known.groupBy(*_PLACE, "detail").agg(F.count_distinct("fault_id").alias("tickets")), "detail")
    asked = details.select(*_BLOCK, "text").distinct()
    premises = F.min(F.struct("premises_id", "address")).alias("premises")
    registered = _texts(register, "address").groupBy(*_BLOCK, "text").agg(premises)
    registered = registered.join(asked.select(*_BLOCK).distinct(), _BLOCK, "left_semi")

    sides = asked.withColumn("ours", F.lit(True)).unionByName(registered.select(*_BLOCK, "text", F.lit(False).alias("ours")))
    rare = _rare_pairs(sides)
    met = rare.filter("ours").drop("ours").join(
        rare.filter(~F.col("ours")).select(*_BLOCK, "pair", F.col("text").alias("other")), [*_BLOCK, "pair"]
    )
    longer = F.greatest(F.length("text"), F.length("other"))
    near = met.filter(edit_share * F.abs(F.length("text") - F.length("other")) <= longer).select(*_BLOCK, "text", "other").distinct()
    near = near.withColumn("edits", F.levenshtein("text", "other")).filter(edit_share * F.col("edits") <= longer)
    candidates = near.join(registered.withColumnRenamed("text", "other"), [*_BLOCK, "other"])
    best = candidates.groupBy(*_BLOCK, "text").agg(F.min(F.struct("edits", "premises")).alias("best"))
    return details.join(best, [*_BLOCK, "text"], "left").select(
        *_PLACE, "detail", F.col("best.premises.premises_id"), F.col("best.premises.address"), F.col("best.edits"), "tickets"
    )
