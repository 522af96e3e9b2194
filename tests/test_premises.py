"""Ticket addresses matched to the register against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from faultlens.operators import premises
from faultlens.plans import batch
from faultlens.schema import UNKNOWN_ADDRESS

PLAIN = str.maketrans("０１２３４５６７８９", "0123456789", "\t\n\x0b\x0c\r 　")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compare_all(tickets, register):
    numbers = lambda text: tuple(re.findall("[0-9]+", text))
    places, ids = defaultdict(list), defaultdict(set)
    for premises_id, province, city, address in register:
        text = address.translate(PLAIN)
        places[province, city, numbers(text)].append((premises_id, address, text))
    for fault_id, province, city, detail in tickets:
        if detail != UNKNOWN_ADDRESS:
            ids[province, city, detail].add(fault_id)
    found = set()
    for (province, city, detail), named in ids.items():
        text = detail.translate(PLAIN)
        scored = [(edits(text, t), i, a, len(t)) for i, a, t in places[province, city, numbers(text)]]
        fitting = [(e, i, a) for e, i, a, length in scored if 5 * e <= max(length, len(text))]
        e, i, a = min(fitting, default=(None, None, None))
        found.add((province, city, detail, i, a, e, len(named)))
    return found


def test_given_addresses(spark, odd):
    tickets = spark.read.parquet(f"{odd}/source_data.parquet").select("fault_id", "province", "city", "detail").collect()
    register = spark.read.parquet(f"{odd}/address_register.parquet").select("premises_id", "province", "city", "address").collect()
    expected = compare_all(tickets, register)
    assert {tuple(r) for r in batch.fuzzy_premises(spark, odd).collect()} == expected
    assert any(e[5] for e in expected)


def test_misspelt_short_and_long_addresses(spark):
    rng = random.Random(6)
    register = [(i, "p", "c", "".join(rng.choices("甲乙丙丁1", k=rng.randint(0, 14)))) for i in range(300)]
    register += [(900, "p", "c", "长" * 1000 + "路1号"), (901, "p", "c", ""), (902, "p", "c", "a b")]
    tickets = [("x", "p", "c", "长" * 900 + "路１号"), ("x", "p", "c", "　"), ("x", "p", "c", "ab"), ("y", "p", "c", UNKNOWN_ADDRESS)]
    for i, (_, _, _, address) in enumerate(register[:300]):
        text = list(address)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at : at + rng.randint(0, 1)] = rng.choices("甲乙丙丁戊", k=rng.randint(0, 1))
        tickets.append((f"t{i}", "p", "c", "".join(text)))
    ours = spark.createDataFrame(tickets, "fault_id string, province string, city string, detail string")
    theirs = spark.createDataFrame(register, "premises_id long, province string, city string, address string")
    assert {tuple(r) for r in premises.match_premises(ours, theirs).collect()} == compare_all(tickets, register)
