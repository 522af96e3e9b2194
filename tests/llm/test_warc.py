"""Archives read back as written, with payloads that imitate records. The pages are made up for the test."""

from __future__ import annotations

import glob
import hashlib
import random

import pytest

from faultlens.llm import warc

FAKE = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n"


def read(spark, path):
    return sorted(
        ((r.record_type, r.record_id, r.refers_to, r.payload_bytes, bytes(r.payload), r.payload_digest) for r in warc.read_archives(spark, path).collect()),
        key=str,
    )


def expected(rows):
    largest = {}
    for page_id, _, text in rows:
        largest[text or ""] = max(largest.get(text or "", -1), page_id)
    out = []
    for page_id, _, text in rows:
        payload = (text or "").encode()
        original = largest[text or ""] if len(payload) >= 1000 else page_id
        revisit = original != page_id
        out.append((
            "revisit" if revisit else "response", f"<urn:page:{page_id}>", f"<urn:page:{original}>" if revisit else None,
            len(payload), b"" if revisit else payload, f"sha1:{hashlib.sha1(payload).hexdigest()}",
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("split_bytes", ["700", "9000", "128m"])
def test_round_trip_with_fake_records_in_payloads(spark, scratch, split_bytes):
    rng = random.Random(6)
    texts = [None, "", "\r\n\r\n", "é" * 499, "é" * 500, "x" * 1000, "WARC/1.1\r\n", FAKE.format(0), FAKE.format(5) + "abcde" + FAKE.format(10**6)]
    texts += ["a" + FAKE.format(rng.randint(0, 900)) * rng.randint(1, 4) + "b" * rng.randint(0, 600) for _ in range(60)]
    texts += [FAKE.format(3) + "xyz" + FAKE.format(2) + "ab"]
    rows = [(i, f"http://x/{i}\r\nA: b", rng.choice(texts)) for i in range(250)] + [(1000 + i, None, t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = f"{scratch}/archives"
    warc.write_archives(pages, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        assert read(spark, path) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_split_layout_may_change_while_reading(spark, scratch):
    rows = [(i, f"http://x/{i}", FAKE.format(3) + "x" * (i % 700)) for i in range(300)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), f"{scratch}/archives")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        archives = warc.read_archives(spark, f"{scratch}/archives")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        found = sorted((r.record_id, bytes(r.payload).decode()) for r in archives.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == sorted((f"<urn:page:{i}>", text) for i, _, text in rows)


def test_empty_table_and_truncated_archive(spark, scratch):
    pages = spark.createDataFrame([(1, "http://x", "one"), (2, "http://x", "two"), (2, "http://x", "two")], "page_id long, url string, html string")
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert read(spark, f"{scratch}/none") == []
    warc.write_archives(pages.coalesce(1), f"{scratch}/some")
    (file,) = glob.glob(f"{scratch}/some/part-*")
    whole = open(file, "rb").read()
    with open(f"{scratch}/broken.warc", "wb") as broken:
        broken.write(whole + b"WARC/1.1\r\nno header end")
    assert [r[4] for r in read(spark, f"{scratch}/broken.warc")] == [b"one", b"two", b"two"]


def test_records_that_end_in_a_line_break_at_a_read_buffer_edge(spark, scratch):
    """The line reader fills buffers of 64 KB; record k ends k - 20 bytes after the k-th edge."""

    def record(name, block):
        header = f"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: http://x/WARC/1.1\r\nContent-Length: {len(block):06}\r\n\r\n"
        return (header + block + "\r\n\r\n").encode()

    archive, names = b"", []
    for k in range(1, 41):
        names += [f"filler-{k:02}", f"revisit-{k:02}"]
        revisit = record(names[-1], "HTTP/1.1 200 OK\r\n\r\n")
        room = 65_536 * k + k - 20 - len(archive) - len(revisit) - len(record(names[-2], ""))
        archive += record(names[-2], "x" * room) + revisit
    with open(f"{scratch}/edges.warc", "wb") as file:
        file.write(archive)
    found = warc.read_archives(spark, f"{scratch}/edges.warc")
    assert sorted(r.record_id for r in found.select("record_id").collect()) == sorted(names)
