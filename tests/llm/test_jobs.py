"""Jobs over a tables folder: ids, joins and digests. All rows are made up for the test."""

from __future__ import annotations

import hashlib

from faultlens.llm import jobs


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_archived_pages_keep_their_ids(spark, scratch):
    long, other = "x" * 1000, "é" * 500
    pages = [(1, long), (5, long), (-3, long), (7, "short"), (8, "short"), (9, None), (10, other)]
    save(spark, scratch, "pages", [(i, f"http://site.net/{i}", html) for i, html in pages], "page_id long, url string, html string")

    def row(page_id, html):
        payload = (html or "").encode()
        revisit = html == long and page_id != 5
        kind = ("revisit", 5) if revisit else ("response", None)
        return (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind)

    assert sorted(map(tuple, jobs.archived_pages(spark, scratch).collect())) == sorted(row(*page) for page in pages)


def test_benchmark_overlap_digests_sorted_item_ids(spark, scratch):
    quote = "one two three four"
    save(spark, scratch, "documents", [(1, f"Before: {quote}."), (2, "clean"), (3, None)], "doc_id long, text string")
    save(spark, scratch, "benchmark", [(9, quote), (10, quote.upper()), (11, "five")], "item_id long, text string")

    def digest(ids):
        return hashlib.sha256(ids.encode()).hexdigest()

    assert sorted(map(tuple, jobs.benchmark_overlap(spark, scratch).collect())) == [
        (1, 5, 4, 2, digest("10,9"), True), (2, 1, 0, 0, digest(""), False), (3, 0, 0, 0, digest(""), False),
    ]


def test_judged_urls_learn_from_labels_of_the_same_id(spark, scratch):
    spam = [(i, f"http://Site.net/pills/{i}?q=1", "a") for i in range(30)]
    news = [(i, f"http://site.net/news/{i}", "b") for i in range(100, 130)]
    ruled = [(200, "http://www.example.org/es/pills", None), (201, None, None), (202, "https://a.com/fr/pills", None)]
    save(spark, scratch, "pages", spam + news + ruled, "page_id long, url string, quality string")
    labels = [(i, 1, 1, "x") for i in range(20)] + [(i, 1, 0, "x") for i in range(100, 120)]
    save(spark, scratch, "labels", labels, "doc_id long, quality int, toxic int, url string")
    expected = [(i, "site.net", f"/pills/{i}", None, "block") for i in range(30)]
    expected += [(i, "site.net", f"/news/{i}", None, "allow") for i in range(100, 130)]
    expected += [
        (200, "www.example.org", "/es/pills", "example.org/es/", "block"), (201, "", "", None, "allow"),
        (202, "a.com", "/fr/pills", "com/fr/", "allow"),
    ]
    assert sorted(map(tuple, jobs.judged_urls(spark, scratch).collect())) == expected


def test_source_mix_takes_no_more_than_the_target_allows(spark, scratch):
    rows = [(i, source, "w " * (i % 5)) for i, source in enumerate([None, "b", "a"] * 40)]
    save(spark, scratch, "documents", rows, "doc_id long, source string, text string")
    mixed = jobs.source_mix(spark, scratch).collect()
    assert sorted((r.doc_id, r["size"]) for r in mixed) == [(i, i % 5) for i, _, _ in rows]
    assert all(0 <= r.taken <= 3 * r["size"] for r in mixed)
    assert abs(sum(r.target for r in mixed if r.doc_id < 3) - sum(r["size"] for r in mixed)) < 1e-6
