"""Jobs over a tables folder: each applies one operator to its whole table.

The operators return texts, spans and token ids; most jobs add digests of
those, so that results stay small and two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import read_table
from ..session import work_folder
from . import decontamination, html_text, mixing, packing, quality, simhash, token_counts, toxicity, url_filter, warc

TOKENIZER_FILE = "word_bpe_49k.json"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which items."""
    overlap = decontamination.benchmark_overlap(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def toxicity_chain(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityChain:
    """A chain fitted on the labelled documents of a tables folder."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return toxicity.fit_chain(toxicity.labelled_sample(documents, labels))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic, overall and by category, and the verdict."""
    judged = toxicity.classify(read_table(spark, tables_dir, "documents"), toxicity_chain(spark, tables_dir))
    return judged.select("doc_id", "is_toxic", "toxicity", "toxicity_by_category")


def token_counts_by_document(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of words and greedy word pieces."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file(tokenizer_dir, VOCABULARY_FILE))
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold, as read back from them."""
    archives = work_folder(spark, "warc-archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), archives)

    def page_id(record_id: str):
        return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")

    stored_digest = F.regexp_extract("payload_digest", "^sha1:(.*)$", 1)
    return warc.read_archives(spark, archives).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(stored_digest).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed; combinations are mined from pages whose id has a label."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.join(labels, pages.page_id == labels.doc_id).select("url", F.coalesce(bad, F.lit(False)).alias("bad"))
    return url_filter.judge_urls(pages, url_filter.mine_rules(labelled))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
