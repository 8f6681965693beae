"""The corpus operators with production parameters, each over the whole table it is meant for.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (decontamination, lexical_search, mixing, private_data, quality, repeats, sharding, simhash,
                            token_counts, urls, vectors, warc, whitening)
from cohortlens.llm.common import corpus_table, saved, utf8
from cohortlens.session import fresh_path

SHARDS = 40


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more."""
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(utf8("text")) + 16).cast("long").alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)
    grown = sharding.assign_shards(placed, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    return sharding.number_slots(grown).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mix = mixing.mix_sources(corpus_table(spark, folder, "documents"))
    return mix.select("doc.doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies", "out_shards")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def run_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and group of near-duplicates."""
    return vectors.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


QUALITY_SHRINKAGE = 0.1
MIN_QUALITY = 0.3


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good text; the model never sees the held-out fifth's labels."""
    measured = saved(corpus_table(spark, folder, "documents")
                     .select("doc_id", quality.statistics(F.col("text")).alias("statistics")))
    taught = corpus_table(spark, folder, "labels").filter(~quality.held_out(F.col("doc_id")))
    model = quality.fit_quality(measured, taught, QUALITY_SHRINKAGE)
    return (measured.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                            quality.quality_score(model, F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int")))


ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by its address; a page's label is that of the document its path ends in."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    labels = (corpus_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("id"))
              .agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")).alias("good")))
    number = F.regexp_extract(urls.url_path(F.col("url")), r"([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    labelled = (pages.withColumn("number", F.when(number != "", number).cast("bigint"))
                .join(labels, F.col("number") == F.col("id"), "left"))
    return urls.filter_urls(labelled, ALLOWED_URLS, BLOCKED_URLS, "good").select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def run_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data, as positions in its text."""
    found = private_data.find_private_data(corpus_table(spark, folder, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in private_data.KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(private_data.spans_text(F.col("strict")), 256).alias("base_sha256"),
                        private_data.spans_text(F.col("spans")).alias("spans"))


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones already hold, and a digest of the rest."""
    return repeats.remove_repeats(corpus_table(spark, folder, "documents"), with_text=False).drop("kept")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.contaminated(corpus_table(spark, folder, "documents").select("doc_id", "text"),
                                        corpus_table(spark, folder, "benchmark"))


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(corpus_table(spark, folder, "documents").select("doc_id", "text"),
                                           corpus_table(spark, folder, "benchmark"))


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector along the 32 leading components."""
    return whitening.whiten(corpus_table(spark, folder, "embeddings"))


def run_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archives that hold the table ``pages``."""
    archives = warc.write_archives(corpus_table(spark, folder, "pages"), fresh_path(spark, "corpus", "archives"))
    return warc.read_archives(archives, with_payload=False).select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"), "url")
