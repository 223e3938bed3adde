"""Corpus jobs: each applies one operator, with its production settings, to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import benchmark_matches
from .exact_dedup import exact_duplicates
from .filter_audit import audit_filters, copies_earlier, text_measures
from .frames import ascii_lower, numbered, stored
from .licenses import PHRASES, scan_licenses
from .line_dedup import drop_common_lines
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .quality import rate_documents, train
from .repeated_passages import cut_repeated_passages
from .sharding import shard_documents
from .token_counts import token_counts
from .web_archive import url_keys, write_archive

#: The pages table has no capture times.
NO_DATE = "1970-01-01T00:00:00Z"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the document kept of its equal texts, their number, and the text's digest."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.sha2(ascii_lower(text), 256).alias("text_sha256"))
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds a context of ``limit`` tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(spark, F.col("text"), file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed as repeats of earlier documents, digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cut_repeated_passages(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Per document: its shard and slot in shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_documents(docs, text_col="text_crc32", shards=shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because ten documents or more have them, digest of the rest."""
    return drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest id among its near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item that a document holds, with the place and the words that agree."""
    docs = benchmark_matches(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.inline("leaks")).withColumn("similarity", F.col("n_same") / F.col("n_words"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: what its WARC record says, read back through the capture index."""
    pages = read_table(spark, data_dir, "pages")
    return write_archive(pages, NO_DATE).read(url_keys(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: ratings of its text, site and section, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return rate_documents(docs, train(docs, read_table(spark, data_dir, "labels")), keep=["doc_id", "source", "lang"])


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: size, its source's size and target, words taken, and its first row in training order."""
    mixed = stored(
        mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
        .select("doc_id", "size", "source_size", "target", "due", F.monotonically_increasing_id().alias("key")),
        "source-mix")
    reads = numbered(mixed.select("doc_id", "key", F.explode("due").alias("due")), ["due", "doc_id", "key"], "row", "training-rows")
    first = reads.groupBy("key").agg(F.min("row").alias("first_row"))
    return mixed.join(first, "key", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("due")).alias("taken"), "first_row")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, order of five text filters and step: what the filter there removes, and what others already had.

    The filters are: A under 50 words, B under 65% distinct words, C over 5%
    capitals, D any of ``#$%&*|``, E a copy of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = stored(
        read_table(spark, data_dir, "documents").select(
            "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
            text_measures(F.col("text")).alias("has"))
        .select("doc_id", "part", "digest", (F.col("has.words") < 50).alias("short"),
                (100 * F.col("has.distinct_words") < 65 * F.col("has.words")).alias("repetitive"),
                (100 * F.col("has.capitals") > 5 * F.col("has.chars")).alias("shouting"),
                (F.col("has.symbols") > 0).alias("symbols")),
        "filter-measures",
    )
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = copies_earlier(docs, "doc_id", "digest").join(labels, F.col("doc_id") == F.col("labelled"), "left")
    fails = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "symbols", "copied"))))
    return audit_filters(docs, fails, F.col("part"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of phrases that name a licence, their labels, and the labels that notices add.

    ``score`` is the largest share of a notice's words that the document holds, or 0.
    """
    docs = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("places", lambda p: p["template"] < len(PHRASES))
    begins = F.transform("phrases", lambda p: p["begin"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return docs.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(begins).alias("first_word"),
        F.array_max(begins).alias("last_word"), labels("phrases").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
