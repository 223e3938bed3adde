"""From raw documents to training shards, in stages.

Each stage gets the documents that the one before has kept and returns a table;
``run`` writes it to the session's shared folder and reads it back, so that a
failure later on doesn't repeat finished stages.  Only the last stage adds
columns: a row's shard and slot.  The order in which training reads the
documents is the order of the rows in the files of the fourth stage; the last
one keeps it, so that early slots hold what is due early.

The operators add columns of their own on the way.  So that none of them takes
the place of a column of the documents, these have a prefix inside a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.llm.decontamination import benchmark_matches
from fieldmap.llm.frames import stored
from fieldmap.llm.jobs import read_table
from fieldmap.llm.mixing import mix_sources, training_order
from fieldmap.llm.near_duplicates import near_duplicates
from fieldmap.llm.quality import rate_documents, train
from fieldmap.llm.sharding import shard_documents

#: Rows are shuffled among so many successive ones, and no further.
SHUFFLED = 256


def prefixed(docs: DataFrame, *more: Column) -> DataFrame:
    """The documents with ``own_`` before their column names, and ``more``."""
    return docs.select(*[F.col(f"`{c}`").alias(f"own_{c}") for c in docs.columns], *more)


def restored(rows: DataFrame, docs: DataFrame, *results: str) -> DataFrame:
    """The columns of ``docs`` under their names, then ``results``, which replace columns of the same name."""
    taken = {r.lower() for r in results}
    return rows.select(*[F.col(f"`own_{c}`").alias(c) for c in docs.columns if c.lower() not in taken], *results)


def place_in_files(name: str) -> Column:
    """Where a row stands in the files that it was read from: part number, file and row."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return F.struct(part.alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(name)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    rows = prefixed(docs)
    classifier = train(rows, read_table(spark, data_dir, "labels"), id_col="own_doc_id", text_col="own_text")
    rated = rate_documents(rows, classifier, text_col="own_text", site="own_source", section="own_lang")
    return restored(rated.filter("accepted"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document, that with the smallest id.

    Ids may repeat or be null (which counts as the largest), so a row's place in
    its file makes them unique; ``docs`` must be read from files.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"),
                   F.col("_metadata.row_index").alias("row"))
    alike = near_duplicates(prefixed(docs, row.alias("row_key")), id_col="row_key", text_col="own_text", width=3, distance=2)
    return restored(alike.filter(F.col("row_key") == F.col("component_id")), docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    searched = benchmark_matches(prefixed(docs), read_table(spark, data_dir, "benchmark"), id_col="own_doc_id", text_col="own_text")
    return restored(searched.filter(F.size("leaks") == 0), docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, as often as the mix of sources reads them."""
    mixed = mix_sources(prefixed(docs), id_col="own_doc_id", text_col="own_text", source_col="own_source")
    return restored(training_order(mixed, id_col="own_doc_id"), docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every row with its shard and slot, in the order of its files but for a shuffle of near rows.

    ``docs`` must be read from files.
    """
    rows = prefixed(docs, place_in_files("place_in_files"))
    sharded = shard_documents(rows, id_col="own_doc_id", text_col="own_text", order_col="place_in_files", stretch=SHUFFLED)
    return restored(sharded, docs, "shard", "slot")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
