"""Exact deduplication by naming text blocks.

Texts are cut into blocks of a fixed size.  The distinct blocks are sorted and
named by integers, then adjacent names are paired and the distinct pairs named
in turn, until one name is left for each document.  Two documents have the
same number of blocks and the same last name exactly when their texts are
equal: no step trusts a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import ascii_lower, inner, outer, own, same_row, stored

ROW = ["row_hash", "row_id", "blocks"]
#: Stands for the missing right half of the last pair of an odd number of names.
NO_NAME = -(1 << 63)


def _name_blocks(pieces: DataFrame) -> DataFrame:
    """(row, pos, name) for every block.

    Only distinct blocks travel with their text.  Blocks then find their name by
    hash; hashes shared by different blocks are looked for first, and those
    blocks find their name by their text.
    """
    names = stored(
        pieces.select("hash", "block").distinct()
        .sortWithinPartitions("block")
        .select("hash", F.monotonically_increasing_id().alias("name")),
        "block-names",
    )
    shared = names.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    slim = pieces.select(*ROW, "pos", "hash")
    if shared.isEmpty():
        return slim.join(names, "hash").drop("hash")
    shared = stored(shared, "shared-hashes")
    unclear = pieces.join(shared, "hash", "left_semi")
    by_text = stored(
        unclear.select("block").distinct()
        .sortWithinPartitions("block")
        .select("block", (-1 - F.monotonically_increasing_id()).alias("name")),
        "shared-hash-names",
    )
    clear = slim.join(names.join(shared, "hash", "left_anti"), "hash").drop("hash")
    return clear.unionByName(unclear.join(by_text, "block").select(*ROW, "pos", "name"))


def name_texts(pieces: DataFrame) -> DataFrame:
    """(row, name): one name per document from its named blocks."""
    level = stored(_name_blocks(pieces).withColumn("width", F.col("blocks")), "named-blocks")
    finished = level.filter("width = 1").select(*ROW, "name")
    width = level.agg(F.max("width")).first()[0] or 1
    while width > 1:
        odd = F.col("pos") % 2 == 1
        pairs = stored(
            level.filter("width > 1")
            .groupBy(*ROW, "width", F.floor(F.col("pos") / 2).cast("int").alias("half"))
            .agg(F.max(F.when(~odd, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(NO_NAME)).alias("right")),
            "name-pairs",
        )
        names = stored(
            pairs.select("left", "right").distinct()
            .sortWithinPartitions("left", "right")
            .withColumn("name", F.monotonically_increasing_id()),
            "pair-names",
        )
        level = pairs.join(names, ["left", "right"]).select(
            *ROW, F.col("half").alias("pos"), "name", F.ceil(F.col("width") / 2).cast("int").alias("width"))
        finished = finished.unionByName(level.filter("width = 1").select(*ROW, "name"))
        width = (width + 1) // 2
    return finished


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = 8192,
    hash_bits: int = 64,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are equal when they are the same after lower-casing A to Z.  Of equal
    texts the one with the largest id is kept, and just one where several rows have
    that id.  A null text counts as empty and a null id as the smallest.  An empty
    table gives an empty result.  ``hash_bits`` shortens the block hash, which
    costs time and never changes the result.
    """
    rows = inner(docs, id_col, text_col)
    body = ascii_lower(F.coalesce(own(text_col), F.lit("")))
    cut = rows.select("row_hash", own(id_col).alias("row_id"), body.alias("body")).select(
        "row_hash", "row_id",
        F.when(F.length("body") <= block_chars, F.array("body"))
        .otherwise(F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))).alias("cut"))
    pieces = cut.select(
        "row_hash", "row_id", F.size("cut").alias("blocks"), F.posexplode("cut").alias("pos", "block")
    ).withColumn("hash", F.shiftright(F.xxhash64("block"), 64 - hash_bits))
    texts = stored(name_texts(pieces).distinct(), "text-names")
    repeats = rows.groupBy("row_hash", own(id_col).alias("row_id")).agg(F.count("*").alias("rows"))
    same = (texts["row_hash"] == repeats["row_hash"]) & texts["row_id"].eqNullSafe(repeats["row_id"])
    of_id = texts.join(repeats, same).groupBy("blocks", "name", texts["row_id"]).agg(F.sum("rows").alias("rows"))
    groups = stored(
        of_id.groupBy("blocks", "name").agg(F.max(F.struct("row_id", "rows")).alias("top"), F.sum("rows").alias("group_size"))
        .select("blocks", "name", "group_size", F.col("top.row_id").alias("keep_id"), F.col("top.rows").alias("tied")),
        "text-groups",
    )
    found = texts.join(groups, ["blocks", "name"])
    judged = rows.join(found, same_row(rows, found, id_col)).withColumn("best", own(id_col).eqNullSafe(F.col("keep_id")))
    results = {c: F.col(c) for c in ("keep_id", "group_size", "kept")}
    if groups.filter("tied > 1").isEmpty():
        return outer(judged.withColumn("kept", F.col("best")), docs.columns, results)
    tied = F.col("best") & (F.col("tied") > 1)
    equal = stored(
        judged.filter(tied).select(*[own(c) for c in docs.columns], "blocks", "name", "keep_id", "group_size",
                                   F.monotonically_increasing_id().alias("row")), "rows-with-equal-ids")
    first = stored(equal.groupBy("blocks", "name").agg(F.min("row").alias("first")), "first-rows")
    settled = equal.join(first, ["blocks", "name"]).withColumn("kept", F.col("row") == F.col("first"))
    return outer(judged.filter(~tied).withColumn("kept", F.col("best")), docs.columns, results).unionByName(
        outer(settled, docs.columns, results))
