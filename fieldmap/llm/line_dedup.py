"""Removal of lines that many documents share, such as menus and notices.

Lines are normalised and hashed; each document adds one to the count of each
of its distinct lines, summed before the shuffle.  Lines found in too many
documents are dropped and the others put together again by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import BLANKS, ascii_lower, inner, outer, own, same_row, stored


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
) -> DataFrame:
    """Replace the text by the lines that stay; add ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A to Z
    lower-cased.  Keys of at least ``min_chars`` characters that occur in at
    least ``min_docs`` documents lose all their lines, in every document.  Keys
    are compared by a 64-bit hash.  A null text counts as one empty line.  Every
    row counts as a document; an empty table gives an empty result.
    """
    rows = inner(docs, id_col, text_col)
    text = F.coalesce(own(text_col), F.lit(""))

    def key(line):
        trimmed = F.btrim(line, F.lit(BLANKS))
        return F.when(F.length(trimmed) >= min_chars, F.xxhash64(trimmed))

    keys = stored(
        rows.select("row_hash", own(id_col).alias("row_id"),
                    F.transform(F.split(ascii_lower(text), "\n", -1), key).alias("keys")),
        "line-keys",
    )
    common = stored(
        keys.select(F.explode(F.array_distinct("keys")).alias("key")).filter("key is not null")
        .groupBy("key").agg(F.count("*").alias("docs")).filter(F.col("docs") >= min_docs).select("key"),
        "common-lines",
    )
    dropped = (
        keys.select("row_hash", "row_id", F.posexplode("keys").alias("pos", "key"))
        .join(common, "key")
        .groupBy("row_hash", "row_id").agg(F.collect_set("pos").alias("dropped"))
    )
    # The lines are split below the join, so that picking one costs no new split.
    lines = rows.withColumn("lines", F.split(text, "\n", -1)).drop(f"in_{text_col}")
    all_lines = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(all_lines, "dropped"), lambda pos: F.get("lines", pos)))
    return outer(
        lines.join(dropped, same_row(lines, dropped, id_col), "left"),
        [c for c in docs.columns if c != text_col],
        {text_col: F.array_join(kept, "\n"),
         "n_lines": F.size("lines").cast("long"),
         "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")},
    ).select(*[c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
