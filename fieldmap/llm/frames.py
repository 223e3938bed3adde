"""Helpers shared by the corpus operators: column names, stored tables, row numbers.

Operators accept any table and keep its columns.  To make sure that a column
of the caller never collides with one that an operator needs on the way, the
caller's columns are renamed on entry (``inner``) and restored on exit
(``outer``); results replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldmap.session import job_dir

#: The white space of the corpus operators: space and the controls 9 to 13.
BLANKS = "\t\n\x0b\x0c\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def own(name: str) -> Column:
    """A column of the caller, under its name inside an operator."""
    return F.col(f"`in_{name}`")


def inner(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with its columns renamed, and ``row_hash`` of the id and text.

    ``row_hash`` with the id finds a row again, also where ids repeat or are
    null; rows equal in both are copies of one document.
    """
    renamed = docs.toDF(*[f"in_{c}" for c in docs.columns])
    return renamed.withColumn("row_hash", F.xxhash64(own(id_col), own(text_col)))


def outer(rows: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The caller's columns under their own names, then the results."""
    taken = {name.lower() for name in results}
    kept = [own(c).alias(c) for c in columns if c.lower() not in taken]
    return rows.select(*kept, *[value.alias(name) for name, value in results.items()])


def same_row(rows: DataFrame, found: DataFrame, id_col: str) -> Column:
    """Join condition between ``inner`` rows and a table keyed by (row_id, row_hash)."""
    return (rows["row_hash"] == found["row_hash"]) & rows[f"`in_{id_col}`"].eqNullSafe(found["row_id"])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared job folder and read it back.

    The written table cuts the lineage: later steps reread it instead of
    computing it again, also after executors are lost.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else; ``lower`` is the fast way where all is ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def numbered(df: DataFrame, order: list[str], number: str, name: str) -> DataFrame:
    """Add gapless row numbers from 0 in the given order, without gathering rows.

    The rows are range-partitioned, sorted within partitions and stored; a row's
    number is its place in its partition plus the rows of the partitions before.
    Only the partition sizes, one row each, are broadcast.
    """
    placed = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)}),
        name,
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("part").agg(F.count("*").alias("rows"))
        .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    return (
        placed.join(F.broadcast(starts), "part")
        .withColumn(number, F.col("start") + F.col("place"))
        .drop("part", "place", "start")
    )
