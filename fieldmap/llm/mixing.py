"""Mixing sources to target weights along a curriculum.

Each source gets a target number of words and a weight that changes over the
training run.  The integral of that weight is the source's cumulative demand;
inverting it at the words that a document's predecessors cover gives the time
at which the document is due.  Sorting by that time gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import BLANKS, inner, outer, own, same_row, stored


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of (source_no, source_size).

    The sources share ``share`` times all words by weight.  None gets more than
    ``most`` times its own size; what it leaves is shared by the others.  In the
    order of size to weight the sources reach their limit one after the other,
    so the final level is the highest that any prefix of full sources leaves.
    """
    everything, upto = Window.partitionBy(), Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    return (
        sources.withColumn("weight", F.get(cycle, ((F.col("source_no") - 1) % len(weights)).cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", left / open_weight)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .drop("limit", "full_at", "level")
    )


def due_time(demand: Column, start: Column) -> Column:
    """Time in 0 to 1 at which a source has delivered the fraction ``demand`` of its target.

    The source's weight runs in a straight line from ``start`` to ``2 - start``
    times its mean, so its integral to time t is ``start t + (1 - start) t^2``.
    """
    return 2 * demand / (start + F.sqrt(start * start + 4 * (1 - start) * demand))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    starts: Sequence[float] = (0.5, 1.0, 1.5),
    stretches: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``due`` to every document.

    ``size`` is the number of words, ``target`` the words that the mix takes
    from the document's source and ``due`` the times, from 0 to 1, at which the
    document is read: none if it isn't taken, more than one if it is repeated.
    Sources in the order of their names, null last, get ``weights`` and, as the
    part of their mean weight that they start with, ``starts``, both repeated.
    Documents are taken in a fixed random order, whole, so that a source misses
    its target by half a document at most.  That order is cut into
    ``stretches`` whose sums are added first, so that no task gets a whole
    source.  A null or empty text has size 0.  Rows equal in id and text are one
    document.
    """
    rows = inner(docs, id_col, text_col)
    size = F.regexp_count(own(text_col), F.lit(f"[^{BLANKS}]+")) if text_col in docs.columns else F.lit(0)
    sized = stored(
        rows.select("row_hash", own(id_col).alias("row_id"), own(source_col).alias("source"),
                    F.coalesce(size, F.lit(0)).cast("long").alias("size"))
        .groupBy("row_hash", "row_id", "source", "size").agg((F.col("size") * F.count("*")).alias("words"))
        .withColumn("place", F.xxhash64(F.lit(seed), "row_hash", "row_id")),
        "document-sizes",
    )
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = stored(
        source_targets(
            sized.groupBy("source").agg(F.sum("words").alias("source_size"))
            .withColumn("source_no", F.row_number().over(order)),
            weights, share, most,
        ).withColumn("start", F.get(F.array(*[F.lit(float(s)) for s in starts]),
                                    ((F.col("source_no") - 1) % len(starts)).cast("int"))),
        "source-targets",
    )
    known = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source").withColumn(
        "stretch", F.floor((F.col("place") / 2.0**64 + 0.5) * stretches).cast("int"))
    sums = stored(known.groupBy("source_no", "stretch").agg(F.sum("words").alias("words")), "stretch-sums")
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = (Window.partitionBy("source_no", "stretch").orderBy("place", "row_hash", "row_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("earlier") + F.coalesce(F.sum("words").over(within), F.lit(0)) + F.col("words") / 2
    rounds = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    planned = (
        known.join(sums, ["source_no", "stretch"])
        .withColumns({"middle": middle, "rounds": rounds})
        .withColumn("copies", (F.floor("rounds") + F.when(
            F.col("middle") < (F.col("rounds") - F.floor("rounds")) * F.col("source_size"), 1).otherwise(0)).cast("int"))
    )

    def due(copy):
        demand = (copy * F.col("source_size") + F.col("middle")) / F.col("target")
        return due_time(F.least(demand, F.lit(1.0)), F.col("start"))

    planned = planned.select(
        "row_hash", "row_id", "size", "source_size", "target",
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), due))
        .otherwise(F.array().cast("array<double>")).alias("due"))
    return outer(rows.join(planned, same_row(rows, planned, id_col)), docs.columns,
                 {c: F.col(c) for c in ("size", "source_size", "target", "due")})


def training_order(mixed: DataFrame, id_col: str = "doc_id", due: str = "due") -> DataFrame:
    """One row per time that a document is read, ``due`` being that time, sorted by it and the id."""
    return mixed.withColumn(due, F.explode(due)).orderBy(due, id_col)
