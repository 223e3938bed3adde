"""Operators on the field layer: decoding, extents, areas and the class join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmap.functions import geometry as G
from fieldmap.functions.classes import fill_unclassified, name_classes

BOX = ("xmin", "ymin", "xmax", "ymax")


class LayerError(ValueError):
    """The field layer cannot be used as it is."""


def spread_layer(parcels: DataFrame) -> DataFrame:
    """Even out the layer's partitions before work that weighs more than its bytes.

    The number of partitions follows from the layer's size, whatever files it came
    in: adaptive execution splits and joins them.
    """
    return parcels.hint("rebalance")


def decode_layer(parcels: DataFrame) -> DataFrame:
    """Add the decoded ``geom`` struct; every other column is kept."""
    return parcels.withColumn("geom", G.decode("geometry"))


def store_layer(parcels: DataFrame, table: str, path: str, buckets: int = 200) -> None:
    """Write the layer as a table that map runs join and measure without moving or decoding it again.

    The rows are bucketed by ``field_id``, so that a join on it shuffles only the
    other side, and have the box of their geometry (null where it has no vertex).
    The table is external: its files lie under ``path``.
    """
    sides = dict(zip(BOX, G.bounds(F.col("geom"))))
    boxed = decode_layer(parcels).withColumns(sides).drop("geom")
    boxed.repartition(buckets, "field_id").write.bucketBy(buckets, "field_id").sortBy("field_id").option("path", path).saveAsTable(table)


def layer_crs(parcels: DataFrame) -> str | None:
    """The single CRS shared by every layer row; fails when rows disagree."""
    crs = parcels.select("crs").distinct().limit(2).collect()
    values = [r["crs"] for r in crs]
    if len(values) > 1:
        raise LayerError(f"field layer mixes CRSs, e.g. {values}")
    return values[0] if values else None


def describe_geometries(decoded: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Type and size of each geometry, whether it can be rasterized, and why not."""
    g = F.col("geom")
    return decoded.select(
        "field_seq",
        "field_id",
        *(carry or []),
        g["geom_type"].alias("geom_type"),
        g["n_parts"].alias("n_parts"),
        F.size(g["rings"]).cast("int").alias("n_rings"),
        G.n_vertices(g).cast("int").alias("n_vertices"),
        G.is_usable(g).alias("usable"),
        F.when(g["error"].isNotNull(), F.concat(F.lit("invalid WKB: "), g["error"]))
        .when(g["rings"].isNull(), F.lit("null geometry"))
        .when(F.size(g["rings"]) == 0, F.lit("empty geometry"))
        .when(~G.is_usable(g), F.lit("ring not closed or under four points"))
        .alias("reason"),
    ).withColumn("n_rings", F.when(F.col("geom_type").isNull(), None).otherwise(F.col("n_rings")))


def parcel_bounds(decoded: DataFrame) -> DataFrame:
    """Per non-empty parcel row, the min and max x and y over all vertices."""
    xmin, ymin, xmax, ymax = G.bounds(F.col("geom"))
    return decoded.where(G.has_vertices(F.col("geom"))).select(
        "field_seq", "field_id", xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax")
    )


def extent(boxes: DataFrame) -> DataFrame:
    """One row: the extent of all boxes and their number."""
    return boxes.agg(
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
        F.count("xmin").alias("n_geometries"),
    )


def layer_bounds(decoded: DataFrame) -> DataFrame:
    """One row: the extent of every non-empty geometry and how many contributed."""
    return extent(parcel_bounds(decoded))


def area_check(decoded: DataFrame) -> DataFrame:
    """Planar area in hectares against the declared area."""
    area = (G.planar_area(F.col("geom")) / 10000.0).alias("geom_area_ha")
    out = decoded.select("field_seq", "field_id", area, "area_ha")
    return out.withColumn(
        "rel_diff",
        F.when(
            F.col("area_ha").isNotNull() & (F.col("area_ha") != 0) & F.col("geom_area_ha").isNotNull(),
            (F.col("geom_area_ha") - F.col("area_ha")) / F.col("area_ha"),
        ),
    )


def attach_classes(parcels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join predictions to parcels on ``field_id``.

    Every parcel row stays; duplicate keys multiply rows, NULL keys never
    match and predictions without a parcel are lost.  Unmatched parcels get
    class 0.  The predictions side is reduced to two columns first, so the
    join shuffles (or broadcasts, when adaptive execution finds it small)
    only ``field_id, class``.
    """
    preds = predictions.select("field_id", "class").where(F.col("field_id").isNotNull())
    joined = parcels.join(preds, "field_id", "left")
    return name_classes(fill_unclassified(joined))


def style_by_category(layer: DataFrame, column: str = "class_name", n_colours: int = 20) -> DataFrame:
    """Legend of a layer coloured by a category: rank of each distinct value.

    ``style_index`` is the 0-based rank among the distinct non-null values
    sorted by code point; ``colour_index`` cycles through the palette.  The
    ranking runs over the distinct values only (a handful of names).
    """
    counts = layer.groupBy(column).agg(F.count("*").alias("n_fields"))
    named = counts.where(F.col(column).isNotNull())
    # Byte order of UTF-8 equals code point order; the binary cast sorts by bytes.
    ranked = named.withColumn(
        "style_index",
        (F.expr(f"rank() OVER (ORDER BY CAST({column} AS BINARY))") - 1).cast("int"),
    )
    nulls = counts.where(F.col(column).isNull()).withColumn("style_index", F.lit(None).cast("int"))
    out = ranked.unionByName(nulls)
    return out.withColumn("colour_index", (F.col("style_index") % n_colours).cast("int")).select(
        column, "style_index", "colour_index", "n_fields"
    )
