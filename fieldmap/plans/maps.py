"""Map jobs: the field layer, the vector crop map and the raster crop map.

The vector map scores every feature row with the fine-tuned model (missing
values pass every split), left-joins the classes to all parcels and names
them.  The raster map burns the classified parcels at 10 CRS units per
pixel, later parcels (larger ``field_seq``) on top and class 0 included,
into a north-up grid anchored at the layer's north-west corner.

Scale notes: the decoded layer is written once with the box of every
geometry, so the extent is an aggregate over four numbers a row; parcels
become column spans where they are read, spans are swept per pixel row and
tile, and pixels are only made for jobs that return them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmap.functions import geometry as G
from fieldmap.functions.classes import class_name, palette_rgb
from fieldmap.operators import layers as L
from fieldmap.operators import raster as R
from fieldmap.operators import scoring
from fieldmap.plans.tabular import TUNED_MODEL
from fieldmap.session import job_dir, materialize
from fieldmap.sources import models as M
from fieldmap.sources import tables, writers
from fieldmap.sources.geotiff import decode_tile

DEFAULT_SINCE = "2024-01-01 00:00:00"


def decoded_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.decode_layer(tables.read_parcels(spark, data_dir))


def ingest_field_parcels(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decode the layer, check its single CRS, write usable rows and quarantine the rest.

    One job decodes every row once and writes ``<out>/parcels`` partitioned
    by ``status``: ``status=usable`` is the layer (``field_seq`` preserved,
    ``_layer.json`` naming the CRS) and ``status=quarantine`` holds unusable
    geometries with a reason.  Returns one description row per layer row,
    read back from what was written.
    """
    parcels = tables.read_parcels(spark, data_dir)
    crs = L.layer_crs(parcels)
    decoded = L.decode_layer(parcels)
    described = L.describe_geometries(decoded, carry=[c for c in parcels.columns if c not in ("field_seq", "field_id")])
    staged = described.withColumn("status", F.when(F.col("usable"), F.lit("usable")).otherwise(F.lit("quarantine")))
    path = output_dir or job_dir(spark, "ingest_field_parcels")
    staged.write.mode("errorifexists").partitionBy("status").parquet(f"{path}/parcels")
    writers.write_text(
        spark,
        f"{path}/parcels/_layer.json",
        json.dumps({"primary_column": "geometry", "encoding": "WKB", "crs": crs, "order": "field_seq"}),
    )
    written = spark.read.parquet(f"{path}/parcels")
    return written.select("field_seq", "field_id", "geom_type", "n_parts", "n_rings", "n_vertices", "usable")


def parcel_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of every non-empty parcel geometry."""
    return L.parcel_bounds(decoded_parcels(spark, data_dir))


def layer_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of the whole layer; fails when no geometry contributes."""
    bounds = L.layer_bounds(decoded_parcels(spark, data_dir))
    row = bounds.collect()[0]
    if not row["n_geometries"]:
        raise R.RasterError("the field layer has no non-empty geometry")
    return spark.createDataFrame([row], bounds.schema)


def layer_grid(spark: SparkSession, decoded: DataFrame, crs: str | None) -> R.Grid:
    """The raster grid of a decoded layer (one aggregate row collected)."""
    row = L.layer_bounds(decoded).collect()[0]
    return R.grid_from_bounds(row, crs=crs)


def raster_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin, pixel size, width, height and CRS of the crop raster."""
    parcels = tables.read_parcels(spark, data_dir)
    grid = layer_grid(spark, L.decode_layer(parcels), L.layer_crs(parcels))
    return R.grid_df(spark, grid)


def parcel_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area of each parcel against its declared area."""
    return L.area_check(decoded_parcels(spark, data_dir))


def parcel_changes_since(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Parcels edited strictly after ``since`` (UTC), with whether they hold a geometry."""
    parcels = tables.read_parcels(spark, data_dir)
    edited = parcels.where(F.col("updated_at") > F.lit(since).cast(parcels.schema["updated_at"].dataType))
    return L.decode_layer(edited).select(
        "field_seq",
        "field_id",
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        G.has_vertices(F.col("geom")).alias("has_geometry"),
    )


def store_field_layer(spark: SparkSession, data_dir: str, table: str, path: str, buckets: int = 200) -> DataFrame:
    """Store the layer once for many map runs, which then take ``layer=table``; returns it.

    A run joins its classes to the stored rows where they lie, and finds the grid
    from their boxes.
    """
    parcels = tables.read_parcels(spark, data_dir)
    L.layer_crs(parcels)
    L.store_layer(parcels, table, path, buckets)
    return spark.table(table)


def _parcels(spark: SparkSession, data_dir: str, layer: str | None) -> DataFrame:
    return spark.table(layer) if layer else tables.read_parcels(spark, data_dir)


def tuned_predictions(spark: SparkSession, data_dir: str, model_id: str = TUNED_MODEL) -> DataFrame:
    """Class of every feature row under the fine-tuned model (missing values allowed)."""
    features = tables.read_features(spark, data_dir)
    model = M.read_model(spark, data_dir, model_id)
    return scoring.predict(features.select("field_id", *model.features), model).select("field_id", "class")


def classified_layer(parcels: DataFrame, predictions: DataFrame) -> DataFrame:
    """``field_id, field_seq, class, class_name, geometry`` for every parcel row.

    The join plans its own shuffle, so that adaptive execution can split a
    ``field_id`` that very many rows share.
    """
    joined = L.attach_classes(parcels.select("field_id", "field_seq", "geometry", "area_ha"), predictions)
    return joined.select("field_id", "field_seq", "class", "class_name", "geometry", "area_ha")


def vector_crop_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, model_id: str = TUNED_MODEL, layer: str | None = None,
) -> DataFrame:
    """Named crop map of every parcel; written as ``field_id, class_name, geometry``.

    ``layer`` names a table of :func:`store_field_layer` to use for the parcels.
    """
    parcels = _parcels(spark, data_dir, layer)
    crs = L.layer_crs(parcels)
    classified = classified_layer(parcels, tuned_predictions(spark, data_dir, model_id))
    path = output_dir or job_dir(spark, "vector_crop_map")
    # Scored and joined once, for the layer written and the rows returned.
    rows = f"{job_dir(spark, 'vector_crop_map')}/rows"
    writers.write_table(classified.select("field_id", "field_seq", "class", "class_name", "geometry"), rows)
    written = spark.read.parquet(rows)
    writers.write_vector_layer(written.select("field_id", "class_name", "geometry"), path, crs)
    return written


def styled_crop_layer(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Legend of the vector map by crop name; writes the map rows with their colour index."""
    parcels = tables.read_parcels(spark, data_dir)
    crs = L.layer_crs(parcels)
    path = output_dir or job_dir(spark, "styled_crop_layer")
    # The classified layer feeds the legend and the styled rows: score it once.
    layer = materialize(classified_layer(parcels, tuned_predictions(spark, data_dir)))
    legend = L.style_by_category(layer, "class_name")
    # The legend has at most one row per dictionary name plus null: safe to broadcast.
    keys = F.broadcast(legend.select(F.col("class_name").alias("legend_name"), "colour_index"))
    styled = layer.join(keys, layer["class_name"].eqNullSafe(keys["legend_name"]), "left").select(
        "field_id", "class_name", "colour_index", "geometry"
    )
    writers.write_vector_layer(styled, path, crs)
    return legend


def crop_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows, fields, declared and geometric hectares per predicted class."""
    parcels = tables.read_parcels(spark, data_dir)
    layer = classified_layer(parcels, tuned_predictions(spark, data_dir))
    with_area = L.decode_layer(layer).withColumn(
        "geom_area_ha", G.planar_area(F.col("geom")) / 10000.0
    )
    return (
        with_area.groupBy("class")
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("field_id").alias("n_fields"),
            F.sum("area_ha").alias("declared_ha"),
            F.sum("geom_area_ha").alias("geometry_ha"),
        )
        .select("class", class_name("class").alias("class_name"), "n_rows", "n_fields", "declared_ha", "geometry_ha")
    )


def located_parcels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, R.Grid]:
    """Parcel rows with at least one vertex, decoded once and written with their boxes, and the grid."""
    parcels = tables.read_parcels(spark, data_dir)
    return _located(parcels.select("field_seq", "field_id", "geometry"), L.layer_crs(parcels))


def _located(layer: DataFrame, crs: str | None) -> tuple[DataFrame, R.Grid]:
    """The rows of a layer that have a vertex, with ``geom`` in place of ``geometry``, and the grid.

    The grid comes from the boxes of a stored layer.  Other layers are written with
    their boxes first: the extent then reads only these and the spans only the
    rings, so each geometry is decoded once.
    """
    if set(L.BOX) <= set(layer.columns):
        grid = R.grid_from_bounds(L.extent(layer).first(), crs=crs)
        return L.decode_layer(layer.where("xmin IS NOT NULL")).drop("geometry", *L.BOX), grid
    decoded = L.decode_layer(L.spread_layer(layer)).where(G.has_vertices(F.col("geom"))).drop("geometry")
    path = f"{job_dir(layer.sparkSession, 'located_layer')}/parcels"
    writers.write_table(decoded.withColumns(dict(zip(L.BOX, G.bounds(F.col("geom"))))), path)
    written = layer.sparkSession.read.parquet(path)
    return written.drop(*L.BOX), R.grid_from_bounds(L.extent(written).first(), crs=crs)


def field_pixel_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid pixel each parcel row touches with positive area."""
    present, grid = located_parcels(spark, data_dir)
    return R.cover_cells(present, grid).select("field_seq", "field_id", "row", "col")


def field_visible_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered pixels per parcel row, and those still visible under later rows."""
    present, grid = located_parcels(spark, data_dir)
    spans = R.row_spans(present, grid, ["field_seq", "field_id"])
    pixels = F.sum(F.col("c1") - F.col("c0") + 1)
    covered = spans.groupBy("field_seq").agg(pixels.alias("n_covered"))
    top = R.visible_tile_spans(R.tile_spans(spans, ["field_seq"]).withColumn("class", F.lit(0)))
    visible = top.groupBy("field_seq").agg(pixels.alias("n_visible"))
    return (
        present.select("field_seq", "field_id")
        .join(covered, "field_seq", "left")
        .join(visible, "field_seq", "left")
        .select(
            "field_seq",
            "field_id",
            F.coalesce("n_covered", F.lit(0)).cast("bigint").alias("n_covered"),
            F.coalesce("n_visible", F.lit(0)).cast("bigint").alias("n_visible"),
        )
    )


def overlapping_field_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of parcel rows covering common pixels, and how many.

    Works on covered column spans, not pixels: spans are cut at blocks of
    ``R.OVERLAP_BLOCK`` columns and joined on ``(row, block)``, so a join
    group holds only the few parcels crossing one short stretch of one
    pixel row.  The shared length of two spans is summed per pair; spans of
    one parcel row are disjoint, so the sum counts each shared pixel once.
    The join is a sort-merge join: the exploded spans grow with the layer
    and are never broadcast.
    """
    present, grid = located_parcels(spark, data_dir)
    spans = R.row_spans(present, grid)
    pieces = R.block_spans(spans, ["field_seq", "field_id"])
    a = pieces.select(
        F.col("field_seq").alias("seq_a"), F.col("field_id").alias("id_a"), "row", "block",
        F.col("c0").alias("a0"), F.col("c1").alias("a1"),
    )
    b = pieces.select(
        F.col("field_seq").alias("seq_b"), F.col("field_id").alias("id_b"), "row", "block",
        F.col("c0").alias("b0"), F.col("c1").alias("b1"),
    )
    shared = F.least("a1", "b1") - F.greatest("a0", "b0") + 1
    pairs = (
        a.hint("merge")
        .join(b, ["row", "block"])
        .where((F.col("seq_a") < F.col("seq_b")) & (F.col("a0") <= F.col("b1")) & (F.col("b0") <= F.col("a1")))
        .select("seq_a", "seq_b", "id_a", "id_b", shared.alias("n"))
    )
    return pairs.groupBy("seq_a", "seq_b").agg(
        F.sum("n").cast("bigint").alias("n_shared"),
        (F.first("id_a").eqNullSafe(F.first("id_b"))).alias("same_field"),
    )


def decoded_tile_spans(decoded: DataFrame, grid: R.Grid) -> DataFrame:
    """Covered spans of decoded, classified parcel rows (``field_seq, class, geom``), cut at tile edges."""
    spans = R.row_spans(decoded, grid, ["field_seq", "class"])
    return R.tile_spans(spans, ["field_seq", "class"])


def _raster_spans(spark: SparkSession, data_dir: str, path: str, layer: str | None = None) -> tuple[DataFrame, R.Grid]:
    """Write the visible spans of the classified layer under ``path``; return them and the grid.

    The layer is decoded, scored and swept once; the tile writer and the pixel
    table both read the written spans.
    """
    parcels = _parcels(spark, data_dir, layer)
    boxes = [c for c in L.BOX if c in parcels.columns]
    located, grid = _located(parcels.select("field_seq", "field_id", "geometry", *boxes), L.layer_crs(parcels))
    classified = L.attach_classes(located, tuned_predictions(spark, data_dir))
    return write_visible(decoded_tile_spans(classified, grid), f"{path}/spans"), grid


def write_visible(tspans: DataFrame, path: str) -> DataFrame:
    """The visible spans of tile-cut spans, written and read back."""
    writers.write_table(R.visible_tile_spans(tspans), path)
    spans = tspans.sparkSession.read.parquet(path)
    R.check_classes(spans)
    return spans


def raster_crop_map(spark: SparkSession, data_dir: str, output_dir: str | None = None, layer: str | None = None) -> DataFrame:
    """Touched pixels and their class; writes the tiles, palette and manifest.

    ``layer`` names a table of :func:`store_field_layer` to use for the parcels.
    """
    path = output_dir or job_dir(spark, "raster_crop_map")
    spans, grid = _raster_spans(spark, data_dir, path, layer)
    writers.write_raster_tiles(spans, grid, f"{path}/raster", palette_rgb())
    pixels = R.span_cells(spans, ["class"])
    return pixels.select(F.col("row").cast("bigint"), F.col("col").cast("bigint"), F.col("class").cast("int"))


def raster_tiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the crop raster's tiles and return the manifest of every grid tile.

    One job writes the GeoTIFF files, those of empty tiles included; its
    manifest is committed only after every tile task has succeeded.
    """
    path = output_dir or job_dir(spark, "raster_tiles")
    spans, grid = _raster_spans(spark, data_dir, path)
    written = writers.write_raster_tiles(spans, grid, f"{path}/raster", palette_rgb())
    return written.select("tile_row", "tile_col", "height", "width", "n_nonzero")


TILE_FILE = (
    "tile_row int, tile_col int, width int, height int, west double, north double, pixel_size double, crs string, "
    "nodata int, bands int, bits int, compression string, n_colors int, n_nonzero long"
)


def raster_tile_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the crop raster's tiles, then describe each by what its file says.

    Every file of the manifest is opened and its pixels are unpacked, so a
    missing or unreadable tile fails the job.
    """
    path = output_dir or job_dir(spark, "raster_tile_files")
    spans, grid = _raster_spans(spark, data_dir, path)
    written = writers.write_raster_tiles(spans, grid, f"{path}/raster", palette_rgb())

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tile in batch.itertuples():
                found = decode_tile(writers.read_bytes_file(tile.path))
                height, width = found["pixels"].shape
                rows.append((
                    tile.tile_row, tile.tile_col, width, height, found["origin_x"], found["origin_y"], found["pixel_size"],
                    None if found["epsg"] is None else f"EPSG:{found['epsg']}", int(found["nodata"]), found["bands"],
                    found["bits"], found["compression"].upper(), int(found["colormap"].any(axis=0).sum()),
                    int((found["pixels"] > 0).sum()),
                ))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in TILE_FILE.split(", ")])

    return by_tile(written.select("tile_row", "tile_col", "path"), grid).mapInPandas(describe, TILE_FILE)


def by_tile(files: DataFrame, grid: R.Grid, each: int = 500) -> DataFrame:
    """Deal out rows that name tile files: they are small, so the number of tiles decides on the number of tasks."""
    rows, cols = grid.tiles()
    return files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, rows * cols // each), "path")


def raster_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels and hectares per class over the whole grid, nodata included."""
    visible, grid = _raster_spans(spark, data_dir, job_dir(spark, "raster_class_histogram"))
    return R.class_histogram(visible.select("class", (F.col("c1") - F.col("c0") + 1).alias("n")), grid)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("n_features_scored", T.LongType()),
        T.StructField("n_map_rows", T.LongType()),
        T.StructField("n_unclassified", T.LongType()),
        T.StructField("width", T.LongType()),
        T.StructField("height", T.LongType()),
        T.StructField("n_burned", T.LongType()),
    ]
)


def geospatial_crop_maps(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Map run: score once, write the vector map and the raster tiles, return a summary."""
    path = output_dir or job_dir(spark, "geospatial_crop_maps")
    writers.write_table(tuned_predictions(spark, data_dir), f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    parcels = tables.read_parcels(spark, data_dir)
    crs = L.layer_crs(parcels)
    layer = classified_layer(parcels, predictions)
    writers.write_table(layer.select("field_id", "field_seq", "class", "class_name", "geometry"), f"{path}/map_rows")
    map_rows = spark.read.parquet(f"{path}/map_rows")
    writers.write_vector_layer(map_rows.select("field_id", "class_name", "geometry"), f"{path}/vector", crs)
    # Every parcel row is a map row, so the map rows give the layer's extent.
    located, grid = _located(map_rows.select("field_seq", "class", "geometry"), crs)
    spans = write_visible(decoded_tile_spans(located, grid), f"{path}/spans")
    tiles = writers.write_raster_tiles(spans, grid, f"{path}/raster", palette_rgb())
    n_scored = predictions.count()
    map_counts = map_rows.agg(
        F.count("*").alias("n"), F.count(F.when(F.col("class") == 0, 1)).alias("n0")
    ).collect()[0]
    n_burned = tiles.agg(F.sum("n_touched")).first()[0]
    return spark.createDataFrame(
        [(n_scored, map_counts["n"], map_counts["n0"], grid.width, grid.height, n_burned)], SUMMARY_SCHEMA
    )
