"""Bringing the crop raster up to date by rewriting only the tiles that change."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.functions.classes import palette_rgb
from fieldmap.operators import raster as R
from fieldmap.plans import maps
from fieldmap.plans.raster_pyramid import current_classes
from fieldmap.session import job_dir
from fieldmap.sources import writers
from fieldmap.sources.batches import BatchTable

DEFAULT_SINCE = "2024-11-24 00:00:00"


def refresh_raster_tiles(spark: SparkSession, data_dir: str, output_dir: str | None = None, since: str = DEFAULT_SINCE) -> DataFrame:
    """Write the raster as of ``since`` (UTC), then again the tiles that later feature rows change; returns these.

    Which parcel shows at a pixel doesn't depend on crops, so the layer is swept
    once and both maps follow from the classes then and now.  The table
    ``<out>/current`` lists the file of every tile (``BatchTable(...).latest()``); it
    is published when all files are there, so a refresh that stops midway leaves the
    old map as it was.
    """
    path = output_dir or job_dir(spark, "refresh_raster_tiles")
    work = job_dir(spark, "raster_refresh")
    parcels, grid = maps.located_parcels(spark, data_dir)
    spans = R.tile_spans(R.row_spans(parcels, grid, ["field_seq", "field_id"]), ["field_seq", "field_id"])
    shown = R.visible_tile_spans(spans, value="field_id")
    old = current_classes(spark, data_dir, before=since).withColumnRenamed("class", "old")
    new = current_classes(spark, data_dir).withColumnRenamed("class", "new")
    both = shown.join(new.join(old, "field_id", "left"), "field_id", "left").na.fill(0, ["old", "new"])
    writers.write_table(both.select("tile_row", "tile_col", "row", "c0", "c1", "old", "new"), f"{work}/spans")
    both = spark.read.parquet(f"{work}/spans")
    current = BatchTable(spark, f"{path}/current")
    before = current.publish(writers.write_raster_tiles(
        both.withColumn("class", F.col("old")), grid, f"{path}/files/{uuid.uuid4().hex}", palette_rgb()))
    pixels = F.col("c1") - F.col("c0") + 1
    changed = both.groupBy("tile_row", "tile_col").agg(
        F.sum(F.when(F.col("old") != F.col("new"), pixels).otherwise(0)).alias("n_changed"),
        F.sum(F.when(F.col("new") > 0, pixels).otherwise(0)).alias("n_nonzero")).where("n_changed > 0")
    writers.write_table(changed, f"{work}/changed")
    changed = spark.read.parquet(f"{work}/changed")
    rewritten = writers.write_raster_tiles(
        both.withColumn("class", F.col("new")), grid, f"{path}/files/{uuid.uuid4().hex}", palette_rgb(), only=changed)
    current.publish(before.join(changed, ["tile_row", "tile_col"], "left_anti").unionByName(rewritten))
    return changed
