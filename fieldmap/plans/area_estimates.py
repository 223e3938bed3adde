"""Crop areas corrected for the errors of the map, from the fields whose crop is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.functions.classes import class_name
from fieldmap.operators import layers as L
from fieldmap.plans import labels as LB
from fieldmap.plans.raster_pyramid import current_classes
from fieldmap.session import job_dir
from fieldmap.sources import tables, writers


def undetermined_fields(features: DataFrame) -> DataFrame:
    """Fields whose latest extraction time is shared by rows that differ."""
    others = [c for c in features.columns if c not in ("field_id", "extracted_at")]
    per_time = features.groupBy("field_id", "extracted_at").agg(
        F.min(F.xxhash64(*others)).alias("low"), F.max(F.xxhash64(*others)).alias("high"))
    latest = per_time.groupBy("field_id").agg(F.max(F.struct("extracted_at", F.col("low") != F.col("high"))).alias("latest"))
    return latest.where("latest.col2").select("field_id")


def estimate_areas(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(areas per crop, mapped classes left out) from the error matrix.

    ``cells`` has one row per mapped class and labelled class (null where not
    labelled) with ``n`` units and their ``area``.  Of the area mapped as one class,
    each crop gets the share that it has among the labelled units there; the
    standard errors are those of a stratified sample.  Mapped classes with fewer
    than two labelled units tell nothing and are left out.
    """
    mapped = cells.groupBy("mapped").agg(
        F.sum("area").alias("mapped_ha"), F.sum(F.when(F.col("labelled").isNotNull(), F.col("n")).otherwise(0)).alias("of_mapped"))
    used = mapped.where("of_mapped >= 2")
    shares = cells.where("labelled IS NOT NULL").join(used, "mapped").withColumn("share", F.col("n") / F.col("of_mapped"))
    crops = shares.groupBy(F.col("labelled").alias("class")).agg(
        F.sum("n").alias("n_labelled"), F.sum(F.col("mapped_ha") * F.col("share")).alias("adjusted_ha"),
        F.sqrt(F.sum(F.col("mapped_ha") ** 2 * F.col("share") * (1 - F.col("share")) / (F.col("of_mapped") - 1))).alias("standard_error_ha"))
    areas = crops.join(used.select(F.col("mapped").alias("class"), "mapped_ha"), "class", "full").where(F.col("class") > 0).select(
        F.col("class").cast("int").alias("class"), class_name("class").alias("class_name"),
        *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
            ("n_labelled", "long"), ("mapped_ha", "double"), ("adjusted_ha", "double"), ("standard_error_ha", "double"))])
    return areas, mapped.where("of_mapped < 2").select(F.col("mapped").alias("class"), "mapped_ha")


def adjusted_crop_area(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hectares per crop as mapped and as corrected by the labelled fields, with standard errors.

    Units are the parcels that have an area; fields without a determined class are
    left out.  ``<out>/left_out`` has the mapped classes that too few labels cover,
    with their area.
    """
    areas = L.area_check(L.decode_layer(tables.read_parcels(spark, data_dir))).where("geom_area_ha > 0")
    labels = LB.reference_labels(spark, data_dir).select("field_id", F.col("crop_class").alias("labelled"))
    unclear = undetermined_fields(tables.read_features(spark, data_dir))
    units = (
        areas.select("field_id", "geom_area_ha").join(unclear, "field_id", "left_anti")
        .join(current_classes(spark, data_dir), "field_id", "left").join(labels, "field_id", "left")
    )
    path = output_dir or job_dir(spark, "adjusted_crop_area")
    cells = units.groupBy(F.coalesce("class", F.lit(0)).alias("mapped"), "labelled").agg(
        F.count("*").alias("n"), F.sum("geom_area_ha").alias("area"))
    writers.write_table(cells, f"{path}/error_matrix")
    result, left_out = estimate_areas(spark.read.parquet(f"{path}/error_matrix"))
    writers.write_table(left_out, f"{path}/left_out")
    return result
