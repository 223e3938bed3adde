"""Readers for the tables of a crop season.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into
the scan of whichever job consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FIELD_PARCELS = "field_parcels"
FIELD_FEATURES = "field_features"
SCENE_OBSERVATIONS = "scene_observations"
RED_EDGE_OBSERVATIONS = "red_edge_observations"
CLIMATE_DAILY = "climate_daily"
CROP_LABELS = "crop_labels"
CROP_MODELS = "crop_models"
MODEL_TREES = "model_trees"
MODEL_EXPORTS = "model_exports"
LAYER_FILES = "layer_files"

BANDS = ("blue", "green", "red", "nir", "swir1", "swir2")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-field feature table, by its own schema."""
    return read_table(spark, data_dir, FIELD_FEATURES)


def read_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field layer: IDs, source order, WKB geometry and CRS."""
    return read_table(spark, data_dir, FIELD_PARCELS)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCENE_OBSERVATIONS)


def read_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLIMATE_DAILY)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CROP_LABELS)


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CROP_MODELS)


def read_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_TREES)
