"""Reference label jobs: cleaning, name audits and source agreement.

Labels come from farmer declarations, surveys and photo interpretation.
One field and season may be labelled several times; the cleaned label is
the latest one (ties between classes go to the smallest class), conflicts
are flagged, and typed crop names are reconciled with the class dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.functions.classes import class_name, class_of_name, normalise_name
from fieldmap.sources import tables

def valid_class():
    """Labels with a known crop (class IDs 1 to 16)."""
    return F.col("crop_class").between(1, 16)


def with_name_class(labels: DataFrame) -> DataFrame:
    """Add ``name_norm`` and ``name_class`` (dictionary ID of the normalised name)."""
    return labels.withColumn("name_norm", normalise_name(F.col("crop_name"))).withColumn(
        "name_class", class_of_name(F.col("name_norm"))
    )


def latest_class(group_cols: list[str], df: DataFrame) -> DataFrame:
    """Per group, the class of the latest ``labelled_at``; ties give the smallest class."""
    return df.groupBy(*group_cols).agg(
        F.max(F.struct(F.col("labelled_at"), (-F.col("crop_class")).alias("neg"))).alias("_top")
    ).select(*group_cols, (-F.col("_top.neg")).cast("int").alias("crop_class"))


def clean_labels(labels: DataFrame) -> DataFrame:
    """One label per field and season with conflict and name-mismatch flags."""
    keys = ["field_id", "season"]
    found = with_name_class(labels).where(valid_class()).groupBy(*keys).agg(
        F.max(F.struct(F.col("labelled_at"), (-F.col("crop_class")).alias("neg"))).alias("top"),
        # At most the 16 known classes.
        F.size(F.collect_set("crop_class")).alias("n_labels"),
        F.bool_or(F.col("name_class").isNotNull() & (F.col("name_class") != F.col("crop_class"))).alias("name_mismatch"),
    )
    return found.select(
        *keys, (-F.col("top.neg")).cast("int").alias("crop_class"), "n_labels", (F.col("n_labels") > 1).alias("conflict"),
        "name_mismatch",
    )


def clean_crop_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labels(tables.read_labels(spark, data_dir))


def reference_labels(spark: SparkSession, data_dir: str, season: int = 2024) -> DataFrame:
    """Cleaned labels of one season without conflicts: ``field_id, crop_class``."""
    clean = clean_labels(tables.read_labels(spark, data_dir))
    return clean.where((F.col("season") == season) & ~F.col("conflict")).select("field_id", "crop_class")


def label_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows by how the typed name relates to the class ID."""
    labels = with_name_class(tables.read_labels(spark, data_dir))
    status = (
        F.when(F.col("crop_name").isNull(), F.lit("null_name"))
        .when(F.col("name_class").isNull(), F.lit("unknown_name"))
        .when(
            (F.col("name_class") == F.col("crop_class")) & (F.col("crop_name") == class_name("crop_class")),
            F.lit("match"),
        )
        .when(F.col("name_class") == F.col("crop_class"), F.lit("match_after_cleanup"))
        .otherwise(F.lit("mismatch"))
    )
    return labels.groupBy("crop_class", status.alias("status")).agg(F.count("*").alias("n_rows"))


def label_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement between each ordered pair of label sources per season."""
    labels = tables.read_labels(spark, data_dir).where(valid_class())
    per_source = latest_class(["field_id", "season", "source"], labels)
    a = per_source.select("field_id", "season", F.col("source").alias("source_a"), F.col("crop_class").alias("class_a"))
    b = per_source.select("field_id", "season", F.col("source").alias("source_b"), F.col("crop_class").alias("class_b"))
    pairs = a.join(b, ["field_id", "season"]).where(F.col("source_a") < F.col("source_b"))
    return (
        pairs.groupBy("season", "source_a", "source_b")
        .agg(
            F.countDistinct("field_id").alias("n_fields"),
            F.count(F.when(F.col("class_a") == F.col("class_b"), 1)).alias("n_agree"),
        )
        .withColumn("agreement", F.col("n_agree") / F.col("n_fields"))
    )


def declared_crops(spark: SparkSession, data_dir: str, season: int = 2024) -> DataFrame:
    """Per field, the latest declared crop of the season (ties: smallest class)."""
    labels = tables.read_labels(spark, data_dir).where(
        (F.col("season") == season) & (F.col("source") == "declaration") & valid_class()
    )
    return latest_class(["field_id"], labels).withColumnRenamed("crop_class", "declared_class")
