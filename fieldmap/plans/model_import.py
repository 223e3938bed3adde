"""Import of tree models from their JSON exports into the model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.session import job_dir
from fieldmap.sources import tables, writers

EXPORT = """
features_info struct<float_features: array<struct<
    feature_index: int, feature_id: string, nan_value_treatment: string>>>,
model_info struct<class_params: struct<class_names: array<string>>>,
oblivious_trees array<struct<
    splits: array<struct<split_type: string, float_feature_index: int, border: double>>,
    leaf_values: array<double>>>,
scale_and_bias array<string>,
broken string
"""


def parse_exports(exports: DataFrame) -> DataFrame:
    """One row per export: the parts of its model, and ``reason`` if it can't be used.

    A tree must test one float input per level, and all trees must be equally
    deep, because that is what the scoring jobs walk.  Missing values must take
    the same way for all inputs, since a model has one rule for them.
    """
    read = F.from_json("model_json", EXPORT, {"columnNameOfCorruptRecord": "broken"})
    parts = exports.select("model_id", "exported_at", read.alias("m")).select(
        "model_id", "exported_at", "m.broken",
        F.array_sort("m.features_info.float_features").alias("inputs"),
        F.col("m.model_info.class_params.class_names").alias("classes"),
        F.col("m.oblivious_trees").alias("trees"),
        F.get("m.scale_and_bias", F.lit(0)).try_cast("double").alias("scale"),
        F.from_json(F.get("m.scale_and_bias", F.lit(1)), "array<double>").alias("bias"),
    ).withColumns({
        "labels": F.transform("classes", lambda c: c.try_cast("int")),
        "depth": F.size(F.get("trees.splits", F.lit(0))),
        "by_index": F.map_from_entries(F.transform("inputs", lambda i: F.struct(i["feature_index"], i["feature_id"]))),
        "missing": F.array_distinct(F.transform("inputs", lambda i: F.coalesce(i["nan_value_treatment"] == "AsTrue", F.lit(False)))),
    })
    leaf_values = F.pow(F.lit(2), F.col("depth")) * F.size("labels")
    lacks = F.lit(False)
    for part in ("inputs", "classes", "trees", "scale", "bias"):
        lacks = lacks | F.col(part).isNull()
    reasons = [
        (F.col("broken").isNotNull(), "not valid JSON"),
        (F.col("trees").isNull(), "no oblivious_trees"),
        (lacks, "a part of the model is missing"),
        (F.exists("labels", F.isnull), "class names that aren't integers"),
        (F.size("bias") != F.size("labels"), "not one bias per class"),
        (F.exists(F.flatten("trees.splits"), lambda s: ~s["split_type"].eqNullSafe("FloatFeature") | s["border"].isNull()
                  | ~F.coalesce(F.map_contains_key("by_index", F.coalesce(s["float_feature_index"], F.lit(-1))), F.lit(False))),
         "a split on something else than a float input"),
        (F.exists("trees", lambda t: F.size(t["splits"]) != F.col("depth")), "trees of unequal depth"),
        (F.exists("trees", lambda t: F.size(t["leaf_values"]) != leaf_values), "wrong number of leaf values"),
        (F.size("missing") > 1, "missing values pass for some inputs only"),
    ]
    return parts.withColumn("reason", F.coalesce(*[F.when(bad, F.lit(why)) for bad, why in reasons]))


def import_model_exports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the exported models as model tables and return their trees.

    ``<out>/crop_models.parquet`` and ``<out>/model_trees.parquet`` can be read
    by every scoring job; ``<out>/rejected`` lists the other exports, each with
    its reason.
    """
    path = output_dir or job_dir(spark, "import_model_exports")
    models = parse_exports(tables.read_table(spark, data_dir, tables.MODEL_EXPORTS))
    writers.write_table(models.where("reason is not null").select("model_id", "exported_at", "reason"), f"{path}/rejected")
    good = models.where("reason is null")
    passes = F.coalesce(F.get("missing", F.lit(0)), F.lit(False))
    writers.write_table(
        good.select("model_id", F.lit("imported").alias("profile"), F.col("inputs.feature_id").alias("features"), "labels",
                    "scale", "bias", passes.alias("missing_passes"), F.size("trees").alias("tree_count"),
                    F.col("exported_at").alias("created_at")),
        tables.table_path(path, tables.CROP_MODELS),
    )
    split = lambda s: F.struct(
        F.element_at("by_index", s["float_feature_index"]).alias("feature"),
        s["border"].cast("float").alias("border"), F.col("passes").alias("nan_true"))
    n = F.size("labels")
    rows = good.withColumn("passes", passes).select(
        "model_id", "labels", "by_index", "passes", F.posexplode("trees").alias("tree_id", "tree"))
    starts = F.sequence(F.lit(1), F.size("tree.leaf_values"), n)
    writers.write_table(
        rows.select("model_id", "tree_id", F.transform("tree.splits", split).alias("splits"),
                    F.transform(starts, lambda k: F.slice("tree.leaf_values", k, n)).alias("leaves")),
        tables.table_path(path, tables.MODEL_TREES),
    )
    return tables.read_trees(spark, path)
