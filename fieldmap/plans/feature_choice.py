"""Smaller feature profiles: which columns tell crops apart, and how well models do with them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmap.operators import boosting as B
from fieldmap.operators import profiles as P
from fieldmap.plans import training
from fieldmap.session import job_dir
from fieldmap.sources import tables, writers

#: Features kept, and the profile that a model of this size stands for.
SIZES = {134: "large", 82: "optimized", 24: "small"}


def separation(examples: DataFrame, features: list[str]) -> DataFrame:
    """``feature, separation``: the share of each feature's variance that lies between the classes.

    Missing and infinite values are left out.  A feature with fewer than two
    different values gets -1.
    """
    long = examples.unpivot(["true_class"], features, "feature", "value").where(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf")))
    classes = long.groupBy("feature", "true_class").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("spread"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    # A window over the few rows of a feature, because a join would count all values a second time.
    feature = Window.partitionBy("feature")
    mean = F.sum(F.col("n") * F.col("mean")).over(feature) / F.sum("n").over(feature)
    between = F.sum(F.col("n") * (F.col("mean") - F.col("all_mean")) ** 2)
    share = classes.withColumn("all_mean", mean).groupBy("feature").agg(
        F.when(F.max("high") > F.min("low"), F.try_divide(between, between + F.sum(F.col("n") * F.col("spread")))).alias("share"))
    names = examples.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(share, "feature", "left").select("feature", F.coalesce("share", F.lit(-1.0)).alias("separation"))


def reduce_feature_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, params: B.BoostParams = B.BoostParams(n_trees=12),
) -> DataFrame:
    """Held-out results of classifiers on all features of the large profile, on the best 82 and on the best 24.

    Features are ranked by how far they separate the classes on training fields.
    ``<out>/separation`` has that figure for each; ``<out>/<model_id>`` holds each
    model as tables that the scoring jobs can use.
    """
    path = output_dir or job_dir(spark, "reduce_feature_profile")
    everything = P.resolve_large(tables.read_features(spark, data_dir).columns)
    examples = training.labelled_examples(spark, data_dir, everything)
    writers.write_table(examples, f"{path}/examples")
    examples = spark.read.parquet(f"{path}/examples")
    writers.write_table(separation(examples.where(~training.held_out()), everything), f"{path}/separation")
    ranked = [r.feature for r in spark.read.parquet(f"{path}/separation").orderBy(F.desc("separation"), "feature").collect()]
    rows = []
    for size, profile in SIZES.items():
        chosen = set(ranked[:size])
        features = [f for f in everything if f in chosen]
        model_id = f"crop-best-{size}"
        training.fit_classifier(
            examples.select("field_id", "true_class", *features), features, model_id, f"{path}/{model_id}", params, profile)
        report = json.loads(writers.read_text(spark, f"{path}/{model_id}/report.json"))
        new, usual = report["held_out"], report["held_out_baseline"]
        rows.append((len(features), features, model_id, new["n_fields"], new["n_correct"], new["accuracy"], usual["n_correct"]))
    return spark.createDataFrame(
        rows, "n_features int, features array<string>, model_id string, n_held_out long, n_correct long, accuracy double, baseline_correct long")
