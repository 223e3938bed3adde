"""Tabular crop classification jobs: from the feature table to crop tables.

Each job reads the feature table by its own schema, resolves a profile,
drops rows with a null or NaN profile column, scores the rest with a stored
model and names the class.  A crop table job is a single stage with no
shuffle: scan (pruned to the profile, null tests pushed down), filter,
Arrow-batched scoring, projection, CSV write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmap.functions.classes import class_name
from fieldmap.operators import profiles as P
from fieldmap.operators import scoring
from fieldmap.session import job_dir
from fieldmap.sources import models as M
from fieldmap.sources import tables, writers

# Model used for each profile by the tabular run.
PROFILE_MODELS = {
    "large": "crop-large-v1",
    "optimized": "crop-optimized-v1",
    "small": "crop-small-v1",
}
DEFAULT_MODEL = "crop-small-v1"
TUNED_MODEL = "crop-small-tuned-v2"


def profile_model(spark: SparkSession, data_dir: str, features: DataFrame, profile: str) -> tuple[list[str], M.TreeEnsemble]:
    """Resolve a profile against the table and check it against its model."""
    model = M.read_model(spark, data_dir, PROFILE_MODELS[profile])
    columns = P.resolve_profile(profile, features.columns, model.features)
    return columns, model


def classify_profile(features: DataFrame, columns: list[str], model: M.TreeEnsemble) -> DataFrame:
    """``field_id, class, class_name`` for complete rows of one profile."""
    complete = P.drop_incomplete(features.select("field_id", *columns), columns)
    scored = scoring.predict(complete, model)
    return scored.select("field_id", "class", class_name("class").alias("class_name"))


def _classify_job(spark: SparkSession, data_dir: str, profile: str, output_dir: str | None) -> DataFrame:
    features = tables.read_features(spark, data_dir)
    columns, model = profile_model(spark, data_dir, features, profile)
    out = classify_profile(features, columns, model)
    path = output_dir or job_dir(spark, f"classify_{profile}")
    writers.write_predictions(out, path)
    return writers.read_predictions(spark, path)


def classify_large(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Crop table from the large profile (28 climate + every spectral prefix column)."""
    return _classify_job(spark, data_dir, "large", output_dir)


def classify_optimized(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Crop table from the fixed 82-column optimized profile."""
    return _classify_job(spark, data_dir, "optimized", output_dir)


def classify_small(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Crop table from the fixed 24-column small profile."""
    return _classify_job(spark, data_dir, "small", output_dir)


def all_profiles_table(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """``profile, field_id, class, class_name`` for the three profiles in one pass.

    Each profile filters the original rows on its own columns; one Python
    pass scores all three models over the union of their features.
    """
    specs = []
    for profile in P.PROFILES:
        columns, model = profile_model(spark, data_dir, features, profile)
        specs.append((profile, model, True))
    classes = scoring.multi_class_udf(features, specs)
    scored = features.select("field_id", classes.alias("c"))
    rows = scored.select(
        F.inline(
            F.array(*[F.struct(F.lit(p).alias("profile"), F.col("field_id"), F.col(f"c.{p}").alias("class")) for p in P.PROFILES])
        )
    ).where(F.col("class").isNotNull())
    return rows.withColumn("class_name", class_name("class"))


def classify_all_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One read of the features, three crop tables written in one atomic job.

    The CSVs land in ``<output>/profile=large``, ``profile=optimized`` and
    ``profile=small``; a failure in any profile fails the single job, so no
    partial table is committed.  A profile without complete rows gets a table
    that holds the header alone.
    """
    features = tables.read_features(spark, data_dir)
    rows = all_profiles_table(spark, data_dir, features)
    path = output_dir or job_dir(spark, "classify_all_profiles")
    writers.write_predictions(rows, path, partition_by="profile")
    for profile in P.PROFILES:
        if not writers.exists(spark, f"{path}/profile={profile}"):
            writers.write_predictions(spark.createDataFrame([], writers.PREDICTION_SCHEMA).coalesce(1), f"{path}/profile={profile}")
    back = spark.read.schema(
        T.StructType(writers.PREDICTION_SCHEMA.fields + [T.StructField("profile", T.StringType())])
    ).option("header", True).csv(path)
    return back.select("profile", "field_id", "class_name")


def best_available_crop(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One crop per field, from the richest model whose features its latest row has in full.

    The fine-tuned model, which takes missing values, classifies the rest.  All
    models score in one pass over the features; only their classes are shuffled
    to find each field's latest row.  Writes ``<out>/crops`` as CSV and
    ``<out>/fields_per_model``.
    """
    features = tables.read_features(spark, data_dir)
    order = [*PROFILE_MODELS.values(), TUNED_MODEL]
    specs = [(m, M.read_model(spark, data_dir, m), m != TUNED_MODEL) for m in order]
    scored = features.select("field_id", "extracted_at", scoring.multi_class_udf(features, specs).alias("c"))
    first = F.coalesce(*[F.when(F.col("c")[m].isNotNull(), F.struct(F.lit(m).alias("model_id"), F.col("c")[m].alias("class")))
                         for m in order])
    latest = scored.select("field_id", F.struct("extracted_at", first.alias("best")).alias("row")).groupBy("field_id").agg(
        F.max("row").alias("row"))
    crops = latest.select("field_id", "row.best.model_id", "row.best.class").withColumn("class_name", class_name("class"))
    path = output_dir or job_dir(spark, "best_available_crop")
    crops.write.option("header", True).csv(f"{path}/crops")
    written = spark.read.schema(crops.schema).option("header", True).csv(f"{path}/crops")
    writers.write_table(written.groupBy("model_id").agg(F.count("*").alias("n_fields")), f"{path}/fields_per_model")
    return written


def score_features(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Class of every feature row under a model's own missing-value rule."""
    features = tables.read_features(spark, data_dir)
    model = M.read_model(spark, data_dir, model_id)
    return scoring.predict(features.select("field_id", *model.features), model).select("field_id", "class")


def _scores(spark: SparkSession, data_dir: str, model_id: str) -> tuple[DataFrame, M.TreeEnsemble]:
    features = tables.read_features(spark, data_dir)
    model = M.read_model(spark, data_dir, model_id)
    return scoring.predict_scores(features.select("field_id", *model.features), model).select("field_id", "scores"), model


def class_scores(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Raw score per feature row and label position."""
    scored, model = _scores(spark, data_dir, model_id)
    return scoring.explode_scores(scored, model).select("field_id", "label", "score")


def class_probabilities(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Softmax probability per feature row and label."""
    scored, model = _scores(spark, data_dir, model_id)
    probs = scored.withColumn("scores", scoring.softmax(F.col("scores")))
    return scoring.explode_scores(probs, model).select("field_id", "label", F.col("score").alias("probability"))


def top_two_classes(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Best and runner-up class per feature row, with the score margin."""
    scored, model = _scores(spark, data_dir, model_id)
    return scoring.top_two(scored, model).select("field_id", "first_class", "second_class", "margin")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of large and small model classes over rows complete in both."""
    features = tables.read_features(spark, data_dir)
    large_cols, large = profile_model(spark, data_dir, features, "large")
    small_cols, small = profile_model(spark, data_dir, features, "small")
    both = P.drop_incomplete(features, list(dict.fromkeys(large_cols + small_cols)))
    classes = scoring.multi_class_udf(both, [("large", large, False), ("small", small, False)])
    pairs = both.select(classes.alias("c")).select(
        F.col("c.large").alias("class_large"), F.col("c.small").alias("class_small")
    )
    return (
        pairs.groupBy("class_large", "class_small")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("agree", F.col("class_large") == F.col("class_small"))
    )


def profile_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> dict[str, list[str]]:
    """The three profiles: small and optimized from their models, large by rule."""
    out = {"large": P.resolve_large(columns)}
    for profile in ("optimized", "small"):
        model_id = PROFILE_MODELS[profile]
        row = tables.read_models(spark, data_dir).where(F.col("model_id") == model_id).select("features").collect()
        feats = list(row[0]["features"]) if row else list(P.SMALL_PROFILE if profile == "small" else P.OPTIMIZED_PROFILE)
        out[profile] = P.resolve_profile(profile, columns, feats)
    return out


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fields each profile can classify after dropping incomplete rows."""
    features = tables.read_features(spark, data_dir)
    profs = profile_columns(spark, data_dir, features.columns)
    flags = features.select(
        "field_id", *[P.complete_condition(cols).alias(f"ok_{p}") for p, cols in profs.items()]
    )
    aggs = [F.count("*").alias("n_rows")]
    for p in profs:
        aggs.append(F.count(F.when(F.col(f"ok_{p}"), 1)).alias(f"n_complete_{p}"))
        aggs.append(F.countDistinct(F.when(F.col(f"ok_{p}"), F.col("field_id"))).alias(f"n_fields_{p}"))
    totals = flags.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p).alias("profile"),
            F.lit(len(cols)).alias("n_columns"),
            F.col("n_rows"),
            F.col(f"n_complete_{p}").alias("n_complete"),
            F.col(f"n_fields_{p}").alias("n_fields_complete"),
        )
        for p, cols in profs.items()
    ]
    return totals.select(F.inline(F.array(*rows)))


def resolve_large_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and name of each large-profile column, and whether the large model uses it."""
    features = tables.read_features(spark, data_dir)
    resolved = P.resolve_large(features.columns)
    model_row = (
        tables.read_models(spark, data_dir)
        .where(F.col("model_id") == PROFILE_MODELS["large"])
        .select("features")
        .collect()
    )
    in_model = set(model_row[0]["features"]) if model_row else set()
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("in_model", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame([(i, c, c in in_model) for i, c in enumerate(resolved)], schema)


def feature_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many splits and trees of each model test each of its input features."""
    models = tables.read_models(spark, data_dir)
    trees = tables.read_trees(spark, data_dir).dropDuplicates(["model_id", "tree_id"])
    feats = models.select("model_id", F.explode(F.array_distinct("features")).alias("feature"))
    splits = trees.select("model_id", "tree_id", F.explode("splits").alias("s")).select(
        "model_id", "tree_id", F.col("s.feature").alias("feature")
    )
    usage = splits.groupBy("model_id", "feature").agg(
        F.count("*").alias("n_splits"), F.countDistinct("tree_id").alias("n_trees")
    )
    return (
        feats.join(usage, ["model_id", "feature"], "left")
        .select(
            "model_id",
            "feature",
            F.coalesce("n_splits", F.lit(0)).cast("int").alias("n_splits"),
            F.coalesce("n_trees", F.lit(0)).cast("int").alias("n_trees"),
        )
        .withColumn("used", F.col("n_splits") > 0)
    )


def load_crop_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every stored model and write the scorable ones as one table of trees.

    Writes ``<out>/trees``: each tree of a valid model with the model's
    features, labels, scale, bias and missing-value rule beside it, so a
    scoring job needs no second lookup; and ``<out>/rejected``: the check
    row of every invalid model with the reason (unequal depths, unknown or categorical
    split fields, wrong leaf sizes, missing trees).  Returns the checks.
    Loading a rejected model for scoring raises a ``ModelError`` naming
    the problem.
    """
    models = tables.read_models(spark, data_dir)
    trees = tables.read_trees(spark, data_dir)
    checks = M.check_models(models, trees)
    path = output_dir or job_dir(spark, "load_crop_model")
    writers.write_table(checks, f"{path}/checks")
    checked = spark.read.parquet(f"{path}/checks")
    valid = checked.where(F.col("valid")).select("model_id")
    header = models.select("model_id", "profile", "features", "labels", "scale", "bias", "missing_passes")
    kept = (
        trees.dropDuplicates(["model_id", "tree_id"])
        .join(valid, "model_id")
        .join(header, "model_id")
    )
    writers.write_table(kept, f"{path}/trees")
    writers.write_table(checked.where(~F.col("valid")), f"{path}/rejected")
    return checked.drop("reason")
