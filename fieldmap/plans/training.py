"""Training and fine-tuning crop classifiers on labelled fields.

Examples are each field's latest extraction over the small profile, joined
to the cleaned, conflict-free 2024 labels.  Fields whose ``field_id`` is a
multiple of 5 are held out for evaluation and never seen in training.  A slice
of the training fields (``field_id % 10 == 1``) tells how many trees are worth
having; that many are then fitted on all training fields.  Models are saved as ``crop_models`` and ``model_trees`` tables, so
every scoring job can use them, and the held-out accuracy is written beside
them.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmap.operators import boosting as B
from fieldmap.operators import profiles as P
from fieldmap.operators import scoring
from fieldmap.operators.dedupe import latest_features
from fieldmap.plans import labels as LB
from fieldmap.plans.tabular import DEFAULT_MODEL
from fieldmap.session import job_dir, materialize
from fieldmap.sources import models as M
from fieldmap.sources import tables, writers

TRAINED_MODEL = "crop-small-trained"
TUNED_SUFFIX = "-local"


def held_out() -> F.Column:
    return F.col("field_id") % 5 == 0


def validation_slice() -> F.Column:
    return F.col("field_id") % 10 == 1


def labelled_examples(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    """``field_id, true_class`` and the features of each labelled field's latest row."""
    rows = tables.read_features(spark, data_dir).select(
        "field_id", "extracted_at", *[F.col(c).cast("double").alias(c) for c in features]
    )
    labels = LB.reference_labels(spark, data_dir).select("field_id", F.col("crop_class").alias("true_class"))
    latest = latest_features(rows.join(labels, "field_id", "left_semi"))
    return latest.join(labels, "field_id").select("field_id", "true_class", *features)


def _with_positions(examples: DataFrame, labels: list[int]) -> DataFrame:
    """Add ``label_pos``, the position of ``true_class`` in ``labels``; other classes drop out."""
    pos = F.create_map(*[x for i, c in enumerate(labels) for x in (F.lit(int(c)), F.lit(i))])
    return examples.withColumn("label_pos", pos[F.col("true_class")]).where(F.col("label_pos").isNotNull())


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.IntegerType())),
        T.StructField("scale", T.DoubleType()),
        T.StructField("bias", T.ArrayType(T.DoubleType())),
        T.StructField("missing_passes", T.BooleanType()),
        T.StructField("tree_count", T.IntegerType()),
    ]
)
TREE_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField(
            "splits",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("feature", T.StringType()),
                        T.StructField("border", T.FloatType()),
                        T.StructField("nan_true", T.BooleanType()),
                    ]
                )
            ),
        ),
        T.StructField("leaves", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)


def save_model(spark: SparkSession, model: M.TreeEnsemble, path: str) -> None:
    """Write the model as ``crop_models`` and ``model_trees`` Parquet tables under ``path``.

    The tree rows are built on the driver; their size is that of the model,
    which the boosting parameters bound (trees x leaves x labels).  A path that
    holds a model already is refused.
    """
    header, trees = M.ensemble_to_rows(model)
    header_df = spark.createDataFrame([tuple(header[f.name] for f in MODEL_SCHEMA.fields)], MODEL_SCHEMA)
    header_df.withColumn("created_at", F.current_timestamp()).write.parquet(
        tables.table_path(path, tables.CROP_MODELS)
    )
    tree_rows = [
        (t["model_id"], t["tree_id"], [(s["feature"], s["border"], s["nan_true"]) for s in t["splits"]], t["leaves"])
        for t in trees
    ]
    spark.createDataFrame(tree_rows, TREE_SCHEMA).write.parquet(
        tables.table_path(path, tables.MODEL_TREES)
    )


def _held_out_accuracy(predicted: DataFrame, *columns: str) -> list[dict]:
    """Fields, correct ones and their share, for each column of predictions."""
    row = predicted.agg(
        F.count("*"), *[F.count(F.when(F.col(c) == F.col("true_class"), 1)) for c in columns]
    ).first()
    n = row[0]
    return [{"n_fields": n, "n_correct": ok, "accuracy": ok / n if n else None} for ok in row[1:]]


def fit_trees(train: DataFrame, start: M.TreeEnsemble, params: B.BoostParams) -> tuple[M.TreeEnsemble, dict]:
    """Fit trees on all of ``train``, as many as do best on the validation slice when that is left out."""
    trial, model = B.boost(train, start, params, [~validation_slice(), F.lit(True)])
    report: dict = {"trees_fitted": trial.n_trees - start.n_trees}
    best = start.n_trees
    if report["trees_fitted"]:
        right = B.accuracy_by_tree_count(train.where(validation_slice()), trial, start.n_trees)
        report["validation_correct"] = {int(a): int(b) for a, b in zip(right["n_trees"], right["n_correct"])}
        best = int(right.loc[right["n_correct"].idxmax(), "n_trees"])
    model = B.truncate(model, best)
    return model, report | {"trees_added": model.n_trees - start.n_trees}


def train_crop_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: B.BoostParams = B.BoostParams(),
) -> DataFrame:
    """Train a small-profile classifier; return held-out fields with their predictions."""
    features = list(P.SMALL_PROFILE)
    examples = materialize(labelled_examples(spark, data_dir, features))
    return fit_classifier(examples, features, TRAINED_MODEL, output_dir or job_dir(spark, "train_crop_classifier"), params)[1]


def fit_classifier(
    examples: DataFrame, features: list[str], model_id: str, path: str, params: B.BoostParams, profile: str = "small",
) -> tuple[M.TreeEnsemble, DataFrame]:
    """Train on ``field_id, true_class`` and features, save model and report under ``path``, and score held-out fields."""
    spark, train = examples.sparkSession, examples.where(~held_out())
    counts = train.groupBy("true_class").count().orderBy("true_class").collect()
    labels = [int(r["true_class"]) for r in counts]
    if not labels:
        raise ValueError("no labelled training fields")
    priors = np.asarray([r["count"] for r in counts], dtype=np.float64)
    start = B.initial_model(model_id, features, labels, priors / priors.sum())
    start.profile = profile
    model, report = fit_trees(_with_positions(train, labels), start, params)
    save_model(spark, model, path)
    predicted = scoring.predict(examples.where(held_out()), model).select(
        "field_id", "true_class", F.col("class").alias("predicted_class")
    )
    usual = labels[int(priors.argmax())]
    report |= {"model_id": model.model_id, "n_train": int(priors.sum()), "n_left_out": 0}
    report["held_out"], report["held_out_baseline"] = _held_out_accuracy(
        predicted.withColumn("usual_class", F.lit(usual)), "predicted_class", "usual_class")
    writers.write_text(spark, f"{path}/report.json", json.dumps(report))
    return model, predicted


def finetune_crop_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_id: str = DEFAULT_MODEL,
    params: B.BoostParams = B.BoostParams(n_trees=15, learning_rate=0.2),
) -> DataFrame:
    """Add trees to the base model's scores; return held-out fields with both predictions."""
    base = M.read_model(spark, data_dir, base_id)
    examples = materialize(labelled_examples(spark, data_dir, list(base.features)))
    fields = examples.where(~held_out())
    train = _with_positions(fields, [int(c) for c in base.labels])
    start = B.truncate(base, base.n_trees)
    start.model_id = base.model_id + TUNED_SUFFIX
    model, report = fit_trees(train, start, params)
    path = output_dir or job_dir(spark, "finetune_crop_classifier")
    save_model(spark, model, path)
    test = examples.where(held_out())
    base_scored = scoring.predict(test, base).withColumnRenamed("class", "base_class")
    both = scoring.predict(base_scored, model).select(
        "field_id", "true_class", "base_class", F.col("class").alias("tuned_class")
    )
    n_train = train.count()
    report |= {"model_id": model.model_id, "n_train": n_train, "n_left_out": fields.count() - n_train}
    report["held_out"], report["held_out_baseline"] = _held_out_accuracy(both, "tuned_class", "base_class")
    writers.write_text(spark, f"{path}/report.json", json.dumps(report))
    return both


def model_training_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_params: B.BoostParams = B.BoostParams(),
    tune_params: B.BoostParams = B.BoostParams(n_trees=15, learning_rate=0.2),
) -> DataFrame:
    """Train and fine-tune, and compare each new model with what it would replace.

    The baseline of training is the most frequent class, that of fine-tuning the
    base model.  Fields left out have a class that the model doesn't know.  The
    rows are added to ``training_runs`` under ``output_dir``, which keeps those of
    earlier runs.
    """
    rows = []
    for run, job, params in (("train", train_crop_classifier, train_params), ("finetune", finetune_crop_classifier, tune_params)):
        path = job_dir(spark, run)
        job(spark, data_dir, path, params=params)
        report = json.loads(writers.read_text(spark, f"{path}/report.json"))
        new, old = report["held_out"], report["held_out_baseline"]
        rows.append((run, report["model_id"], report["n_train"], report["n_left_out"], new["n_fields"], report["trees_added"],
                     new["n_correct"], new["accuracy"], old["n_correct"], old["accuracy"], path))
    result = spark.createDataFrame(
        rows, "run string, model_id string, n_train bigint, n_left_out bigint, n_held_out bigint, trees_kept int, "
        "n_correct bigint, accuracy double, baseline_correct bigint, baseline_accuracy double, model_path string")
    history = tables.table_path(output_dir or job_dir(spark, "model_training_report"), "training_runs")
    result.withColumn("trained_at", F.current_timestamp()).write.mode("append").parquet(history)
    return result.drop("model_path")
