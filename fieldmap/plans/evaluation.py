"""Current crop per field, its incremental upkeep, and model evaluation.

The current crop of a field comes from its latest extraction: if that row is
complete in the model's features it is scored, otherwise the field has no
current crop (even when an older row was complete).  ``classify_incremental``
keeps that table up to date run by run: each run compares the extraction times
in the feature table with those of its predictions, and scores only the fields
that are new or were extracted again.

Evaluation jobs compare current crops with cleaned reference labels.  A
field whose latest extraction time is shared by differing rows that lead to
different outcomes has no determined crop; evaluations leave it out.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldmap.functions.classes import class_name
from fieldmap.operators import scoring
from fieldmap.operators.dedupe import latest_by
from fieldmap.plans import labels as LB
from fieldmap.plans.tabular import DEFAULT_MODEL
from fieldmap.session import job_dir
from fieldmap.sources import models as M
from fieldmap.sources import tables
from fieldmap.sources.batches import BatchTable

INCOMPLETE = -1


def score_complete_or_null(df: DataFrame, model: M.TreeEnsemble) -> DataFrame:
    """Append ``class``: the model's class for complete rows, null for incomplete ones."""
    classes = scoring.multi_class_udf(df, [("c", model, True)])
    return df.withColumn("class", classes["c"])


def current_predictions(rows: DataFrame) -> DataFrame:
    """Per field the row with the latest ``extracted_at`` (null class = no crop)."""
    return latest_by(rows.select("field_id", "extracted_at", "class"), ["field_id"], ["extracted_at"])


def classify_incremental(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, state_dir: str | None = None) -> DataFrame:
    """Bring the prediction table up to date with the feature table and return it.

    A field is scored when it has no prediction yet or was extracted again
    since; each prediction records its extraction time.  Fields delivered late
    with an old time are therefore scored too.  Each run adds its own rows, and
    a run that fails adds none.
    """
    model = M.read_model(spark, data_dir, model_id)
    table = BatchTable(spark, state_dir or job_dir(spark, "classify_incremental"))
    features = tables.read_features(spark, data_dir).select("field_id", "extracted_at", *model.features).where(
        F.col("field_id").isNotNull())
    done = table.read()
    if done is not None:
        known = current_predictions(done).select("field_id", F.col("extracted_at").alias("scored_at"))
        newest = features.groupBy("field_id").agg(F.max("extracted_at").alias("extracted_at"))
        due = newest.join(known, "field_id", "left").where("scored_at is null or extracted_at > scored_at")
        features = features.join(due.drop("scored_at"), ["field_id", "extracted_at"], "left_semi")
    latest = latest_by(features, ["field_id"], ["extracted_at"])
    table.write(score_complete_or_null(latest, model).select("field_id", "extracted_at", "class"))
    return current_predictions(table.read()).where(F.col("class").isNotNull()).select(
        "field_id", "class", class_name("class").alias("class_name"),
        F.col("extracted_at").cast("timestamp").alias("extracted_at"),
    )


def determined_predictions_of(spark: SparkSession, data_dir: str, model_ids: list[str]) -> DataFrame:
    """``model_id, field_id, class`` of fields whose current crop is determined.

    Every model scores every row in one Python pass over one scan (null
    for incomplete rows).  One aggregate per ``(model_id, field_id)`` finds
    the largest and smallest outcome at the latest extraction time; equal
    outcomes mean the crop (or its absence) is determined.  Models that are too
    large together are scored in several passes.
    """
    models = [M.read_model(spark, data_dir, mid) for mid in model_ids]
    size = np.cumsum([m.nbytes() for m in models]) // M.MAX_MODEL_BYTES
    passes = [[m for m, at in zip(models, size) if at == k] for k in sorted(set(size.tolist()))]
    return reduce(DataFrame.unionByName, [_determined(spark, data_dir, some) for some in passes])


def _determined(spark: SparkSession, data_dir: str, models: list[M.TreeEnsemble]) -> DataFrame:
    needed = list(dict.fromkeys(f for m in models for f in m.features))
    features = tables.read_features(spark, data_dir).select("field_id", "extracted_at", *needed)
    features = features.where(F.col("field_id").isNotNull())
    names = [f"m{i}" for i in range(len(models))]
    classes = scoring.multi_class_udf(features, [(n, m, True) for n, m in zip(names, models)])
    scored = features.select("field_id", "extracted_at", classes.alias("c"))
    per_model = scored.select(
        "field_id",
        "extracted_at",
        F.inline(
            F.array(*[F.struct(F.lit(m.model_id).alias("model_id"), F.col(f"c.{n}").alias("class")) for n, m in zip(names, models)])
        ),
    )
    outcome = F.coalesce(F.col("class"), F.lit(INCOMPLETE))
    per_field = per_model.groupBy("model_id", "field_id").agg(
        F.max(F.struct(F.col("extracted_at"), outcome.alias("o"))).alias("hi"),
        F.max(F.struct(F.col("extracted_at"), (-outcome).alias("o"))).alias("lo"),
    )
    return per_field.where(
        (F.col("hi.o") == -F.col("lo.o")) & (F.col("hi.o") != INCOMPLETE)
    ).select("model_id", "field_id", F.col("hi.o").cast("int").alias("class"))


def determined_predictions(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    """``field_id, class`` of fields whose current crop under one model is determined."""
    return determined_predictions_of(spark, data_dir, [model_id]).select("field_id", "class")


def _models(spark: SparkSession, data_dir: str, model_id: str | None) -> list[str]:
    return [model_id] if model_id else M.model_ids(spark, data_dir)


def labelled_predictions(spark: SparkSession, data_dir: str, model_ids: list[str]) -> DataFrame:
    """``model_id, field_id, true_class, predicted_class`` against the 2024 labels without conflict."""
    preds = determined_predictions_of(spark, data_dir, model_ids)
    truth = LB.reference_labels(spark, data_dir, 2024)
    return preds.join(truth, "field_id").select(
        "model_id", "field_id", F.col("crop_class").alias("true_class"), F.col("class").alias("predicted_class")
    )


def prediction_accuracy(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Accuracy of each model's current crops against the cleaned 2024 labels.

    Every model appears, with ``n_fields`` 0 and a null accuracy when none of
    its fields is labelled.
    """
    mids = _models(spark, data_dir, model_id)
    pairs = labelled_predictions(spark, data_dir, mids)
    counts = pairs.groupBy("model_id").agg(
        F.count("*").alias("n_fields"),
        F.count(F.when(F.col("true_class") == F.col("predicted_class"), 1)).alias("n_correct"),
    )
    models = tables.read_models(spark, data_dir).select("model_id").where(F.col("model_id").isin(mids))
    out = models.join(counts, "model_id", "left").select(
        "model_id",
        F.coalesce("n_fields", F.lit(0)).cast("bigint").alias("n_fields"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
    )
    return out.withColumn(
        "accuracy", F.when(F.col("n_fields") > 0, F.col("n_correct") / F.col("n_fields"))
    )


def confusion_matrix(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Counts of fields per (true class, predicted class) and model."""
    pairs = labelled_predictions(spark, data_dir, _models(spark, data_dir, model_id))
    return pairs.groupBy("model_id", "true_class", "predicted_class").agg(F.count("*").alias("n_fields"))


def class_metrics(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Per-class precision, recall and F1 of each model.

    Each labelled field counts once for its true class and once for its
    predicted class; one aggregate over those rows gives ``tp``,
    ``n_true`` and ``n_predicted``.
    """
    pairs = labelled_predictions(spark, data_dir, _models(spark, data_dir, model_id))
    hit = (F.col("true_class") == F.col("predicted_class")).cast("int")
    sides = pairs.select(
        "model_id",
        F.inline(
            F.array(
                F.struct(F.col("true_class").alias("class"), hit.alias("tp"), F.lit(1).alias("t"), F.lit(0).alias("p")),
                F.struct(F.col("predicted_class").alias("class"), F.lit(0).alias("tp"), F.lit(0).alias("t"), F.lit(1).alias("p")),
            )
        ),
    )
    per = sides.groupBy("model_id", "class").agg(
        F.sum("tp").alias("tp"), F.sum("t").alias("n_true"), F.sum("p").alias("n_predicted")
    )
    precision = F.when(F.col("n_predicted") > 0, F.col("tp") / F.col("n_predicted"))
    recall = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true"))
    out = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1).select(
        "model_id", F.col("class").cast("int"), F.col("tp").cast("bigint"), F.col("n_true").cast("bigint"),
        F.col("n_predicted").cast("bigint"), "precision", "recall", "f1",
    )


def crop_rotation_pairs(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Fields by last season's labelled crop and this season's predicted crop."""
    previous = LB.reference_labels(spark, data_dir, 2023).withColumnRenamed("crop_class", "previous_class")
    current = determined_predictions(spark, data_dir, model_id).withColumnRenamed("class", "current_class")
    return (
        previous.join(current, "field_id")
        .groupBy("previous_class", "current_class")
        .agg(F.count("*").alias("n_fields"))
        .withColumn("same_crop", F.col("previous_class") == F.col("current_class"))
    )


def declaration_mismatch_fields(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Fields whose predicted crop differs from this season's declaration."""
    declared = LB.declared_crops(spark, data_dir, 2024)
    predicted = determined_predictions(spark, data_dir, model_id).withColumnRenamed("class", "predicted_class")
    area = tables.read_parcels(spark, data_dir).groupBy("field_id").agg(F.sum("area_ha").alias("area_ha"))
    return (
        declared.join(predicted, "field_id")
        .where(F.col("declared_class") != F.col("predicted_class"))
        .join(area, "field_id", "left")
        .select("field_id", "declared_class", "predicted_class", "area_ha")
    )


def reextraction_class_changes(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Fields whose class differs between their first and latest extraction."""
    model = M.read_model(spark, data_dir, model_id)
    features = tables.read_features(spark, data_dir).select("field_id", "extracted_at", *model.features)
    scored = scoring.predict(features, model)
    per_field = scored.groupBy("field_id").agg(
        F.countDistinct("extracted_at").alias("n_times"),
        F.min(F.struct("extracted_at", "class")).alias("first"),
        F.max(F.struct("extracted_at", "class")).alias("latest"),
    )
    return per_field.where(F.col("n_times") >= 2).select(
        "field_id",
        F.col("first.extracted_at").cast("timestamp").alias("first_at"),
        F.col("latest.extracted_at").cast("timestamp").alias("latest_at"),
        F.col("first.class").alias("first_class"),
        F.col("latest.class").alias("latest_class"),
        (F.col("first.class") != F.col("latest.class")).alias("changed"),
    )


def sample_fields_for_review(
    spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, k: int = 20, seed: int = 42
) -> DataFrame:
    """Up to ``k`` fields per class, drawn by a seeded hash order.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so a class holding most fields still moves only
    ``k`` rows per task.
    """
    model = M.read_model(spark, data_dir, model_id)
    features = tables.read_features(spark, data_dir).select("field_id", "extracted_at", *model.features)
    latest = latest_by(features.where(F.col("field_id").isNotNull()), ["field_id"], ["extracted_at"])
    # Incomplete rows have no class: drop them before scoring rather than
    # filtering the score, which would run the scoring UDF twice.
    population = scoring.predict_complete(latest, model).select("class", "field_id")
    order = Window.partitionBy("class").orderBy(F.xxhash64(F.col("field_id"), F.lit(seed)), F.col("field_id"))
    return population.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= k).select("class", "field_id")
