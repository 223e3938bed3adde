"""How far a model's class probabilities can be trusted, and the temperature that mends them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.operators import profiles as P
from fieldmap.operators import scoring
from fieldmap.plans import labels as LB
from fieldmap.plans.evaluation import INCOMPLETE
from fieldmap.plans.tabular import DEFAULT_MODEL
from fieldmap.session import job_dir, materialize
from fieldmap.sources import models as M
from fieldmap.sources import tables


def score_gaps(scored: DataFrame, truth: DataFrame, model: M.TreeEnsemble) -> DataFrame:
    """``field_id, gaps``: each label's score less that of the field's true class.

    ``scored`` has ``field_id, extracted_at, complete, scores`` for every feature
    row and ``truth`` one ``crop_class`` per field.  Only fields whose latest rows
    agree on a crop take part, and of those the ones whose true class is among
    the model's labels.
    """
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    outcome = F.when(F.col("complete"), best).otherwise(INCOMPLETE)
    latest = scored.groupBy("field_id").agg(
        F.max(F.struct("extracted_at", outcome.alias("o"), "scores")).alias("hi"),
        F.max(F.struct("extracted_at", (-outcome).alias("o"))).alias("lo"),
    ).where((F.col("hi.o") == -F.col("lo.o")) & (F.col("hi.o") != INCOMPLETE))
    true_position = F.array_position(scoring.labels_column(model), F.col("crop_class").cast("int")).cast("int")
    return (
        latest.join(truth.withColumn("true_position", true_position).where("true_position > 0"), "field_id")
        .withColumn("true_score", F.element_at("hi.scores", F.col("true_position")))
        .select("field_id", F.transform("hi.scores", lambda s: s - F.col("true_score")).alias("gaps"))
    )


def mean_log_loss(gaps: DataFrame, temperatures: list[float]) -> dict[float, float]:
    """Mean of -ln(probability of the true class) at each temperature, in one pass; empty without fields."""
    top = F.array_max("gaps")
    # The best label's own term is 1; left to log1p, small losses keep their digits.
    others = F.filter("gaps", lambda g, i: i + 1 != F.array_position("gaps", top))
    rest = F.aggregate(others, F.lit(0.0), lambda n, g: n + F.exp((g - top) / F.col("t")))
    rows = (
        gaps.select("gaps", F.explode(F.array(*map(F.lit, temperatures))).alias("t"))
        .groupBy("t").agg(F.avg(top / F.col("t") + F.log1p(rest)).alias("loss")).collect()
    )
    return {r["t"]: r["loss"] for r in rows}


def best_temperature(gaps: DataFrame, low: float, high: float, passes: int = 4, steps: int = 24) -> tuple[float, float, float] | None:
    """``(log loss at 1, temperature, log loss there)``, or None without fields.

    The loss has a single valley, so each pass narrows the search to the two
    neighbours of the best temperature tried.
    """
    losses: dict[float, float] = {}
    for _ in range(passes):
        tried = {float(t) for t in np.geomspace(low, high, steps + 1)} | {1.0}
        losses |= mean_log_loss(gaps, sorted(tried - losses.keys()))
        if not losses:
            return None
        order = sorted(losses)
        k = min(range(len(order)), key=lambda i: (losses[order[i]], abs(math.log(order[i]))))
        low, high = order[max(k - 1, 0)], order[min(k + 1, len(order) - 1)]
    return losses[1.0], order[k], losses[order[k]]


def calibrate_probabilities(
    spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, output_dir: str | None = None,
    coldest: float = 0.05, hottest: float = 20.0,
) -> DataFrame:
    """Fit the temperature by which a model's scores must be divided to match the labels.

    Fields and labels are those of ``prediction_accuracy``.  One row:
    the fields used, the mean log loss as the model stands, the temperature with
    the lowest loss and that loss; the last three are null without fields.  The
    row is added to ``model_temperatures`` under ``output_dir``.
    """
    model = M.read_model(spark, data_dir, model_id)
    rows = tables.read_features(spark, data_dir).where(F.col("field_id").isNotNull()).select(
        "field_id", "extracted_at", *model.features)
    scored = rows.select("field_id", "extracted_at", P.complete_condition(model.features).alias("complete"),
                         scoring.scores_udf(rows, model).alias("scores"))
    gaps = materialize(score_gaps(scored, LB.reference_labels(spark, data_dir, 2024), model))
    found = best_temperature(gaps, coldest, hottest) or (None, None, None)
    result = spark.createDataFrame(
        [(model_id, gaps.count(), *found)],
        "model_id string, n_fields bigint, log_loss double, temperature double, calibrated_log_loss double")
    path = tables.table_path(output_dir or job_dir(spark, "calibrate_probabilities"), "model_temperatures")
    result.withColumn("fitted_at", F.current_timestamp()).write.mode("append").parquet(path)
    return result
