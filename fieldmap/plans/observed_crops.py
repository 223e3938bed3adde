"""Crops straight from observations: inputs, a classifier of their own, and a crop for every field.

The delivered feature table is made elsewhere.  Where there is none, this job
derives the small profile's inputs from daily climate and the season curves of
satellite observations.  They are defined here and not as in delivered tables,
so models made for those don't apply, and a new one is trained.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.functions.classes import name_classes
from fieldmap.operators import boosting as B
from fieldmap.operators import profiles as P
from fieldmap.operators import scoring
from fieldmap.plans import climate, observations, training
from fieldmap.plans import labels as LB
from fieldmap.session import job_dir
from fieldmap.sources import tables, writers

OBSERVED_MODEL = "crop-small-observed"
#: Inputs that come from a band's curve: the fitted median of a month, or the day of fastest green-up.
FITTED = re.compile(r"median_(\w+)_(fitted_\d+)")
GREEN_UP = re.compile(r"(\w+)_(S)")


def observed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of the layer with the small profile's inputs; what can't be derived is null."""
    curve_inputs = {name: m.groups() for name in P.SMALL_PROFILE if (m := FITTED.fullmatch(name) or GREEN_UP.fullmatch(name))}
    curves = observations.season_curves(spark, data_dir, sorted({band for band, _ in curve_inputs.values()}))
    spectral = curves.groupBy("field_id").agg(
        *[F.max(F.when(F.col("band") == band, F.col(value))).alias(name) for name, (band, value) in curve_inputs.items()])
    monthly = climate.climate_wide(climate.monthly_climate_long(spark, data_dir))
    fields = tables.read_parcels(spark, data_dir).select("field_id").distinct()
    return fields.join(monthly, "field_id", "left").join(spectral, "field_id", "left").select("field_id", *P.SMALL_PROFILE)


def classify_from_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, params: B.BoostParams = B.BoostParams(),
) -> DataFrame:
    """Inputs and crop of every field of the layer, from a classifier trained on its labelled fields.

    ``<out>`` becomes a data folder of its own: ``field_features`` with the inputs,
    ``crop_models`` and ``model_trees`` with the model, which every scoring job can
    use on them, ``report.json`` with its held-out accuracy, and ``crops`` with the
    crop table as CSV.
    """
    path = output_dir or job_dir(spark, "classify_from_observations")
    writers.write_table(observed_inputs(spark, data_dir), tables.table_path(path, tables.FIELD_FEATURES))
    inputs = tables.read_features(spark, path)
    labels = LB.reference_labels(spark, data_dir).select("field_id", F.col("crop_class").alias("true_class"))
    model, _ = training.fit_classifier(inputs.join(labels, "field_id"), list(P.SMALL_PROFILE), OBSERVED_MODEL, path, params)
    crops = name_classes(scoring.predict(inputs, model)).select(*inputs.columns, "class", "class_name")
    writers.write_predictions(crops, f"{path}/crops")
    return crops
