"""Crops from observations: inputs as the single jobs give them, and a model better than the usual crop."""

from __future__ import annotations

import json

from fieldmap.operators import boosting as B
from fieldmap.operators import profiles as P
from fieldmap.plans import climate, observations, observed_crops, tabular
from fieldmap.sources import tables, writers
from pyspark.sql import functions as F

FAST = B.BoostParams(n_trees=6, depth=3, learning_rate=0.4, n_borders=8)


def test_inputs_are_those_of_the_climate_and_curve_jobs(spark, odd_dir):
    found = {r.field_id: r for r in observed_crops.observed_inputs(spark, odd_dir).collect()}
    fields = {r.field_id for r in tables.read_parcels(spark, odd_dir).select("field_id").distinct().collect()}
    assert found.keys() == fields
    months = {(r.field_id, r.month): r for r in climate.monthly_climate_features(spark, odd_dir).collect()}
    curves = {(r.field_id, r.band): r for r in observations.phenology_curve_fit(spark, odd_dir).collect()}
    assert {band for _, band in curves} >= {"ndre", "ndvi", "red"}
    for i, row in found.items():
        july, red, ndre = months.get((i, 7)), curves.get((i, "red")), curves.get((i, "ndre"))
        assert row.sum_t_7 == (july and july.sum_t)
        assert row.median_red_fitted_8 == (red and red.fitted_8)
        assert row.ndre_S == (ndre and ndre.S)
    assert sum(r.ndre_S is not None for r in found.values()) > len(found) / 2


def test_every_field_gets_a_crop_from_a_model_that_beats_the_usual_one(spark, medium_dir, tmp_path):
    out = str(tmp_path)
    crops = observed_crops.classify_from_observations(spark, medium_dir, out, FAST)
    assert crops.columns == ["field_id", *P.SMALL_PROFILE, "class", "class_name"]
    classes = {r.field_id: r["class"] for r in crops.collect()}
    assert len(classes) == tables.read_parcels(spark, medium_dir).select("field_id").distinct().count()
    report = json.loads(writers.read_text(spark, f"{out}/report.json"))
    assert report["held_out"]["n_correct"] > report["held_out_baseline"]["n_correct"]
    # The folder written is one that the scoring jobs can use.
    again = tabular.score_features(spark, out, observed_crops.OBSERVED_MODEL).collect()
    assert {r.field_id: r["class"] for r in again} == classes
    assert writers.read_predictions(spark, f"{out}/crops").where(F.col("class_name").isNotNull()).count() == len(classes)
