"""Chosen features separate the classes, and models on them beat the most frequent class."""

from __future__ import annotations

import numpy as np
import pytest
from fieldmap.operators import boosting as B
from fieldmap.plans import feature_choice, tabular, training
from fieldmap.sources import models


def test_separation_is_the_variance_between_classes(spark):
    rng = np.random.default_rng(9)
    classes = rng.integers(1, 4, 300)
    good, noise = classes + rng.normal(0, 0.2, 300), rng.normal(0, 1, 300)
    odd = [None, float("nan"), float("inf")]
    rows = [(int(c), odd[k] if k < 3 else float(a), float(b), 7.0, None, float("nan")) for k, (c, a, b) in enumerate(zip(classes, good, noise))]
    frame = spark.createDataFrame(rows, "true_class int, good double, noise double, same double, empty double, failed double")
    separation = feature_choice.separation(frame, frame.columns[1:])
    # The values are counted in one pass.
    assert separation._jdf.queryExecution().executedPlan().toString().count("Expand ") == 1
    found = {r.feature: r.separation for r in separation.collect()}
    y, x = classes[3:], good[3:]
    between = sum((y == c).sum() * (x[y == c].mean() - x.mean()) ** 2 for c in (1, 2, 3))
    assert found["good"] == pytest.approx(between / ((x - x.mean()) ** 2).sum())
    assert found["noise"] < 0.1 and found["same"] == found["empty"] == found["failed"] == -1


def test_models_on_fewer_features(spark, medium_dir, tmp_path):
    tiny = B.BoostParams(n_trees=4, depth=3, learning_rate=0.5, n_borders=6)
    found = {r.n_features: r for r in feature_choice.reduce_feature_profile(spark, medium_dir, str(tmp_path), tiny).collect()}
    order = [r.column_name for r in tabular.resolve_large_profile(spark, medium_dir).orderBy("position").collect()]
    assert set(found) == {134, 82, 24} and found[134].features == order
    assert set(found[24].features) < set(found[82].features)
    for n, r in found.items():
        assert r.features == [f for f in order if f in set(r.features)] and len(r.features) == n
        assert r.n_correct > r.baseline_correct and r.accuracy == r.n_correct / r.n_held_out
        assert list(models.read_model(spark, str(tmp_path / r.model_id), r.model_id).features) == r.features
    held_out = training.labelled_examples(spark, medium_dir, ["area_ha"]).where(training.held_out())
    assert found[24].n_held_out == held_out.count()
