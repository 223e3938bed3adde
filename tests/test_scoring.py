"""Batch scoring against a row-at-a-time evaluation of the stored trees."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldmap.operators import scoring
from fieldmap.sources import models as M
from fieldmap.sources import tables


def brute_class(row: dict, header, trees) -> int:
    """Walk every tree for one row, straight from the table rows."""
    k = len(header["labels"])
    total = [0.0] * k
    for t in trees:
        leaf = 0
        for level, s in enumerate(t["splits"]):
            v = row[s["feature"]]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                passed = bool(header["missing_passes"])
            else:
                passed = np.float32(v) > np.float32(s["border"])
            if passed:
                leaf += 2**level
        for c in range(k):
            total[c] += t["leaves"][leaf][c]
    scores = [header["scale"] * total[c] + header["bias"][c] for c in range(k)]
    best = max(range(k), key=lambda c: (scores[c], -c))
    return int(header["labels"][best])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_model_matches_row_evaluation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = tables.read_features(spark, data_dir)
    for model_id in M.model_ids(spark, data_dir):
        header, tree_rows = M.model_rows(tables.read_models(spark, data_dir), tables.read_trees(spark, data_dir), model_id)
        model = M.ensemble_from_rows(header, tree_rows)
        trees = [r.asDict(recursive=True) for r in tree_rows]
        scored = scoring.predict(features.select("field_id", *model.features), model).collect()
        assert scored
        for r in scored:
            d = r.asDict()
            assert d["class"] == brute_class(d, header, trees), (model_id, d["field_id"])


def test_infinity_compares_as_a_number(spark, small_dir):
    model = M.read_model(spark, small_dir, "crop-small-v1")
    one = {f: 0.5 for f in model.features}
    rows = [dict(one, field_id=1), dict(one, field_id=2, **{model.features[0]: float("inf")})]
    df = spark.createDataFrame(rows).select("field_id", *[F.col(f).cast("double") for f in model.features])
    got = {r["field_id"]: r["class"] for r in scoring.predict(df, model).collect()}
    x = np.asarray([[one[f] for f in model.features], [float("inf")] + [0.5] * (len(model.features) - 1)], np.float32)
    expected = model.labels[np.argmax(scoring.raw_scores(x, scoring.model_payload(model)), axis=1)]
    assert [got[1], got[2]] == [int(v) for v in expected]
