"""Imported models against their exports read with the json module."""

from __future__ import annotations

import json

import numpy as np
from fieldmap.plans import tabular
from fieldmap.plans.model_import import import_model_exports
from fieldmap.sources import models as M
from fieldmap.sources import tables
from pyspark.sql import functions as F


def test_exports_become_models_that_can_be_scored(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    got = {(r.model_id, r.tree_id): r for r in import_model_exports(spark, small_dir, out).collect()}
    rejected = {r.model_id: r.reason for r in spark.read.parquet(f"{out}/rejected").collect()}
    want, names = 0, set()
    for row in tables.read_table(spark, small_dir, tables.MODEL_EXPORTS).collect():
        if row.model_id in rejected:
            assert rejected[row.model_id]
            continue
        model = json.loads(row.model_json)
        names.add(row.model_id)
        inputs = {f["feature_index"]: f for f in model["features_info"]["float_features"]}
        for t, tree in enumerate(model["oblivious_trees"]):
            want += 1
            r = got[row.model_id, t]
            assert [(s.feature, np.float32(s.border), s.nan_true) for s in r.splits] == [
                (inputs[s["float_feature_index"]]["feature_id"], np.float32(s["border"]),
                 inputs[s["float_feature_index"]]["nan_value_treatment"] == "AsTrue") for s in tree["splits"]]
            assert sum(map(list, r.leaves), []) == tree["leaf_values"] and len(r.leaves) == 2 ** len(r.splits)
    assert len(got) == want > 0
    assert len(rejected) >= 3 and {"not valid JSON", "no oblivious_trees"} <= set(rejected.values())
    tables.read_features(spark, small_dir).write.parquet(tables.table_path(out, tables.FIELD_FEATURES))
    checks = tabular.load_crop_model(spark, out)
    assert {r.model_id for r in checks.collect() if r.valid} == names
    for name in names:
        assert tabular.score_features(spark, out, name).where(F.col("class").isNull()).isEmpty()


def test_rejected_models_have_a_reason(spark, small_dir):
    models, trees = tables.read_models(spark, small_dir), tables.read_trees(spark, small_dir)
    cut = trees.withColumn("leaves", F.when(F.col("tree_id") == 0, F.slice("leaves", 1, 1)).otherwise(F.col("leaves")))
    for r in M.check_models(models, cut.where("tree_id <> 1")).collect():
        assert not r.valid and "wrong leaf sizes" in r.reason and "tree ids" in r.reason
    assert all(r.valid and not r.reason for r in M.check_models(models, trees).collect())
