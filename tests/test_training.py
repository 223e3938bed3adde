"""Training and fine-tuning: held-out quality and a loadable model."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fieldmap.operators import boosting as B
from fieldmap.operators import scoring
from fieldmap.plans import training
from fieldmap.sources import models as M
from fieldmap.sources import tables, writers

FAST = B.BoostParams(n_trees=6, depth=3, learning_rate=0.4, n_borders=8)


def test_trained_model_beats_majority_and_reloads(spark, medium_dir, tmp_path):
    out = str(tmp_path / "model")
    predicted = training.train_crop_classifier(spark, medium_dir, out, FAST)
    rows = predicted.collect()
    assert rows
    assert all(r["field_id"] % 5 == 0 for r in rows)
    examples = training.labelled_examples(spark, medium_dir, ["area_ha"])
    train = examples.where(F.col("field_id") % 5 != 0)
    majority = train.groupBy("true_class").count().orderBy(F.desc("count"), "true_class").first()["true_class"]
    accuracy = sum(r["predicted_class"] == r["true_class"] for r in rows) / len(rows)
    baseline = sum(majority == r["true_class"] for r in rows) / len(rows)
    assert accuracy > baseline
    report = json.loads(writers.read_text(spark, f"{out}/report.json"))
    assert report["held_out"]["n_fields"] == len(rows)
    model = M.load_model(tables.read_models(spark, out), tables.read_trees(spark, out), training.TRAINED_MODEL)
    assert M.check_models(tables.read_models(spark, out), tables.read_trees(spark, out)).first()["valid"]
    assert set(int(c) for c in model.labels) >= {r["predicted_class"] for r in rows}


def test_finetuned_model_keeps_base_trees_and_does_not_lose_accuracy(spark, medium_dir, tmp_path):
    out = str(tmp_path / "tuned")
    both = training.finetune_crop_classifier(spark, medium_dir, out, params=FAST).collect()
    assert both
    base = M.read_model(spark, medium_dir, "crop-small-v1")
    tuned_id = base.model_id + training.TUNED_SUFFIX
    tuned = M.load_model(tables.read_models(spark, out), tables.read_trees(spark, out), tuned_id)
    assert tuned.n_trees >= base.n_trees
    assert (tuned.leaves[: base.n_trees] == base.leaves).all()
    assert list(tuned.labels) == list(base.labels)
    base_ok = sum(r["base_class"] == r["true_class"] for r in both)
    tuned_ok = sum(r["tuned_class"] == r["true_class"] for r in both)
    assert tuned_ok >= base_ok


def test_report_agrees_with_the_saved_models_and_keeps_earlier_runs(spark, medium_dir, tmp_path):
    tiny = B.BoostParams(n_trees=2, depth=2, n_borders=4)
    report = training.model_training_report(spark, medium_dir, str(tmp_path), tiny, tiny)
    rows = {r.run: r for r in report.collect()}
    assert set(rows) == {"train", "finetune"}
    history = str(tmp_path / "training_runs.parquet")
    held_out = training.labelled_examples(spark, medium_dir, list(M.read_model(spark, medium_dir, "crop-small-v1").features))
    held_out = held_out.where("field_id % 5 = 0")
    for saved in spark.read.parquet(history).collect():
        model = M.read_model(spark, saved.model_path, saved.model_id)
        right = scoring.predict(held_out, model).where("class = true_class").count()
        assert (saved.n_correct, saved.n_held_out) == (right, held_out.count())
        assert rows[saved.run].trees_kept == saved.trees_kept <= 2
    training.model_training_report(spark, medium_dir, str(tmp_path), tiny, tiny)
    assert spark.read.parquet(history).count() == 4


def test_a_saved_model_is_never_replaced(spark, tmp_path):
    model = B.initial_model("m", ["x"], [4, 7], [0.5, 0.5])
    training.save_model(spark, model, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        training.save_model(spark, model, str(tmp_path))


def test_models_on_subsets_grow_in_shared_passes(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 1, (300, 2)).astype(np.float32)
    values[::17, 1] = np.nan
    rows = [(i, float(a), float(b), int(a > 0.2) + int(b > 0)) for i, (a, b) in enumerate(values)]
    examples = spark.createDataFrame(rows, "id long, a double, b double, label_pos int").coalesce(1).cache()
    start = B.initial_model("m", ["a", "b"], [3, 5, 9], [0.4, 0.3, 0.3])
    params = B.BoostParams(n_trees=5, depth=2, n_borders=7)
    spark.sparkContext.setJobGroup("shared passes", "")
    part, whole = B.boost(examples, start, params, [F.col("id") % 3 > 0, F.lit(True)])
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("shared passes"))
    spark.sparkContext.setJobGroup("others", "")
    assert jobs <= params.n_trees * params.depth + 8
    for model, alone in ((part, examples.where("id % 3 > 0")), (whole, examples)):
        (expected,) = B.boost(alone, start, params)
        assert (model.split_feature == expected.split_feature).all() and (model.borders == expected.borders).all()
        assert np.allclose(model.leaves, expected.leaves)
        (fewer,) = B.boost(alone, start, replace(params, n_trees=2))
        assert np.allclose(fewer.leaves, model.leaves[:2])
    (known,) = scoring.predict(examples, whole).selectExpr("avg(int(class = array(3, 5, 9)[label_pos]))").first()
    assert known > 0.8


def test_nothing_to_split_leaves_the_model_as_it_was(spark):
    start = B.initial_model("m", ["a"], [3, 5], [0.5, 0.5])
    rows = spark.createDataFrame([(None, 0), (None, 1)], "a double, label_pos int")
    for examples in (rows, rows.limit(0)):
        assert [m.n_trees for m in B.boost(examples, start)] == [0]
