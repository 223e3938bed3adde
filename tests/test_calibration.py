"""Temperature of class probabilities: closed forms and the choice of fields."""

from __future__ import annotations

import math

import pytest

from fieldmap.operators import boosting as B
from fieldmap.plans import calibration, evaluation

GAPS = "field_id bigint, gaps array<double>"


def test_temperature_makes_confidence_equal_accuracy(spark):
    # The model prefers one of two labels by a score of 2 and is right 3 times in 4,
    # so the best temperature solves 1 / (1 + exp(-2 / T)) = 3 / 4.
    gaps = spark.createDataFrame([(1, [0.0, -2.0]), (2, [-2.0, 0.0]), (3, [0.0, -2.0]), (4, [0.0, 2.0])], GAPS)
    before, temperature, after = calibration.best_temperature(gaps, 0.05, 20.0)
    assert before == pytest.approx(3 / 4 * math.log(1 + math.exp(-2)) + 1 / 4 * math.log(1 + math.exp(2)))
    assert temperature == pytest.approx(2 / math.log(3), rel=0.01)
    assert after == pytest.approx(-(3 / 4 * math.log(3 / 4) + 1 / 4 * math.log(1 / 4)), rel=1e-4)


@pytest.mark.parametrize("gap, bound", [(-2.0, 0.05), (2.0, 20.0)])
def test_always_right_or_wrong_ends_at_a_bound(spark, gap, bound):
    _, temperature, _ = calibration.best_temperature(spark.createDataFrame([(1, [0.0, gap])], GAPS), 0.05, 20.0)
    assert temperature == pytest.approx(bound)


def test_no_fields_no_temperature(spark):
    assert calibration.best_temperature(spark.createDataFrame([], GAPS), 0.05, 20.0) is None


def test_only_settled_fields_with_a_known_class_count(spark):
    model = B.initial_model("m", ["x"], [4, 7], [0.5, 0.5])
    scored = spark.createDataFrame([
        (1, 10, True, [5.0, 1.0]), (1, 20, True, [1.0, 3.0]),  # the later row counts
        (2, 10, True, [5.0, 1.0]), (2, 10, True, [1.0, 5.0]),  # one time, two crops
        (3, 10, True, [5.0, 1.0]), (3, 20, False, [5.0, 1.0]),  # the latest row is incomplete
        (4, 10, True, [5.0, 1.0]),  # its true class isn't a label
        (5, 10, True, [5.0, 1.0]),  # not labelled
    ], "field_id bigint, extracted_at int, complete boolean, scores array<double>")
    truth = spark.createDataFrame([(1, 4), (2, 4), (3, 4), (4, 9)], "field_id bigint, crop_class int")
    rows = calibration.score_gaps(scored, truth, model).collect()
    assert [(r.field_id, r.gaps) for r in rows] == [(1, [0.0, 2.0])]


def test_fields_are_those_of_the_accuracy_report(spark, odd_dir, tmp_path):
    row = calibration.calibrate_probabilities(spark, odd_dir, output_dir=str(tmp_path)).first()
    counted = evaluation.prediction_accuracy(spark, odd_dir, row.model_id).first()
    assert row.n_fields == counted.n_fields > 0
    assert row.calibrated_log_loss <= row.log_loss
    saved = spark.read.parquet(str(tmp_path / "model_temperatures.parquet")).first()
    assert (saved.model_id, saved.temperature) == (row.model_id, row.temperature)
