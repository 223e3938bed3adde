"""The double-logistic fit recovers known seasons from noisy, gappy series."""

from __future__ import annotations

import tracemalloc
from datetime import datetime, timedelta

import numpy as np

from fieldmap.operators import phenology as PH
from fieldmap.plans import observations


def test_fit_recovers_parameters(spark):
    rng = np.random.default_rng(7)
    truth = {1: (0.1, 0.6, 130.0, 0.08, 240.0, 0.06), 2: (0.15, -0.1, 150.0, 0.1, 220.0, 0.1)}
    rows = []
    for fid, p in truth.items():
        days = np.unique(rng.integers(80, 300, 40))
        for d in days:
            rows.append((fid, "ndvi", int(d), float(PH.double_logistic(d, *p) + rng.normal(0, 0.005))))
    # Two observations on one day: the daily median keeps one point for it.
    rows.append((1, "ndvi", 200, float(PH.double_logistic(200, *truth[1]))))
    points = spark.createDataFrame(rows, "field_id long, band string, doy int, value double")
    fits = {r["field_id"]: r for r in PH.fit_curves(points).collect()}
    for fid, (base, amp, s, ms, a, ma) in truth.items():
        f = fits[fid]
        assert abs(f["S"] - s) <= 2 and abs(f["A"] - a) <= 2, f
        assert abs(f["amplitude"] - amp) < 0.1 * abs(amp) + 0.02
        assert f["rmse"] < 0.02
        assert abs(f["fitted_7"] - np.median(PH.double_logistic(PH.MONTH_DAYS[7], base, amp, s, ms, a, ma))) < 0.03


def test_short_series_give_null_parameters(spark):
    points = spark.createDataFrame([(3, "red", 100, 0.1), (3, "red", 150, 0.2)], "field_id long, band string, doy int, value double")
    row = PH.fit_curves(points).first()
    assert row["n_points"] == 2 and row["S"] is None


def test_exact_series_give_back_their_parameters():
    rng = np.random.default_rng(8)
    n = 300
    truth = np.column_stack([rng.uniform(0, 0.2, n), rng.choice([-1, 1], n) * rng.uniform(0.1, 0.7, n), rng.uniform(90, 180, n),
                             rng.uniform(0.04, 0.2, n), rng.uniform(215, 290, n), rng.uniform(0.04, 0.2, n)])
    t = np.sort(rng.choice(np.arange(70, 311), (n, 40)), axis=1).astype(float)
    keep = np.ones(t.shape, bool)
    keep[:, 1:] = t[:, 1:] != t[:, :-1]
    y = PH.double_logistic(t, *truth.T[:, :, None])
    found, rmse = PH.fit_series(t, np.where(keep, y, 0), keep)
    assert np.quantile(rmse, 0.95) < 1e-4
    assert np.quantile(np.abs(found[:, [2, 4]] - truth[:, [2, 4]]), 0.95) < 1


def test_observations_are_dealt_out_once(spark, tmp_path):
    """Series are grouped where their field's observations are, and the bands of a field may have different days."""
    day = datetime(2024, 4, 1)
    truth = (0.1, 0.5, 130.0, 0.08, 240.0, 0.06)
    rows = []
    for field in (1, 2):
        for k in range(0, 200, 8):
            at = day + timedelta(days=k)
            value = float(PH.double_logistic(at.timetuple().tm_yday, *truth))
            rows.append((field, f"s{k}", at, at, value, None if field == 2 and k % 16 else value))
    frame = spark.createDataFrame(rows, "field_id long, scene_id string, ingested_at timestamp, acquired_at timestamp, nir double, red double")
    frame.write.parquet(str(tmp_path / "scene_observations.parquet"))
    curves = observations.season_curves(spark, str(tmp_path), ["nir", "red"])
    plan = curves._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    found = {(r.field_id, r.band): r for r in curves.collect()}
    assert {k: r.n_points for k, r in found.items()} == {(1, "nir"): 25, (1, "red"): 25, (2, "nir"): 25, (2, "red"): 13}
    for r in found.values():
        assert abs(r.S - 130) < 1 and abs(r.A - 240) < 1 and r.rmse < 1e-3


def test_memory_for_a_batch_of_series_is_bounded():
    rng = np.random.default_rng(4)
    t = np.sort(rng.permuted(np.tile(np.arange(70, 311), (2000, 1)), axis=1)[:, :25], axis=1).astype(float)
    y = PH.double_logistic(t, 0.1, 0.5, 130.0, 0.08, 240.0, 0.06)
    tracemalloc.start()
    try:
        PH.fit_series(t, y, np.ones(t.shape, bool), steps=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100e6
