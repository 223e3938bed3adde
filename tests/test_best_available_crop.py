"""The best available crop against each model's own scoring, field by field."""

from __future__ import annotations

import math

from fieldmap.plans import tabular
from fieldmap.sources import models as M
from fieldmap.sources import tables


def test_richest_model_with_all_features_classifies(spark, odd_dir, tmp_path):
    got = {r.field_id: r for r in tabular.best_available_crop(spark, odd_dir, str(tmp_path / "out")).collect()}
    order = [*tabular.PROFILE_MODELS.values(), tabular.TUNED_MODEL]
    needs = {m: M.read_model(spark, odd_dir, m).features for m in order}
    classes = {m: {} for m in order}
    for m in order:
        for r in tabular.score_features(spark, odd_dir, m).collect():
            classes[m].setdefault(r.field_id, set()).add(r["class"])
    rows = {}
    for r in tables.read_features(spark, odd_dir).collect():
        rows.setdefault(r.field_id, []).append(r)
    assert got.keys() == rows.keys()
    for field, versions in rows.items():
        latest = max(v.extracted_at for v in versions)
        allowed = {
            next(m for m in order if m == order[-1] or all(v[c] is not None and not math.isnan(v[c]) for c in needs[m]))
            for v in versions if v.extracted_at == latest}
        assert got[field].model_id in allowed
        assert got[field]["class"] in classes[got[field].model_id][field]
    report = spark.read.parquet(str(tmp_path / "out/fields_per_model"))
    assert sum(r.n_fields for r in report.collect()) == len(rows)
