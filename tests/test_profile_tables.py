"""The three crop tables of one run, also when a profile has no complete row."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldmap.operators import profiles as P
from fieldmap.plans import tabular
from fieldmap.sources import tables


def _data_dir(spark, source, target, blanked):
    features = tables.read_features(spark, source)
    features.withColumns({c: F.lit(None).cast(features.schema[c].dataType) for c in blanked}).write.parquet(
        f"{target}/field_features.parquet")
    for read, name in ((tables.read_models, "crop_models"), (tables.read_trees, "model_trees")):
        read(spark, source).write.parquet(f"{target}/{name}.parquet")
    return target


def _lines(folder):
    return sorted(line for part in folder.glob("*.csv") for line in part.read_text().splitlines() if line != "field_id,class_name")


def test_a_profile_without_complete_rows_has_an_empty_table(spark, small_dir, tmp_path):
    large_only = [c for c in tables.read_features(spark, small_dir).columns
                  if c.startswith("median_") and c not in {*P.SMALL_PROFILE, *P.OPTIMIZED_PROFILE}][-1:]
    data = _data_dir(spark, small_dir, str(tmp_path / "data"), large_only)
    out = tmp_path / "out"
    rows = tabular.classify_all_profiles(spark, data, str(out)).collect()
    assert {r.profile for r in rows} == {"optimized", "small"}
    for profile in ("large", "optimized", "small"):
        parts = list((out / f"profile={profile}").glob("*.csv"))
        assert parts and all(p.read_text().startswith("field_id,class_name") for p in parts)
        assert len(_lines(out / f"profile={profile}")) == sum(r.profile == profile for r in rows)


def test_no_complete_row_at_all(spark, small_dir, tmp_path):
    data = _data_dir(spark, small_dir, str(tmp_path / "data"), P.SMALL_PROFILE + P.OPTIMIZED_PROFILE)
    out = tmp_path / "out"
    assert tabular.classify_all_profiles(spark, data, str(out)).count() == 0
    assert len(list(out.glob("profile=*/*.csv"))) == 3
