"""Physical plans keep the shape that lets the jobs scale.

Crop tables are one stage with no shuffle and a pruned, filtered scan; the
three-profile run and the evaluations score in one Python pass;
rasterization scans and decodes each geometry once; the class join
shuffles each side once.
"""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from fieldmap.operators import layers as L
from fieldmap.operators import profiles as P
from fieldmap.plans import evaluation, maps, observations, tabular
from fieldmap.sources import tables


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(plan: str, name: str) -> list[str]:
    """Detail headers of every plan node called ``name``."""
    return re.findall(rf"^\(\d+\) {re.escape(name)}\b.*$", plan, flags=re.MULTILINE)


def test_crop_table_is_one_stage_over_a_pruned_filtered_scan(spark, small_dir):
    features = tables.read_features(spark, small_dir)
    columns, model = tabular.profile_model(spark, small_dir, features, "small")
    plan = formatted_plan(tabular.classify_profile(features, columns, model))
    assert not nodes(plan, "Exchange")
    assert len(nodes(plan, "ArrowEvalPython")) == 1
    read = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == sorted(["field_id", *P.SMALL_PROFILE])
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert all(f"IsNotNull({c})" in pushed for c in P.SMALL_PROFILE)


def test_all_profiles_score_in_one_pass_without_shuffle(spark, small_dir):
    features = tables.read_features(spark, small_dir)
    plan = formatted_plan(tabular.all_profiles_table(spark, small_dir, features))
    assert not nodes(plan, "Exchange")
    assert len(nodes(plan, "Scan parquet")) == 1
    assert len(nodes(plan, "ArrowEvalPython")) == 1


def test_class_join_splits_a_field_that_many_rows_share(spark):
    """Made-up layer in which one field has most of the rows."""
    parcels = spark.range(60_000).select(
        F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id")).alias("field_id"), F.col("id").alias("field_seq"),
        F.sha2(F.col("id").cast("string"), 512).cast("binary").alias("geometry"), F.lit(1.0).alias("area_ha"))
    predictions = spark.range(60_000).select(F.col("id").alias("field_id"), F.lit(1).alias("class"))
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        layer = maps.classified_layer(parcels, predictions)
        assert len(layer.collect()) == 60_000
        assert "skew=true" in layer._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_observation_jobs_read_only_their_columns(spark, small_dir):
    plan = formatted_plan(observations.monthly_band_medians(spark, small_dir))
    read = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == sorted(
        ["field_id", "scene_id", "ingested_at", "acquired_at", *tables.BANDS])


def test_changed_parcels_are_filtered_in_the_scan(spark, small_dir):
    plan = formatted_plan(maps.parcel_changes_since(spark, small_dir))
    assert "GreaterThan(updated_at" in re.search(r"PushedFilters: \[(.*)\]", plan).group(1)


def test_class_metrics_score_every_model_in_one_pass(spark, small_dir):
    plan = formatted_plan(evaluation.class_metrics(spark, small_dir))
    assert len(nodes(plan, "ArrowEvalPython")) == 1
    scans = re.findall(r"^\(\d+\) Scan parquet.*\n(?:.*\n)*?Location: .*/(\w+)\.parquet", plan, flags=re.MULTILINE)
    assert scans.count("field_features") == 1


def test_a_stored_layer_is_joined_and_measured_where_it_lies(spark, small_dir, tmp_path):
    stored = maps.store_field_layer(spark, small_dir, "stored_parcels", str(tmp_path / "layer"), buckets=4)
    before = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        layer = maps.classified_layer(stored, maps.tuned_predictions(spark, small_dir))
        plan = formatted_plan(layer)
        assert len(nodes(plan, "SortMergeJoin")) == len(nodes(plan, "Exchange")) == 1
        moved = re.search(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, flags=re.MULTILINE).group(1)
        assert "class" in moved and "geometry" not in moved
        assert "geometry" not in formatted_plan(L.extent(stored)).split("ReadSchema")[1]
        for job in (maps.vector_crop_map, maps.raster_crop_map):
            plain, other = job(spark, small_dir), job(spark, small_dir, layer="stored_parcels")
            assert plain.count() == other.count() and plain.exceptAll(other).isEmpty()
    finally:
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE stored_parcels")  # its files stay


def test_bounds_need_no_shuffle_of_the_layer(spark, small_dir):
    assert not nodes(formatted_plan(maps.parcel_bounds(spark, small_dir)), "Exchange")
    decoded = maps.decoded_parcels(spark, small_dir)
    for exchange in re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", formatted_plan(L.layer_bounds(decoded)), flags=re.MULTILINE):
        assert "geometry" not in exchange and "geom#" not in exchange
