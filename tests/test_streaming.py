"""Stream jobs: equal to the batch result, restartable, and replay-safe."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same_rows, duck_pandas, spark_pandas
from pyspark.sql import functions as F

from fieldmap.plans import evaluation
from fieldmap.plans.sql import reference_sql
from fieldmap.streaming import jobs as S
from fieldmap.sources.batches import BatchTable


def _split_table(spark, src_dir: str, name: str, dest: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` separate files under a staging folder."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    staged = []
    for i in range(parts):
        path = os.path.join(dest, f"part{i}")
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.parquet(path)
        staged.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return staged


def test_observation_stream_restarts_without_loss_or_repeats(spark, small_dir, tmp_path):
    staging = tmp_path / "staging"
    files = _split_table(spark, small_dir, "scene_observations", str(staging), 3)
    data_dir = tmp_path / "data"
    table_dir = data_dir / "scene_observations.parquet"
    table_dir.mkdir(parents=True)
    target, ck = str(tmp_path / "target"), str(tmp_path / "ck")
    os.link(files[0], table_dir / "a.parquet")
    S.stream_scene_observations(spark, str(data_dir), target, ck)
    first = BatchTable(spark, target).parts()
    # The stream stops; new files land; the same query resumes from its checkpoint.
    os.link(files[1], table_dir / "b.parquet")
    os.link(files[2], table_dir / "c.parquet")
    out = S.stream_scene_observations(spark, str(data_dir), target, ck)
    now = BatchTable(spark, target).parts()
    assert len(now) > len(first) and first.items() <= now.items()
    expected = duck_pandas(small_dir, reference_sql()["stream_scene_observations"])
    assert_same_rows(spark_pandas(out), expected, rel=1e-6, abs_tol=1e-6)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"))
    batch = spark.createDataFrame([(1, "a")], "k int, v string")
    table.write(batch, 0)
    table.write(batch, 0)
    assert table.read().count() == 1
    assert list(table.parts()) == ["0"]


def test_failed_write_is_invisible_and_can_be_repeated(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"))
    rows = spark.range(100).repartition(4)
    with pytest.raises(Exception, match="made to fail"):
        table.write(rows.select(F.when(F.col("id") == 77, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id")), 0)
    assert table.read() is None
    table.write(rows, 0)
    assert sorted(r.id for r in table.read().collect()) == list(range(100))


def test_stream_goes_on_after_a_failed_write(spark, small_dir, tmp_path, monkeypatch):
    target, ck = str(tmp_path / "target"), str(tmp_path / "ck")
    write = BatchTable.write

    def broken(self, rows, batch=None):
        write(self, rows.withColumn("cell_id", F.raise_error(F.lit("made to fail")).cast("long")), batch)

    monkeypatch.setattr(BatchTable, "write", broken)
    with pytest.raises(Exception, match="made to fail"):
        S.stream_climate_daily(spark, small_dir, target, ck)
    monkeypatch.setattr(BatchTable, "write", write)
    out = S.stream_climate_daily(spark, small_dir, target, ck)
    assert_same_rows(spark_pandas(out), duck_pandas(small_dir, reference_sql()["stream_climate_daily"]))


def _copy_tables(spark, source: str, dest, names: list[str]) -> None:
    for name in names:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(str(dest / f"{name}.parquet"))


def test_fields_delivered_late_are_classified(spark, small_dir, tmp_path):
    features = spark.read.parquet(os.path.join(small_dir, "field_features.parquet"))
    times = sorted(r[0] for r in features.select("extracted_at").collect())
    middle = times[len(times) // 2]
    late, whole, state = tmp_path / "late", tmp_path / "whole", str(tmp_path / "state")
    for folder, rows in ((late, features.where(F.col("extracted_at") > F.lit(middle))), (whole, features)):
        _copy_tables(spark, small_dir, folder, ["crop_models", "model_trees"])
        rows.write.parquet(str(folder / "field_features.parquet"))
    evaluation.classify_incremental(spark, str(late), state_dir=state)
    in_two = evaluation.classify_incremental(spark, str(whole), state_dir=state)
    at_once = evaluation.classify_incremental(spark, str(whole))
    assert in_two.exceptAll(at_once).count() == 0 and at_once.exceptAll(in_two).count() == 0
    rows = BatchTable(spark, state).read().count()
    evaluation.classify_incremental(spark, str(whole), state_dir=state)
    assert BatchTable(spark, state).read().count() == rows


def test_each_tile_day_is_emitted_once(spark, small_dir, tmp_path):
    observations = spark.read.parquet(os.path.join(small_dir, "scene_observations.parquet"))
    data, target, ck = tmp_path / "data", str(tmp_path / "target"), str(tmp_path / "ck")
    path = str(data / "scene_observations.parquet")
    edges = [0.0, 0.3, 0.6, 1.0]
    times = observations.select(F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("t")).approxQuantile("t", edges, 0.0)
    arrived = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    for low, high in zip(times, times[1:]):
        observations.where((arrived >= low) & ((arrived < high) | (high == times[-1]))).write.mode("append").parquet(path)
        out = S.stream_tile_daily_counts(spark, str(data), target, ck)
    emitted = BatchTable(spark, f"{target}_emitted").read()
    assert emitted.count() == emitted.select("tile_id", "day").distinct().count() > 0
    assert emitted.exceptAll(out).count() == 0


def test_days_that_grow_after_they_were_emitted_are_emitted_again(spark, small_dir, tmp_path):
    observations = spark.read.parquet(os.path.join(small_dir, "scene_observations.parquet"))
    data, target, ck = tmp_path / "data", str(tmp_path / "target"), str(tmp_path / "ck")
    path = str(data / "scene_observations.parquet")
    for part in (2, 0, 1):  # dealt at random, so that every file has early and late rows
        observations.where(F.abs(F.xxhash64("field_id", "scene_id", "ingested_at")) % 3 == part).write.mode("append").parquet(path)
        out = S.stream_tile_daily_counts(spark, str(data), target, ck)
    emitted = BatchTable(spark, f"{target}_emitted").read()
    current = S.emitted_days(emitted)
    assert emitted.count() > current.count() > 0
    latest = observations.agg(F.max("ingested_at")).first()[0]
    closed = out.where(F.date_add("day", 31) <= F.lit(latest).cast("timestamp"))
    assert current.exceptAll(closed).isEmpty() and closed.exceptAll(current).isEmpty()


def test_parcels_added_later_enter_the_map(spark, small_dir, tmp_path):
    parcels = spark.read.parquet(os.path.join(small_dir, "field_parcels.parquet"))
    data, target, ck = tmp_path / "data", str(tmp_path / "target"), str(tmp_path / "ck")
    _copy_tables(spark, small_dir, data, ["field_features", "crop_models", "model_trees"])
    path = str(data / "field_parcels.parquet")
    parcels.where("field_seq % 2 = 0").write.parquet(path)
    S.stream_crop_map_updates(spark, str(data), target_dir=target, checkpoint=ck)
    parcels.where("field_seq % 2 = 1").write.mode("append").parquet(path)
    out = S.stream_crop_map_updates(spark, str(data), target_dir=target, checkpoint=ck)
    want = S.stream_crop_map_updates(spark, small_dir)
    assert out.count() == parcels.count() and out.exceptAll(want).count() == 0


def test_classify_stream_equals_incremental_batch(spark, small_dir):
    streamed = S.stream_classify_features(spark, small_dir)
    batch = evaluation.classify_incremental(spark, small_dir).select("field_id", "class", "extracted_at")
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_crop_map_stream_matches_latest_extraction(spark, odd_dir):
    from fieldmap.operators import scoring
    from fieldmap.plans.maps import TUNED_MODEL
    from fieldmap.sources import models as M
    from fieldmap.sources import tables

    streamed = S.stream_crop_map_updates(spark, odd_dir)
    model = M.read_model(spark, odd_dir, TUNED_MODEL)
    rows = tables.read_features(spark, odd_dir).select("field_id", "extracted_at", *model.features)
    latest_at = rows.groupBy("field_id").agg(F.max("extracted_at").alias("extracted_at"))
    # Every class a field's latest-time rows can give; ties between differing rows are open.
    candidates = scoring.predict(rows.join(latest_at, ["field_id", "extracted_at"]), model).select("field_id", "class")
    parcels = tables.read_parcels(spark, odd_dir).select("field_seq", "field_id")
    got = streamed.collect()
    assert len(got) == parcels.count()
    allowed = {}
    for r in candidates.collect():
        allowed.setdefault(r["field_id"], set()).add(r["class"])
    for r in got:
        assert r["class"] in allowed.get(r["field_id"], {0}), r


def test_tile_counts_stream_matches_sql(spark, odd_dir):
    out = S.stream_tile_daily_counts(spark, odd_dir)
    expected = duck_pandas(odd_dir, reference_sql()["stream_tile_daily_counts"])
    assert_same_rows(spark_pandas(out), expected)
