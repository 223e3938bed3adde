"""Results of whole jobs against plain counts over their input rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from fieldmap.operators import profiles as P
from fieldmap.operators import scoring
from fieldmap.plans import climate, evaluation, features, maps, observations
from fieldmap.plans.tabular import DEFAULT_MODEL
from fieldmap.sources import models, tables
from fieldmap.sources.batches import BatchTable
from pyspark.sql import functions as F


@pytest.fixture(params=["odd_dir", "small_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def missing(value):
    return value is None or math.isnan(value)


def test_fields_by_tile(spark, data):
    fields, rows = defaultdict(set), Counter()
    for r in tables.read_observations(spark, data).select("tile_id", "field_id").collect():
        fields[r.tile_id].add(r.field_id)
        rows[r.tile_id] += 1
    found = {r.tile_id: r for r in observations.approx_fields_by_tile(spark, data).collect()}
    assert {t: r.n_rows for t, r in found.items()} == rows
    for t, ids in fields.items():
        assert abs(found[t].n_fields - len(ids)) <= (0.05 * len(ids) if len(ids) >= 100 else 0)


def test_reflectance_quantiles(spark, data):
    values = defaultdict(list)
    for r in observations.dedupe_scene_observations(spark, data).collect():
        for band in tables.BANDS:
            if r[band] is not None:
                values[band, r.acquired_at.month].append(r[band])
    found = {(r.band, r.month): r for r in observations.approx_reflectance_quantiles(spark, data).collect()}
    assert {k: r.n_values for k, r in found.items()} == {k: len(v) for k, v in values.items()}
    for key, own in values.items():
        own.sort()
        for share, q in zip((0.05, 0.5, 0.95), found[key][3:]):
            low = sum(v < q for v in own)
            high = sum(v <= q for v in own)
            assert low - 0.01 * len(own) - 1 <= share * len(own) <= high + 0.01 * len(own) + 1 and q in own


def test_climate_feature_check(spark, small_dir):
    latest = {}
    for r in tables.read_features(spark, small_dir).collect():
        if r.field_id not in latest or r.extracted_at > latest[r.field_id].extracted_at:
            latest[r.field_id] = r
    gaps = defaultdict(list)
    for r in climate.monthly_climate_features(spark, small_dir).collect():
        for name in ("sum_t", "sum_prec", "median_t", "median_prec"):
            delivered = latest[r.field_id][f"{name}_{r.month}"] if r.field_id in latest else None
            if not missing(delivered) and not missing(r[name]):
                gaps[f"{name}_{r.month}"].append(abs(delivered - r[name]))
    found = {r.feature: (r.n_pairs, r.mean_abs_diff) for r in climate.climate_feature_check(spark, small_dir).collect()}
    assert len(found) == 28 and {f for f, (n, _) in found.items() if n} == gaps.keys()
    for name, own in gaps.items():
        assert found[name] == (len(own), pytest.approx(sum(own) / len(own)))


def test_visible_pixels_and_histogram(spark, data):
    top, covered, fields = {}, Counter(), {}
    for r in maps.field_pixel_cover(spark, data).collect():
        covered[r.field_seq] += 1
        top[r.row, r.col] = max(top.get((r.row, r.col), -1), r.field_seq)
    visible = Counter(top.values())
    for r in maps.decoded_parcels(spark, data).select("field_seq", "field_id", F.flatten("geom.rings.xs").alias("xs")).collect():
        if r.xs:
            fields[r.field_seq] = r.field_id
    found = {tuple(r) for r in maps.field_visible_pixels(spark, data).collect()}
    assert found == {(s, i, covered[s], visible[s]) for s, i in fields.items()}

    grid = maps.raster_grid(spark, data).first()
    counts = Counter(r["class"] for r in maps.raster_crop_map(spark, data).collect())
    counts[0] += grid.width * grid.height - len(top)
    histogram = {r["class"]: (r.n_pixels, r.area_ha) for r in maps.raster_class_histogram(spark, data).collect()}
    assert histogram == {c: (n, pytest.approx(n / 100)) for c, n in counts.items() if n}


def test_map_run_summary(spark, data, tmp_path):
    grid = maps.raster_grid(spark, data).first()
    layer = maps.vector_crop_map(spark, data)
    summary = maps.geospatial_crop_maps(spark, data, str(tmp_path / "maps")).first()
    assert tuple(summary) == (
        tables.read_features(spark, data).count(), layer.count(), layer.where("class = 0").count(), grid.width, grid.height,
        maps.raster_crop_map(spark, data).count())
    written = spark.read.parquet(str(tmp_path / "maps" / "vector"))
    assert written.exceptAll(layer.select("field_id", "class_name", "geometry")).isEmpty() and written.count() == summary.n_map_rows


def test_styled_layer(spark, data, tmp_path):
    names = Counter(r.class_name for r in maps.vector_crop_map(spark, data).select("class_name").collect())
    order = {name: k for k, name in enumerate(sorted(n for n in names if n is not None))}
    found = {tuple(r) for r in maps.styled_crop_layer(spark, data, str(tmp_path / "styled")).collect()}
    assert found == {(n, order.get(n), order[n] % 20 if n is not None else None, count) for n, count in names.items()}
    styled = Counter((r.class_name, r.colour_index) for r in spark.read.parquet(str(tmp_path / "styled")).collect())
    assert styled == {(n, order[n] % 20 if n is not None else None): count for n, count in names.items()}


def scored_rows(spark, data):
    model = models.read_model(spark, data, DEFAULT_MODEL)
    rows = tables.read_features(spark, data).select("field_id", "extracted_at", *model.features)
    return scoring.predict(rows, model)


def test_class_changes_between_extractions(spark, data):
    classes = defaultdict(lambda: defaultdict(set))
    for r in scored_rows(spark, data).collect():
        classes[r.field_id][r.extracted_at].add(r["class"])
    found = evaluation.reextraction_class_changes(spark, data).collect()
    assert {r.field_id for r in found} == {i for i, times in classes.items() if len(times) > 1} and found
    for r in found:
        times = classes[r.field_id]
        assert r.first_at == min(times) and r.latest_at == max(times)
        assert r.first_class in times[r.first_at] and r.latest_class in times[r.latest_at]
        assert r.changed == (r.first_class != r.latest_class)


def test_review_sample(spark, data):
    population = {r.field_id: r["class"] for r in evaluation.classify_incremental(spark, data).collect()}
    sizes = Counter(population.values())
    draw = lambda **options: {(r.field_id, r["class"]) for r in evaluation.sample_fields_for_review(spark, data, k=3, **options).collect()}
    sample = draw()
    assert Counter(c for _, c in sample) == {c: min(n, 3) for c, n in sizes.items()}
    assert all(population[i] == c for i, c in sample) and sample == draw()
    assert sample != draw(seed=7) or max(sizes.values()) <= 3


def test_feature_ingest_and_its_rerun(spark, data, tmp_path):
    rows = defaultdict(list)
    for r in tables.read_features(spark, data).collect():
        rows[r.field_id].append(r)
    known = {r.field_id for r in tables.read_parcels(spark, data).select("field_id").collect()}
    states = []
    for _ in "ab":
        found = features.ingest_field_features(spark, data, str(tmp_path)).collect()
        assert {(r.field_id, r.extracted_at, r.n_copies) for r in found} == {
            (i, max(r.extracted_at for r in own), len(own)) for i, own in rows.items()}
        for r in found:
            latest = [x for x in rows[r.field_id] if x.extracted_at == r.extracted_at]
            assert r.n_missing_small in {sum(missing(x[c]) for c in P.SMALL_PROFILE) for x in latest}
        orphans = BatchTable(spark, str(tmp_path / "quarantine")).latest()
        assert orphans.count() == sum(len(own) for i, own in rows.items() if i not in known)
        assert orphans.where("reason IS NULL").isEmpty()
        states.append(BatchTable(spark, str(tmp_path / "current")).latest())
    assert states[0].inputFiles() != states[1].inputFiles()
    assert states[0].exceptAll(states[1]).isEmpty() and states[0].count() == states[1].count() == len(rows)
