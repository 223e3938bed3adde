"""Approximate deciles keep their rank error when many tasks' sketches are merged."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldmap.plans import features


def test_deciles_of_known_ranks(spark, tmp_path):
    n = 200_000
    value = F.pmod(F.col("id") * 7919, F.lit(n)).cast("double")  # each of 0 to n - 1 once, shuffled
    table = spark.range(0, n, 1, 12).select(
        F.col("id").alias("field_id"), F.lit(1.0).alias("area_ha"), value.alias("spread"),
        F.when(F.col("id") % 2 == 0, F.lit(float("nan"))).when(F.col("id") % 4 == 1, F.lit(float("inf")))
        .otherwise(F.lit(3.0)).alias("mostly_unusable"),
        F.lit(None).cast("double").alias("unknown"),
    )
    table.write.parquet(str(tmp_path / "field_features.parquet"))
    rows = features.approx_feature_quantiles(spark, str(tmp_path), groups=3).collect()
    found = {(r.column_name, r.p): (r.n_values, r.value) for r in rows}
    assert len(rows) == len(found) == 27
    for p in features.DECILES:
        count, at = found["spread", p]
        assert count == n and abs(at - p * n) <= 0.01 * n
        assert found["mostly_unusable", p] == (n // 4, 3.0)
        assert found["unknown", p] == (0, None)
