"""Satellite observation jobs: de-duplication, composites and delivery reports.

``scene_observations`` carries one row per field and scene with six band
means; re-deliveries and reprocessed versions repeat a ``(field_id,
scene_id)``.  Jobs that describe the observed surface reduce to the current
version first; delivery reports count every row as delivered.  Every job is
a scan, a projection and one or two hash aggregates with map-side combine;
the hot tile (a tenth of all rows) only adds partial-aggregate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.operators import phenology as PH
from fieldmap.operators.dedupe import latest_observations
from fieldmap.session import job_dir
from fieldmap.sources import tables, writers
from fieldmap.sources.tables import BANDS

DAY_MICROS = 86_400_000_000


def _ts(col: str):
    return F.col(col).cast("timestamp")


def bands_long(obs: DataFrame, ids: list[str]) -> DataFrame:
    """One row per observation and band: ``band``, ``value`` (nulls kept)."""
    return obs.unpivot(ids, list(BANDS), "band", "value")


def current_observations(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The current version of every observation, with only the columns that a job needs."""
    rows = tables.read_observations(spark, data_dir)
    return latest_observations(rows.select("field_id", "scene_id", "ingested_at", *columns))


def dedupe_scene_observations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current version of each field's observation in each scene.

    Writes the table partitioned by acquisition month (``acq_month``) and
    returns it as read back.
    """
    obs = tables.read_observations(spark, data_dir)
    current = latest_observations(obs)
    path = output_dir or job_dir(spark, "dedupe_scene_observations")
    writers.write_table(current.withColumn("acq_month", F.month("acquired_at")), path, partition_by=["acq_month"])
    back = spark.read.parquet(path)
    return back.select(
        "field_id", "scene_id", "tile_id", "sensor", _ts("acquired_at").alias("acquired_at"), "cloud_cover",
        *BANDS, "qa_pixel", _ts("ingested_at").alias("ingested_at"),
    )


def field_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per field and month, clear and complete ones counted apart."""
    current = current_observations(spark, data_dir, "acquired_at", "cloud_cover", *BANDS)
    complete = F.lit(True)
    for b in BANDS:
        complete = complete & F.col(b).isNotNull()
    return current.groupBy("field_id", F.month("acquired_at").alias("month")).agg(
        F.count("*").alias("n_obs"),
        F.count(F.when(F.col("cloud_cover") < 20, 1)).alias("n_low_cloud"),
        F.count(F.when(complete, 1)).alias("n_complete"),
        F.min(_ts("acquired_at")).alias("first_at"),
        F.max(_ts("acquired_at")).alias("last_at"),
    )


def monthly_band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median band value per field, band and month (exact, interpolated for even counts)."""
    current = current_observations(spark, data_dir, "acquired_at", *BANDS)
    long = bands_long(current.withColumn("month", F.month("acquired_at")), ["field_id", "month"])
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("field_id", "band", "month")
        .agg(
            F.median(F.col("value").cast("double")).alias("median_value"),
            F.count("*").cast("int").alias("n_values"),
        )
    )


def seasonal_band_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal minimum and maximum per field and band and their day of year.

    Ties on the value go to the earliest acquisition.
    """
    current = current_observations(spark, data_dir, "acquired_at", *BANDS)
    long = bands_long(current.withColumn("t", F.unix_micros(_ts("acquired_at"))), ["field_id", "t"])
    present = long.where(F.col("value").isNotNull())
    agg = present.groupBy("field_id", "band").agg(
        F.min(F.struct("value", "t")).alias("lo"),
        F.max(F.struct(F.col("value"), (-F.col("t")).alias("neg_t"))).alias("hi"),
        F.count("*").cast("int").alias("n_values"),
    )
    return agg.select(
        "field_id",
        "band",
        F.col("lo.value").alias("min_value"),
        F.dayofyear(F.timestamp_micros(F.col("lo.t"))).alias("doy_min"),
        F.col("hi.value").alias("max_value"),
        F.dayofyear(F.timestamp_micros(-F.col("hi.neg_t"))).alias("doy_max"),
        "n_values",
    )


def scenes(obs: DataFrame) -> DataFrame:
    """Distinct scenes with their tile, time and cloud cover (smallest if rows disagree)."""
    return obs.groupBy("scene_id").agg(
        F.min("tile_id").alias("tile_id"),
        F.min("sensor").alias("sensor"),
        F.min("acquired_at").alias("acquired_at"),
        F.min("cloud_cover").alias("cloud_cover"),
    )


def scene_cloud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes per tile and month and their cloudiness."""
    s = scenes(tables.read_observations(spark, data_dir))
    return s.groupBy("tile_id", F.month("acquired_at").alias("month")).agg(
        F.count("*").alias("n_scenes"),
        F.avg("cloud_cover").alias("mean_cloud"),
        F.count(F.when(F.col("cloud_cover") < 20, 1)).alias("n_clear_scenes"),
    )


def tile_scene_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scene: tile, sensor, time, cloud cover, fields observed and complete rows."""
    current = current_observations(spark, data_dir, "tile_id", "sensor", "acquired_at", "cloud_cover", *BANDS)
    complete = F.lit(True)
    for b in BANDS:
        complete = complete & F.col(b).isNotNull()
    return current.groupBy("scene_id").agg(
        F.min("tile_id").alias("tile_id"),
        F.min("sensor").alias("sensor"),
        F.min(_ts("acquired_at")).alias("acquired_at"),
        F.min("cloud_cover").alias("cloud_cover"),
        F.countDistinct("field_id").alias("n_fields"),
        F.count(F.when(complete, 1)).alias("n_complete"),
    )


def late_observation_report(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Rows delivered more than ``late_days`` after acquisition, per tile and month."""
    obs = tables.read_observations(spark, data_dir)
    delay = F.unix_micros(_ts("ingested_at")) - F.unix_micros(_ts("acquired_at"))
    return (
        obs.select("tile_id", F.month("acquired_at").alias("month"), delay.alias("delay"))
        .groupBy("tile_id", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(F.when(F.col("delay") > late_days * DAY_MICROS, 1)).alias("n_late"),
            F.floor(F.max("delay") / DAY_MICROS).cast("int").alias("max_delay_days"),
        )
    )


def band_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile and band: nulls, values outside 0..1 (NaN included) and the valid range."""
    obs = tables.read_observations(spark, data_dir)
    long = bands_long(obs.select("tile_id", *BANDS), ["tile_id"])
    v = F.col("value")
    out_of_range = v.isNotNull() & (F.isnan(v) | (v < 0) | (v > 1))
    valid = F.when(v.isNotNull() & ~out_of_range, v)
    return long.groupBy("tile_id", "band").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(out_of_range, 1)).alias("n_out"),
        F.min(valid).alias("min_value"),
        F.max(valid).alias("max_value"),
    )


def approx_reflectance_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per band and acquisition month.

    ``percentile_approx`` keeps a mergeable quantile summary per group; rank
    error is at most ``1 / accuracy`` of the group's count.
    """
    current = current_observations(spark, data_dir, "acquired_at", *BANDS)
    long = bands_long(current.withColumn("month", F.month("acquired_at")), ["month"])
    q = long.where(F.col("value").isNotNull()).groupBy("band", "month").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return q.select(
        "band",
        F.col("month").cast("int").alias("month"),
        "n_values",
        F.col("q")[0].cast("float").alias("q05"),
        F.col("q")[1].cast("float").alias("q50"),
        F.col("q")[2].cast("float").alias("q95"),
    )


def approx_fields_by_tile(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Rows and approximate distinct fields per tile, from mergeable HLL sketches.

    With ``lg_config_k = 14`` the relative standard error is about 0.8%;
    small counts are held exactly by the sketch's list and set modes.
    """
    obs = tables.read_observations(spark, data_dir)
    return obs.groupBy("tile_id").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("field_id", lg_config_k)).alias("n_fields"),
    )


def _difference(a: str, b: str):
    """Normalised difference of two bands."""
    a, b = F.col(a).cast("double"), F.col(b).cast("double")
    return F.try_divide(a - b, a + b)


def season_curves(spark: SparkSession, data_dir: str, bands: Sequence[str]) -> DataFrame:
    """The fitted curves of some of the six reflectances, ``ndvi`` and ``ndre``, per field and band.

    NDVI comes from red and near infrared, NDRE from the red edge and near infrared
    of the observations that have one.  Only what the bands need is read.
    """
    sources = []
    optical = {b: F.col(b).cast("double") for b in BANDS} | {"ndvi": _difference("nir", "red")}
    wanted = [b for b in bands if b in optical]
    if wanted:
        needed = sorted({c for b in wanted for c in (("nir", "red") if b == "ndvi" else (b,))})
        rows = tables.read_observations(spark, data_dir)
        sources.append((rows, needed, [optical[b].alias(b) for b in wanted]))
    if "ndre" in bands:
        rows = tables.read_table(spark, data_dir, tables.RED_EDGE_OBSERVATIONS)
        sources.append((rows, ["nir", "red_edge"], [_difference("nir", "red_edge").alias("ndre")]))
    curves = []
    for rows, needed, values in sources:
        # Dealt by field once, as wide rows: versions, days and series are then grouped where they are.
        by_field = rows.select("field_id", "scene_id", "ingested_at", "acquired_at", *needed).repartition("field_id")
        current = latest_observations(by_field).select("field_id", "acquired_at", *values)
        # A generator keeps the rows' partitioning, which unpivot doesn't.
        pairs = F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in current.columns[2:]])
        long = current.select("field_id", "acquired_at", F.inline(pairs))
        curves.append(PH.fit_curves(PH.daily_points(long)))
    return reduce(DataFrame.unionByName, curves)


def phenology_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-logistic season curve per field and band, with phenology parameters.

    Uses the current version of every observation; bands are the six reflectances,
    NDVI and NDRE.  Output: the curve parameters, the fit's RMSE and the median
    fitted value of each month April to October (``fitted_4`` .. ``fitted_10``).
    Series with fewer than six observed days get null parameters.
    """
    return season_curves(spark, data_dir, [*BANDS, "ndvi", "ndre"])
