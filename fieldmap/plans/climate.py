"""Daily climate jobs: the authoritative daily table, monthly summaries and checks.

``climate_daily`` holds reanalysis days per climate cell; the last weeks
first arrive as ``preliminary`` and are loaded again as ``final``.  Every
job starts from the authoritative reduction (final beats preliminary, then
the latest load).  Monthly field features aggregate per cell and month
first and only then fan out to the fields of each cell, so the work grows
with cells x days, not fields x days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmap.operators.dedupe import authoritative_climate, latest_features
from fieldmap.operators.profiles import MONTHS, is_present, monthly_columns
from fieldmap.session import job_dir
from fieldmap.sources import tables
from fieldmap.sources.batches import BatchTable

SEASON_START = dt.date(2024, 4, 1)
SEASON_END = dt.date(2024, 10, 31)
CLIMATE_KEYS = ["cell_id", "obs_date"]


def upsert_climate_daily(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """One authoritative row per cell and day, merged into a target table.

    A run adds the loaded days that the target lacks or holds differently, so
    repeating it changes nothing, and a preliminary row never replaces a final
    one, whenever it comes.
    """
    target = BatchTable(spark, target_dir or job_dir(spark, "upsert_climate_daily"))
    days, current = authoritative_climate(tables.read_climate(spark, data_dir)), target.read()
    if current is not None:
        days = days.subtract(authoritative_climate(current).select(*days.columns))
    target.write(days)
    out = authoritative_climate(target.read())
    return out.select(
        "cell_id", "obs_date", "t_mean_c", "t_min_c", "t_max_c", "precip_mm", "source",
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def cell_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate per cell for the whole year."""
    days = authoritative_climate(tables.read_climate(spark, data_dir))
    return days.groupBy("cell_id", F.month("obs_date").alias("month")).agg(
        F.count("*").cast("int").alias("n_days"),
        F.avg("t_mean_c").alias("t_mean"),
        F.min("t_min_c").alias("t_min"),
        F.max("t_max_c").alias("t_max"),
        F.sum("precip_mm").alias("precip"),
        F.count(F.when(F.col("precip_mm") >= 1, 1)).cast("int").alias("wet_days"),
    )


def cell_month_features(days: DataFrame) -> DataFrame:
    """Sums and exact medians of temperature and precipitation per cell and month."""
    season = days.where(F.month("obs_date").between(min(MONTHS), max(MONTHS)))
    return season.groupBy("cell_id", F.month("obs_date").alias("month")).agg(
        F.count("*").cast("int").alias("n_days"),
        F.sum("t_mean_c").alias("sum_t"),
        F.sum("precip_mm").alias("sum_prec"),
        F.median("t_mean_c").alias("median_t"),
        F.median("precip_mm").alias("median_prec"),
    )


def field_cells(parcels: DataFrame) -> DataFrame:
    """The climate cell of each field: that of its parcel row with the largest ``field_seq``."""
    return parcels.where(F.col("field_id").isNotNull()).groupBy("field_id").agg(
        F.max_by("climate_cell", "field_seq").alias("cell_id")
    )


def monthly_climate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    days = authoritative_climate(tables.read_climate(spark, data_dir))
    per_cell = cell_month_features(days)
    fields = field_cells(tables.read_parcels(spark, data_dir))
    return fields.join(per_cell, "cell_id", "inner").select(
        "field_id", "month", "n_days", "sum_t", "sum_prec", "median_t", "median_prec"
    )


def monthly_climate_features(spark: SparkSession, data_dir: str, wide_output_dir: str | None = None) -> DataFrame:
    """Monthly climate features per field, April to October.

    With ``wide_output_dir`` the features are also written wide, one column
    per ``sum_t_4 .. median_prec_10`` as in the feature table.
    """
    long = monthly_climate_long(spark, data_dir)
    if wide_output_dir:
        wide = climate_wide(long)
        wide.write.mode("errorifexists").parquet(wide_output_dir)
    return long


def climate_wide(long: DataFrame) -> DataFrame:
    """Pivot monthly features to the feature table's ``<stat>_<month>`` columns."""
    piv = long.groupBy("field_id").pivot("month", list(MONTHS)).agg(
        F.first("sum_t").alias("sum_t"),
        F.first("sum_prec").alias("sum_prec"),
        F.first("median_t").alias("median_t"),
        F.first("median_prec").alias("median_prec"),
    )
    cols = []
    for name in monthly_columns():
        stat, month = name.rsplit("_", 1)
        cols.append(F.col(f"{month}_{stat}").alias(name))
    return piv.select("field_id", *cols)


def climate_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season days missing, and days with no precipitation value, per cell."""
    climate = tables.read_climate(spark, data_dir)
    season_days = (SEASON_END - SEASON_START).days + 1
    in_season = F.col("obs_date").between(F.lit(SEASON_START), F.lit(SEASON_END))
    per_day = climate.where(in_season).groupBy("cell_id", "obs_date").agg(
        F.count("precip_mm").alias("n_precip")
    )
    per_cell = per_day.groupBy("cell_id").agg(
        F.count("*").cast("int").alias("n_days"),
        F.count(F.when(F.col("n_precip") == 0, 1)).cast("int").alias("null_precip_days"),
    )
    cells = climate.select("cell_id").distinct()
    return cells.join(per_cell, "cell_id", "left").select(
        "cell_id",
        F.coalesce("n_days", F.lit(0)).cast("int").alias("n_days"),
        (F.lit(season_days) - F.coalesce("n_days", F.lit(0))).cast("int").alias("missing_days"),
        F.coalesce("null_precip_days", F.lit(0)).cast("int").alias("null_precip_days"),
    )


def fields_per_climate_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and declared area per climate cell, and whether the cell has climate data."""
    parcels = tables.read_parcels(spark, data_dir)
    cells = tables.read_climate(spark, data_dir).select(F.col("cell_id").alias("climate_cell")).distinct()
    per_cell = parcels.groupBy("climate_cell").agg(
        F.countDistinct("field_id").alias("n_fields"), F.sum("area_ha").alias("area_ha")
    )
    flagged = cells.withColumn("has_climate", F.lit(True))
    return per_cell.join(flagged, "climate_cell", "left").select(
        "climate_cell", "n_fields", "area_ha", F.coalesce("has_climate", F.lit(False)).alias("has_climate")
    )


def climate_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered climate feature columns against those derived from daily climate."""
    names = monthly_columns()
    features = tables.read_features(spark, data_dir).select("field_id", "extracted_at", *names)
    delivered = latest_features(features)
    d_long = delivered.unpivot(["field_id"], names, "feature", "delivered")
    derived = monthly_climate_long(spark, data_dir)
    r_long = derived.select(
        "field_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.concat(F.lit(f"{stat}_"), F.col("month").cast("string")).alias("feature"), F.col(stat).alias("derived"))
                    for stat in ("sum_t", "sum_prec", "median_t", "median_prec")
                ]
            )
        ),
    )
    pairs = d_long.join(r_long, ["field_id", "feature"], "inner").where(
        is_present(F.col("delivered")) & is_present(F.col("derived"))
    )
    stats = pairs.groupBy("feature").agg(
        F.count("*").alias("n_pairs"), F.avg(F.abs(F.col("delivered") - F.col("derived"))).alias("mean_abs_diff")
    )
    all_names = spark.createDataFrame([(n,) for n in names], T.StructType([T.StructField("feature", T.StringType())]))
    return all_names.join(stats, "feature", "left").select(
        "feature", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "mean_abs_diff"
    )
