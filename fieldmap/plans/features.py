"""Feature-table jobs: ingest, delivery profiling and key validation.

A feature delivery is one wide row per field and extraction.  Ingest checks
the schema, keeps the latest extraction per field and sets aside rows whose
field is missing from the layer.  Profiling jobs compute every column's
statistics in a single aggregate pass and unpivot the one result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmap.functions import geometry as G
from fieldmap.operators import profiles as P
from fieldmap.operators.dedupe import latest_features
from fieldmap.plans.tabular import profile_columns
from fieldmap.session import job_dir
from fieldmap.sources import tables
from fieldmap.sources.batches import BatchTable

NON_PREDICTORS = ("field_id", "area_ha", "n_obs", "extracted_at")
NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


class SchemaError(ValueError):
    """A feature delivery does not have the expected schema."""


def check_feature_schema(features: DataFrame) -> list[str]:
    """Validate the delivery's schema and return its predictor columns."""
    types = {f.name: f.dataType for f in features.schema.fields}
    if "field_id" not in types or not isinstance(types["field_id"], T.LongType):
        raise SchemaError("field_id must be a bigint column")
    missing = [c for c in P.SMALL_PROFILE if c not in types]
    if missing:
        raise SchemaError(f"feature table lacks small-profile columns {missing}")
    predictors = [c for c in features.columns if c not in NON_PREDICTORS]
    bad = [c for c in predictors if not isinstance(types[c], NUMERIC)]
    if bad:
        raise SchemaError(f"non-numeric predictor columns {bad}")
    return predictors


def double_columns(features: DataFrame) -> list[str]:
    """Double columns other than the key and the extraction area."""
    return [
        f.name for f in features.schema.fields
        if isinstance(f.dataType, T.DoubleType) and f.name not in ("field_id", "area_ha")
    ]


def ingest_field_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current row per field, written with every predictor; orphan rows quarantined.

    Publishes the tables ``<out>/current`` (one row per field, predictors cast to
    double, values unchanged) and ``<out>/quarantine`` (rows whose field_id is not in
    the field layer, with a reason); ``BatchTable(...).latest()`` reads them.  The
    latest extraction wins; ties are broken by the full row, so a rerun into the same
    folder yields the same table.
    """
    raw = tables.read_features(spark, data_dir)
    predictors = check_feature_schema(raw)
    features = raw.select(
        "field_id", *[F.col(c).cast("double").alias(c) for c in predictors if c != "area_ha"],
        "area_ha", "n_obs", "extracted_at",
    )
    current = latest_features(features, extra={"n_copies": F.count("*")})
    current = current.withColumn("n_missing_small", P.count_missing(list(P.SMALL_PROFILE)))
    path = output_dir or job_dir(spark, "ingest_field_features")
    back = BatchTable(spark, f"{path}/current").publish(current)
    parcel_ids = tables.read_parcels(spark, data_dir).select("field_id").where(F.col("field_id").isNotNull()).distinct()
    orphans = raw.join(parcel_ids, "field_id", "left_anti").withColumn("reason", F.lit("field_id not in field_parcels"))
    BatchTable(spark, f"{path}/quarantine").publish(orphans)
    return back.select(
        "field_id", F.col("extracted_at").cast("timestamp").alias("extracted_at"), "n_copies", "n_missing_small"
    )


def feature_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN and infinite counts and the finite range of every predictor column."""
    features = tables.read_features(spark, data_dir)
    cols = double_columns(features)
    profs = profile_columns(spark, data_dir, features.columns)
    aggs = [F.count("*").alias("n_rows")]
    for i, c in enumerate(cols):
        v = F.col(c)
        finite = F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"null_{i}"),
            F.count(F.when(F.isnan(v), 1)).alias(f"nan_{i}"),
            F.count(F.when(F.abs(v) == float("inf"), 1)).alias(f"inf_{i}"),
            F.min(finite).alias(f"min_{i}"),
            F.max(finite).alias(f"max_{i}"),
        ]
    totals = features.agg(*aggs)
    small, optimized, large = set(profs["small"]), set(profs["optimized"]), set(profs["large"])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"null_{i}").alias("n_null"),
            F.col(f"nan_{i}").alias("n_nan"),
            F.col(f"inf_{i}").alias("n_inf"),
            F.col(f"min_{i}").alias("min_value"),
            F.col(f"max_{i}").alias("max_value"),
            F.lit(c in small).alias("in_small"),
            F.lit(c in optimized).alias("in_optimized"),
            F.lit(c in large).alias("in_large"),
        )
        for i, c in enumerate(cols)
    ]
    return totals.select(F.inline(F.array(*rows)))


DECILES = [round(0.1 * k, 1) for k in range(1, 10)]


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000, groups: int = 64) -> DataFrame:
    """Approximate deciles of every predictor column's finite values, in one pass.

    Every task sketches all columns.  The sketches are merged in ``groups``
    groups of tasks first and then per column, so no task merges all of them.
    """
    features = tables.read_features(spark, data_dir)
    cols = double_columns(features)
    finite = {c: F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c)) for c in cols}
    sketches = features.groupBy((F.spark_partition_id() % groups).alias("part")).agg(
        *[F.kll_sketch_agg_double(v, accuracy).alias(f"s_{i}") for i, v in enumerate(finite.values())])
    per_column = sketches.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s_{i}").alias("s")) for i, c in enumerate(cols)]))
    ).groupBy("column_name").agg(F.kll_merge_agg_double("s", accuracy).alias("s"))
    deciles = F.array(*map(F.lit, DECILES))
    return (
        spark.createDataFrame([(c,) for c in cols], "column_name string")
        .join(per_column.withColumn("n", F.kll_sketch_get_n_double("s")), "column_name", "left")
        .withColumn("q", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("s", deciles)))
        .select("column_name", F.posexplode(deciles).alias("k", "p"), "n", "q")
        .select("column_name", "p", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_values"),
                F.get("q", F.col("k")).alias("value"))
    )


def validate_field_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and unmatched field_ids between the feature table and the layer."""
    f = tables.read_features(spark, data_dir).where(F.col("field_id").isNotNull()).groupBy("field_id").agg(
        F.count("*").alias("n_features")
    )
    p = tables.read_parcels(spark, data_dir).where(F.col("field_id").isNotNull()).groupBy("field_id").agg(
        F.count("*").alias("n_parcels")
    )
    both = f.join(p, "field_id", "full_outer")
    issues = F.array(
        F.when(F.col("n_features") > 1, F.struct(F.lit("duplicate_feature").alias("issue"), F.col("n_features").alias("n_rows"))),
        F.when(F.col("n_parcels") > 1, F.struct(F.lit("duplicate_parcel").alias("issue"), F.col("n_parcels").alias("n_rows"))),
        F.when(F.col("n_parcels").isNull(), F.struct(F.lit("no_parcel").alias("issue"), F.col("n_features").alias("n_rows"))),
        F.when(F.col("n_features").isNull(), F.struct(F.lit("no_features").alias("issue"), F.col("n_parcels").alias("n_rows"))),
    )
    return both.select("field_id", F.explode(F.filter(issues, lambda s: s.isNotNull())).alias("s")).select(
        "field_id", "s.issue", F.col("s.n_rows").cast("bigint").alias("n_rows")
    )


def unclassified_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels without a usable prediction and why, with the state of their geometry."""
    features = tables.read_features(spark, data_dir)
    small = profile_columns(spark, data_dir, features.columns)["small"]
    per_field = features.groupBy("field_id").agg(
        F.count(F.when(P.complete_condition(small), 1)).alias("n_complete")
    )
    parcels = tables.read_parcels(spark, data_dir)
    joined = parcels.join(per_field, "field_id", "left")
    reason = F.when(F.col("n_complete").isNull(), F.lit("no_features")).when(
        F.col("n_complete") == 0, F.lit("incomplete_small")
    )
    # Only the parcels reported are decoded.
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "field_seq", "field_id", "reason", G.geometry_state(G.decode("geometry")).alias("geometry_state")
    )
