"""Streaming jobs: observation and climate upserts, scoring, map upkeep, tile counts.

Every job reads its input table as a stream and adds each batch's reduced rows
to a :class:`~fieldmap.sources.batches.BatchTable`, which is reduced again when
read.  Each function runs the stream over what is present (``availableNow``),
stops, and returns the current rows, so calling it again after new files land
processes only those files.  ``target_dir`` and ``checkpoint`` default to
fresh folders under ``spark.checkpoint.dir``; pass the same folders again
to resume a stopped stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.functions.classes import class_name
from fieldmap.operators import scoring
from fieldmap.operators.dedupe import authoritative_climate, latest_by, latest_observations
from fieldmap.plans.evaluation import current_predictions, score_complete_or_null
from fieldmap.plans.maps import TUNED_MODEL
from fieldmap.plans.tabular import DEFAULT_MODEL
from fieldmap.session import job_dir
from fieldmap.sources import models as M
from fieldmap.sources import tables
from fieldmap.sources.batches import BatchTable
from fieldmap.streaming.upserts import run_batch_stream, stream_parquet

LATE_LIMIT_DAYS = 30


def _folders(spark: SparkSession, job: str, target_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = job_dir(spark, job) if target_dir is None or checkpoint is None else None
    return target_dir or f"{base}/table", checkpoint or f"{base}/checkpoint"


def _reduced_stream(
    spark: SparkSession, data_dir: str, table: str, target: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stream ``table`` into ``target``, each batch reduced; returns the rows of all batches."""
    stored = BatchTable(spark, target)
    run_batch_stream(
        stream_parquet(spark, tables.table_path(data_dir, table)),
        lambda batch, batch_id: stored.write(reduce(batch), batch_id),
        checkpoint,
    )
    return stored.read()


def stream_scene_observations(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Upsert observations by ``(field_id, scene_id)``; the latest ``ingested_at`` wins.

    A version that arrives after a newer one never replaces it, because the
    greatest ``ingested_at`` of all batches counts.
    """
    target, ck = _folders(spark, "stream_scene_observations", target_dir, checkpoint)
    rows = _reduced_stream(spark, data_dir, tables.SCENE_OBSERVATIONS, target, ck, latest_observations)
    return latest_observations(rows.select("field_id", "scene_id", "ingested_at", *tables.BANDS)).select(
        "field_id", "scene_id", F.col("ingested_at").cast("timestamp").alias("ingested_at"), *tables.BANDS
    )


def stream_climate_daily(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Merge climate loads by ``(cell_id, obs_date)``: final beats preliminary, then the latest load."""
    target, ck = _folders(spark, "stream_climate_daily", target_dir, checkpoint)
    rows = _reduced_stream(spark, data_dir, tables.CLIMATE_DAILY, target, ck, authoritative_climate)
    return authoritative_climate(rows).select(
        "cell_id", "obs_date", "t_mean_c", "precip_mm", "source",
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def stream_classify_features(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_MODEL,
    target_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Score feature rows as they stream in and keep the latest class per field.

    Each batch is reduced to its latest row per field before scoring, so a
    field re-extracted many times is scored once per batch.  An incomplete
    latest row stores a null class, which hides the field.
    """
    model = M.read_model(spark, data_dir, model_id)
    target, ck = _folders(spark, "stream_classify_features", target_dir, checkpoint)

    def score(batch: DataFrame) -> DataFrame:
        latest = latest_by(batch.select("field_id", "extracted_at", *model.features), ["field_id"], ["extracted_at"])
        return score_complete_or_null(latest, model).select("field_id", "extracted_at", "class")

    rows = _reduced_stream(spark, data_dir, tables.FIELD_FEATURES, target, ck, score)
    return (
        current_predictions(rows)
        .where(F.col("class").isNotNull())
        .select("field_id", "class", F.col("extracted_at").cast("timestamp").alias("extracted_at"))
    )


def stream_crop_map_updates(
    spark: SparkSession,
    data_dir: str,
    model_id: str = TUNED_MODEL,
    target_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Keep the vector crop map's classes current as feature rows stream in.

    Only classes per field are kept.  They are joined to the parcels when the
    map is read, so that parcels added or changed since the start are right too.
    """
    model = M.read_model(spark, data_dir, model_id)
    target, ck = _folders(spark, "stream_crop_map_updates", target_dir, checkpoint)

    def score(batch: DataFrame) -> DataFrame:
        latest = latest_by(batch.select("field_id", "extracted_at", *model.features), ["field_id"], ["extracted_at"])
        return scoring.predict(latest, model).select("field_id", "extracted_at", "class")

    current = current_predictions(_reduced_stream(spark, data_dir, tables.FIELD_FEATURES, target, ck, score))
    parcels = tables.read_parcels(spark, data_dir).select("field_seq", "field_id")
    classes = F.coalesce(F.col("class"), F.lit(0))
    return parcels.join(current, "field_id", "left").select(
        "field_seq", "field_id", classes.alias("class"), class_name(classes).alias("class_name"))


def tile_day_counts(partials: DataFrame) -> DataFrame:
    """``tile_id, day, n_rows, n_fields`` from partial counts per field and batch."""
    fields = partials.where("n > 0").groupBy("tile_id", "day", "field_id").agg(F.sum("n").alias("n"))
    return fields.groupBy("tile_id", "day").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("*").cast("bigint").alias("n_fields")
    )


def days_to_emit(partials: DataFrame, earlier: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Counts of the days that the latest arrival closes, and of closed days to which ``batch`` adds rows.

    A day is closed when its lateness limit has passed by the latest arrival seen.
    Only the days in question are counted again.
    """
    latest = partials.agg(F.max("latest_arrival")).first()[0]
    before = earlier.agg(F.max("latest_arrival")).first()[0] if earlier is not None else None
    closes = F.date_add("day", LATE_LIMIT_DAYS + 1).cast("timestamp_ntz")
    closed = partials.where(closes <= F.lit(latest).cast("timestamp_ntz"))
    if before is None:
        return tile_day_counts(closed)
    is_new = closes > F.lit(before).cast("timestamp_ntz")
    grown = closed.where(~is_new).join(batch.where("n > 0").select("tile_id", "day").distinct(), ["tile_id", "day"], "left_semi")
    return tile_day_counts(closed.where(is_new).unionByName(grown))


def emitted_days(emitted: DataFrame) -> DataFrame:
    """The current version of every emitted tile day: counts only grow, so it is the largest."""
    return emitted.groupBy("tile_id", "day").agg(F.max("n_rows").alias("n_rows"), F.max("n_fields").alias("n_fields"))


def stream_tile_daily_counts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    checkpoint: str | None = None,
    emit_dir: str | None = None,
) -> DataFrame:
    """Count accepted observations per tile and acquisition day.

    A row ingested more than 30 days after acquisition is ignored, by its
    own timestamps, so the counts do not depend on arrival order.  Each batch
    stores one row per ``(tile_id, day, field_id)`` with its row count, which
    makes the distinct-field count exact.  Days whose limit has passed by the
    latest ``ingested_at`` seen are added to the emitted table, each once; if files come
    out of order and add rows to such a day, it is emitted again (see ``emitted_days``).
    Once the input is exhausted every day is final and the whole table is
    returned.
    """
    target, ck = _folders(spark, "stream_tile_daily_counts", target_dir, checkpoint)
    stored, emitted = BatchTable(spark, target), BatchTable(spark, emit_dir or f"{target.rstrip('/')}_emitted")
    in_time = F.col("ingested_at") <= F.col("acquired_at") + F.expr(f"INTERVAL {LATE_LIMIT_DAYS} DAYS")

    def count(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("tile_id", F.to_date("acquired_at").alias("day"), "field_id").agg(
            F.count(F.when(in_time, 1)).alias("n"), F.max("ingested_at").alias("latest_arrival"))
        stored.write(partial, batch_id)
        added = spark.read.parquet(stored.parts()[str(batch_id)])
        emitted.write(days_to_emit(stored.read(batch_id + 1), stored.read(batch_id), added), batch_id)

    run_batch_stream(stream_parquet(spark, tables.table_path(data_dir, tables.SCENE_OBSERVATIONS)), count, ck)
    return tile_day_counts(stored.read())
