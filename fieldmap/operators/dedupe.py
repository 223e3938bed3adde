"""Current-version reductions: one row per key, chosen by an ordering.

All reductions are ``groupBy(key).agg(max(struct(order..., payload...)))``:
a partial aggregate runs in every task before the shuffle, so a key with
millions of copies or versions costs one row per task, never one task
holding the whole group.  Ordering by the full payload after the order
columns makes the choice among differing tied rows deterministic, and exact
copies collapse by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` (then greatest payload).

    ``order`` items are columns or names compared in turn.  ``extra``
    aggregates are computed over the whole group alongside.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in payload],
    )
    aggs = [F.max(packed).alias("_top")] + [v.alias(k) for k, v in (extra or {}).items()]
    reduced = df.groupBy(*keys).agg(*aggs)
    return reduced.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in payload], *(extra or {}).keys())


def latest_observations(obs: DataFrame) -> DataFrame:
    """One row per ``(field_id, scene_id)``: the latest ``ingested_at`` version."""
    return latest_by(obs, ["field_id", "scene_id"], ["ingested_at"]).select(*obs.columns)


def authoritative_climate(climate: DataFrame) -> DataFrame:
    """One row per ``(cell_id, obs_date)``: final beats preliminary, then latest load."""
    rank = F.when(F.col("source") == "final", 1).otherwise(0)
    return latest_by(climate, ["cell_id", "obs_date"], [rank, "loaded_at"]).select(*climate.columns)


def latest_features(features: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``field_id``: the latest ``extracted_at`` extraction."""
    return latest_by(features, ["field_id"], ["extracted_at"], extra)
