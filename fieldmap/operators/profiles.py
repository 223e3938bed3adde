"""Feature profiles: which predictor columns a model reads, and in what order.

Three profiles exist.  ``small`` (24 columns) and ``optimized`` (82 columns)
are fixed lists; ``large`` is a rule over the feature table's columns: the 28
monthly climate columns, then every column that starts with a spectral
prefix, in table order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = tuple(range(4, 11))
CLIMATE_STATS = ("sum_t", "sum_prec", "median_t", "median_prec")

# Column prefixes of spectral predictors selected by the large profile
# (plain, case-sensitive prefixes).
SPECTRAL_PREFIXES = (
    "red", "nir", "swir1", "swir2", "green", "blue", "wrdvi", "ndre", "ndyi",
    "median_red", "median_nir", "median_swir1", "median_swir2", "median_blue", "median_green",
)

# Input columns of the small (and fine-tuned small) models, in model order.
SMALL_PROFILE = (
    "sum_t_4", "sum_t_5", "sum_t_6", "sum_t_7", "sum_t_8", "sum_t_9", "sum_t_10",
    "sum_prec_4", "sum_prec_6", "sum_prec_10", "median_t_4", "median_t_6", "median_t_9",
    "median_t_10", "ndre_S", "median_red_fitted_8", "median_nir_fitted_5", "median_nir_fitted_8",
    "median_swir1_fitted_6", "median_swir1_fitted_7", "median_swir1_fitted_8", "median_green_fitted_7",
    "median_green_fitted_8", "median_swir2_fitted_5",
)

# Input columns of the optimized model, in model order.
OPTIMIZED_PROFILE = (
    "sum_t_4", "sum_t_5", "sum_t_6", "sum_t_7", "sum_t_8", "sum_t_9", "sum_t_10",
    "sum_prec_4", "sum_prec_5", "sum_prec_6", "sum_prec_7", "sum_prec_8", "sum_prec_9", "sum_prec_10",
    "median_t_4", "median_t_5", "median_t_6", "median_t_7", "median_t_8", "median_t_9", "median_t_10",
    "median_prec_4", "median_prec_5", "median_prec_6", "median_prec_7", "median_prec_8", "median_prec_9", "median_prec_10",
    "wrdvi_wNDVI", "wrdvi_S", "wrdvi_A", "wrdvi_mS", "wrdvi_mA", "wrdvi_max", "wrdvi_end_of_growth",
    "ndre_wNDVI", "ndre_S", "ndre_A", "ndre_mS", "ndre_mA", "ndre_max", "ndyi_doy_max", "ndyi_max",
    "red_min", "red_doy_min", "median_red_fitted_4", "median_red_fitted_5", "median_red_fitted_6",
    "median_red_fitted_7", "median_red_fitted_8", "median_red_fitted_9", "median_red_fitted_10",
    "nir_max", "median_nir_fitted_4", "median_nir_fitted_5", "median_nir_fitted_6", "median_nir_fitted_7",
    "median_nir_fitted_8", "median_nir_fitted_9", "median_nir_fitted_10", "median_blue_fitted_5",
    "median_blue_fitted_7", "median_blue_fitted_8", "median_blue_fitted_9", "median_swir1_fitted_5",
    "median_swir1_fitted_6", "median_swir1_fitted_7", "median_swir1_fitted_8", "median_swir1_fitted_9",
    "median_green_fitted_5", "median_green_fitted_6", "median_green_fitted_7", "median_green_fitted_8",
    "median_green_fitted_9", "swir2_min", "median_swir2_fitted_4", "median_swir2_fitted_5", "median_swir2_fitted_6",
    "median_swir2_fitted_7", "median_swir2_fitted_8", "median_swir2_fitted_9", "median_swir2_fitted_10",
)

PROFILES = ("large", "optimized", "small")


class ProfileError(ValueError):
    """A profile cannot be resolved against a table or does not fit a model."""


def monthly_columns(stats: Sequence[str] = CLIMATE_STATS, months: Iterable[int] = MONTHS) -> list[str]:
    """``<stat>_<month>`` names, statistic outermost and month varying fastest."""
    months = list(months)
    return [f"{stat}_{m}" for stat in stats for m in months]


def matching_columns(columns: Sequence[str], prefixes: Sequence[str] = SPECTRAL_PREFIXES) -> list[str]:
    """Columns that start with any prefix, in input order, each once."""
    prefixes = tuple(prefixes)
    return [c for c in columns if c.startswith(prefixes)]


def resolve_large(columns: Sequence[str]) -> list[str]:
    """The large profile of a table: climate columns, then prefix matches."""
    climate = monthly_columns()
    missing = [c for c in climate if c not in columns]
    if missing:
        raise ProfileError(f"feature table lacks climate columns {missing}")
    out = list(climate)
    seen = set(out)
    for c in matching_columns(columns):
        if c not in seen:
            out.append(c)
            seen.add(c)
    return out


def resolve_profile(profile: str, columns: Sequence[str], model_features: Sequence[str] | None = None) -> list[str]:
    """Resolve a named profile against a table's columns.

    ``large`` is derived from the columns and must equal the model's feature
    list when one is given; ``small`` and ``optimized`` are the model's list
    (or the fixed list) and every column must exist in the table.
    """
    if profile == "large":
        resolved = resolve_large(columns)
        if model_features is not None and list(model_features) != resolved:
            extra = [c for c in resolved if c not in model_features]
            lacking = [c for c in model_features if c not in resolved]
            raise ProfileError(
                "large profile does not match the model's features "
                f"(not in model: {extra[:5]}, not resolved: {lacking[:5]}, "
                f"{len(resolved)} resolved vs {len(model_features)} in model)"
            )
        return resolved
    if profile == "small":
        resolved = list(model_features) if model_features is not None else list(SMALL_PROFILE)
    elif profile == "optimized":
        resolved = list(model_features) if model_features is not None else list(OPTIMIZED_PROFILE)
    else:
        raise ProfileError(f"unknown profile {profile!r}")
    missing = [c for c in resolved if c not in columns]
    if missing:
        raise ProfileError(f"feature table lacks {profile} profile columns {missing}")
    return resolved


def is_present(col: Column) -> Column:
    """True when a predictor holds a value: not null and not NaN (infinity counts)."""
    return col.isNotNull() & ~F.isnan(col)


def complete_condition(columns: Sequence[str]) -> Column:
    """All columns present.  Written as ``IsNotNull`` conjuncts so the null
    tests reach the Parquet reader as pushed filters."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_present(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, profile: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any profile column."""
    return df.where(complete_condition(profile))


def count_missing(columns: Sequence[str]) -> Column:
    """Number of null or NaN values among ``columns``."""
    total = F.lit(0)
    for c in columns:
        total = total + F.when(is_present(F.col(c)), 0).otherwise(1)
    return total.cast("int")
