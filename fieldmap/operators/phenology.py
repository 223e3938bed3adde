"""Seasonal double-logistic curves per field and band.

The curve of a band over day of year ``t`` is::

    f(t) = base + amp * (1 / (1 + exp(-mS (t - S))) - 1 / (1 + exp(-mA (t - A))))

``S`` and ``A`` are the days of fastest green-up and senescence, ``mS`` and
``mA`` their rates, ``base`` the off-season value and ``amp`` the seasonal
swing (negative for bands that drop while the crop grows, such as red).
``end_of_growth`` is the day after ``A`` where the senescence term has run
90 percent of its course, ``A + ln(9) / mA``.

All series of a batch are fitted together.  Given ``S, mS, A, mA`` the curve is
linear in ``base`` and ``amp``, so every series starts from the best point of a
coarse grid of shapes, found with a few matrix products.  From there non-linear
least squares (Levenberg-Marquardt) moves all six parameters.  Observations are
first reduced to one median per field, band and day by Spark, so a series has at
most one point per day of the season however many observations a field has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTHS = tuple(range(4, 11))
MIN_POINTS = 6
LN9 = float(np.log(9.0))
#: Days from green-up to senescence at least.
LEAST_SEASON = 20.0
#: Series that are worked on together, few enough for a processor's cache.
AT_ONCE = 256

FIT_SCHEMA = T.StructType(
    [
        T.StructField("field_id", T.LongType()),
        T.StructField("band", T.StringType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("amplitude", T.DoubleType()),
        T.StructField("S", T.DoubleType()),
        T.StructField("mS", T.DoubleType()),
        T.StructField("A", T.DoubleType()),
        T.StructField("mA", T.DoubleType()),
        T.StructField("end_of_growth", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        *[T.StructField(f"fitted_{m}", T.DoubleType()) for m in MONTHS],
    ]
)


def double_logistic(t: np.ndarray, base, amp, s, ms, a, ma) -> np.ndarray:
    return base + amp * (1.0 / (1.0 + np.exp(-ms * (t - s))) - 1.0 / (1.0 + np.exp(-ma * (t - a))))


@cache
def _shapes() -> tuple[np.ndarray, np.ndarray]:
    """(S, mS, A, mA) of the starting grid, and their curves over the days of a year without base and amplitude."""
    grid = np.array(np.meshgrid(np.arange(80, 251, 10.0), [0.04, 0.12], np.arange(120, 321, 10.0), [0.04, 0.12])).reshape(4, -1).T
    grid = grid[grid[:, 2] >= grid[:, 0] + LEAST_SEASON]
    s, ms, a, ma = grid.T[:, :, None]
    return grid, double_logistic(np.arange(1.0, 367.0), 0.0, 1.0, s, ms, a, ma)


def starting_values(t: np.ndarray, y: np.ndarray, real: np.ndarray) -> np.ndarray:
    """For each series (base, amp, S, mS, A, mA) of the grid's best curve; ``real`` tells points from padding."""
    grid, curve = _shapes()
    # Days by series: sums over a series' points become products with the curves.
    row, day = np.nonzero(real)[0], t[real].astype(int) - 1
    there, value = np.zeros((len(t), 366)), np.zeros((len(t), 366))
    there[row, day], value[row, day] = 1.0, y[real]
    n, sy, syy = there.sum(1)[:, None], value.sum(1)[:, None], (value**2).sum(1)[:, None]
    # The bands of a field mostly have the same days.
    _, first, same = np.unique(np.packbits(there > 0, axis=1), axis=0, return_index=True, return_inverse=True)
    all_sx, all_sxx, all_sxy = there[first] @ curve.T, there[first] @ (curve**2).T, value @ curve.T
    start = np.empty((len(t), 6))
    for at in range(0, len(t), AT_ONCE):
        part = slice(at, at + AT_ONCE)
        sx, sxx, sxy = all_sx[same[part]], all_sxx[same[part]], all_sxy[part]
        spread = n[part] * sxx - sx**2
        wide = spread > 1e-9
        amp = np.where(wide, (n[part] * sxy - sx * sy[part]) / np.where(wide, spread, 1), 0.0)
        base = (sy[part] - amp * sx) / n[part]
        best = (syy[part] - base * sy[part] - amp * sxy).argmin(1)
        best_at = np.arange(len(best)), best
        start[part] = np.column_stack([base[best_at], amp[best_at], grid[best]])
    return start


def fit_series(t: np.ndarray, y: np.ndarray, real: np.ndarray, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """(parameters, RMSE) of the best curves for series padded to one length.

    Parameters are base, amp, S, mS, A and mA.  The rates move on a logarithmic
    scale, and all stay within what a season allows.
    """
    p = starting_values(t, y, real)
    p[:, [3, 5]] = np.log(p[:, [3, 5]])
    total = np.empty(len(t))
    for at in range(0, len(t), AT_ONCE):
        part = slice(at, at + AT_ONCE)
        p[part], total[part] = _descend(p[part], t[part], y[part], real[part], steps)
    p[:, [3, 5]] = np.exp(p[:, [3, 5]])
    return p, np.sqrt(total / real.sum(1))


def _descend(p: np.ndarray, t: np.ndarray, y: np.ndarray, real: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Parameters after Levenberg-Marquardt steps from ``p``, and the squared errors that they leave.

    Each series takes all steps, whatever the others do.
    """
    swing = np.where(real, y, -np.inf).max(1) - np.where(real, y, np.inf).min(1)
    # Points by series, so that the series lie next to each other in all sums over points.
    t, y, real = (np.ascontiguousarray(v.T, dtype=float) for v in (t, y, real))

    def bounded(p: np.ndarray) -> np.ndarray:
        p = p.copy()
        p[:, 1] = np.clip(p[:, 1], -3 * swing, 3 * swing)
        p[:, 2] = np.clip(p[:, 2], 60, 280)
        p[:, 4] = np.clip(p[:, 4], p[:, 2] + LEAST_SEASON, 340)
        p[:, [3, 5]] = np.clip(p[:, [3, 5]], np.log(0.02), np.log(0.5))
        return p

    def residuals(p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Errors (points by series), their slopes (parameters by points by series) and the sums of squared errors."""
        base, amp, s, ms, a, ma = np.ascontiguousarray(p.T)
        ms, ma = np.exp(ms), np.exp(ma)
        from_s, from_a = t - s, t - a
        up, down = 1 / (1 + np.exp(-ms * from_s)), 1 / (1 + np.exp(-ma * from_a))
        slope_up, slope_down = amp * ms * up * (1 - up), amp * ma * down * (1 - down)
        slopes = np.empty((6, *t.shape))
        slopes[0], slopes[1], slopes[2], slopes[4] = 1, up - down, -slope_up, slope_down
        slopes[3], slopes[5] = slope_up * from_s, -slope_down * from_a
        error = (base + amp * slopes[1] - y) * real
        slopes *= real
        return error, slopes, np.ascontiguousarray((error**2).T).sum(1)

    p = bounded(p)
    error, slopes, total = residuals(p)
    damping = np.full(len(p), 1e-2)
    for _ in range(steps):
        square = np.einsum("ipn,jpn->nij", slopes, slopes)
        scale = np.einsum("nii->ni", square) * damping[:, None] + 1e-12
        step = np.linalg.solve(square + scale[:, :, None] * np.eye(6), np.einsum("ipn,pn->ni", slopes, error)[..., None])[..., 0]
        new = bounded(p - step)
        new_error, new_slopes, new_total = residuals(new)
        better = new_total < total
        p[better], total[better] = new[better], new_total[better]
        np.copyto(error, new_error, where=better)
        np.copyto(slopes, new_slopes, where=better)
        damping = np.clip(np.where(better, damping / 4, damping * 4), 1e-9, 1e6)
    return p, total


def _month_days(year: int = 2024) -> dict[int, np.ndarray]:
    days = pd.date_range(f"{year}-01-01", f"{year}-12-31", freq="D")
    return {m: days[days.month == m].dayofyear.to_numpy(dtype=np.float64) for m in MONTHS}


MONTH_DAYS = _month_days()


def fit_batches(batches: Iterator[pd.DataFrame], most: int = 2000) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: each input row is one whole series (``doys``, ``values``)."""
    for batch in batches:
        for at in range(0, len(batch), most):
            yield _fit(batch.iloc[at: at + most])


def _fit(series: pd.DataFrame) -> pd.DataFrame:
    n = series["doys"].map(len).to_numpy()
    out = pd.DataFrame({"field_id": series["field_id"], "band": series["band"], "n_points": n}).reset_index(drop=True)
    out = out.reindex(columns=[f.name for f in FIT_SCHEMA.fields]).astype({f.name: float for f in FIT_SCHEMA.fields[3:]})
    long = np.flatnonzero(n >= MIN_POINTS)
    if len(long):
        real = np.arange(n[long].max()) < n[long][:, None]
        t, y = np.ones(real.shape), np.zeros(real.shape)
        t[real] = np.concatenate(series["doys"].iloc[long].to_list())
        y[real] = np.concatenate(series["values"].iloc[long].to_list())
        p, rmse = fit_series(t, y, real)
        fitted = [np.median(double_logistic(days, *p.T[:, :, None]), axis=1) for days in MONTH_DAYS.values()]
        columns = ["base", "amplitude", "S", "mS", "A", "mA", "end_of_growth", "rmse", *(f"fitted_{m}" for m in MONTHS)]
        out.loc[long, columns] = np.column_stack([p, p[:, 4] + LN9 / p[:, 5], rmse, *fitted])
    return out.astype(object).where(out.notna(), None)


def daily_points(long: DataFrame) -> DataFrame:
    """Median value per ``field_id, band`` and day of year."""
    return (
        long.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("field_id", "band", F.dayofyear("acquired_at").alias("doy"))
        .agg(F.median("value").alias("value"))
    )


def fit_curves(points: DataFrame) -> DataFrame:
    """Fit every ``(field_id, band)`` series of ``field_id, band, doy, value`` points.

    Spark gathers each series into one row (at most one point per day, so
    at most 366), and every Arrow batch of series is fitted together.
    """
    series = points.groupBy("field_id", "band").agg(F.sort_array(F.collect_list(F.struct("doy", "value"))).alias("pts"))
    return series.select(
        "field_id", "band", F.col("pts.doy").alias("doys"), F.col("pts.value").alias("values")
    ).mapInPandas(fit_batches, FIT_SCHEMA)
