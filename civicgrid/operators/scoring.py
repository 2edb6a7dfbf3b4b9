"""Scaling, weighted scores and grades with reusable fitted statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicgrid import rules
from civicgrid.functions.scoring import clip


def fit_minmax(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row of bounds: ``<c>_min`` and ``<c>_max`` for every column."""
    return df.agg(*[F.min(c).cast("double").alias(f"{c}_min") for c in cols],
                  *[F.max(c).cast("double").alias(f"{c}_max") for c in cols])


def apply_minmax(df: DataFrame, bounds: DataFrame, cols: dict[str, str], scale: float = 1.0) -> DataFrame:
    """Add ``scale * (x - min) / (max - min)`` for each ``{source: output}``.

    A constant column scales to 0; null stays null.  Bounds may come from
    other rows (frozen statistics), in which case values are not clipped.
    The one-row bounds table is broadcast.
    """
    joined = df.crossJoin(F.broadcast(bounds))
    out = {}
    for src, dst in cols.items():
        lo, hi = F.col(f"{src}_min"), F.col(f"{src}_max")
        scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(src) - lo) / (hi - lo))
        out[dst] = F.when(F.col(src).isNotNull(), scaled * F.lit(scale) if scale != 1.0 else scaled)
    drop = [f"{c}_{s}" for c in cols for s in ("min", "max")]
    return joined.withColumns(out).drop(*drop)


def monthly_score(w: rules.MonthlyScoreWeights = rules.MonthlyScoreWeights()) -> Column:
    """100 x weighted sum of 0-1 features plus the offset, clipped to 0..100; null if any term is null."""
    raw = F.lit(100.0) * (
        F.lit(w.exposure) * F.col("exposure_n")
        + F.lit(w.hospitals_inverted) * (F.lit(1.0) - F.col("hospitals_n"))
        + F.lit(w.patient_rate) * F.col("patient_n")
        + F.lit(w.park_inverted) * (F.lit(1.0) - F.col("park_n"))
        + F.lit(w.zones_inverted) * (F.lit(1.0) - F.col("zones_n"))
        + F.lit(w.offset)
    )
    return clip(raw, 0.0, 100.0)


def static_score(w: rules.StaticScoreWeights = rules.StaticScoreWeights()) -> Column:
    """Weighted sum of six 0-100 features, three inverted."""
    return (F.lit(w.pm25) * F.col("pm25_scaled")
            + F.lit(w.pm10) * F.col("pm10_scaled")
            + F.lit(w.patients) * F.col("patients_scaled")
            + F.lit(w.hospitals_inverted) * (F.lit(100.0) - F.col("hospitals_scaled"))
            + F.lit(w.zones_inverted) * (F.lit(100.0) - F.col("smoke_free_zones_scaled"))
            + F.lit(w.park_inverted) * (F.lit(100.0) - F.col("park_area_scaled")))


QUINTILE_NAMES = ["q20", "q40", "q60", "q80"]
QUARTILE_NAMES = ["q1", "q2", "q3"]


def fit_cuts(df: DataFrame, value: str, probs: tuple[float, ...], names: list[str]) -> DataFrame:
    """One row of exact, linearly interpolated quantiles of the non-null values."""
    q = df.agg(F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs])).alias("_q"))
    return q.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def grade_at_or_below(value: Column, cuts: list[str], first: int = 1) -> Column:
    """Grades ``first``.. by ``value <= cut``: a value equal to a cut takes the lower grade."""
    expr = F.lit(first + len(cuts))
    for i in reversed(range(len(cuts))):
        expr = F.when(value <= F.col(cuts[i]), F.lit(first + i)).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def grade_below(value: Column, cuts: list[str], first: int = 0) -> Column:
    """Grades ``first``.. by ``value < cut``: a value equal to a cut takes the higher grade."""
    expr = F.lit(first + len(cuts))
    for i in reversed(range(len(cuts))):
        expr = F.when(value < F.col(cuts[i]), F.lit(first + i)).otherwise(expr)
    return F.when(value.isNotNull(), expr)
