"""Snapshot, trend and overview queries over the score table, for every unit at once.

The "non-zero mean" of some scores is the mean of those that exist and are
not 0, rounded half to even, or 0 when there are none.  Periods are
``year * 12 + month - 1``; a trend runs from January of the previous year
through the requested month, 12 + month points, 0 where no row exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicgrid import rules
from civicgrid.functions.scoring import nonzero_mean
from civicgrid.operators.store import check_layer


def _period(year: Column | int, month: Column | int) -> Column:
    y = F.lit(year) if isinstance(year, int) else year
    m = F.lit(month) if isinstance(month, int) else month
    return y * 12 + m - 1


def _check_month(month: int) -> None:
    if not 1 <= month <= 12:
        raise ValueError("month must be 1-12")


def _code() -> Column:
    return F.col("unit_code").cast("string").alias("code")


def nonzero_mean_agg(score: Column) -> Column:
    """Aggregate form of the non-zero mean."""
    nz = F.when(score != 0, score)
    return F.coalesce(F.bround(F.avg(nz), 0), F.lit(0.0)).cast("int")


def direction(last: Column, before: Column) -> Column:
    """1 when the last point is higher, 2 when lower, 0 when equal."""
    return F.when(last > before, F.lit(1)).when(last < before, F.lit(2)).otherwise(F.lit(0))


def layer_snapshot(scores: DataFrame, layer: str, year: int, month: int) -> DataFrame:
    check_layer(layer)
    _check_month(month)
    rows = scores.where((F.col("layer") == layer) & (F.col("year") == year) & (F.col("month") == month))
    return rows.select(_code(), F.coalesce("unit", F.lit("")).alias("unit"),
                       F.coalesce("district", F.lit("")).alias("district"),
                       F.coalesce("score", F.lit(0)).cast("int").alias("score"),
                       F.coalesce("grade", F.lit(0)).cast("int").alias("grade"))


def overall_snapshot(scores: DataFrame, year: int, month: int) -> DataFrame:
    """Units with a health row that month: names from health, non-zero mean over all layers, grade 0."""
    _check_month(month)
    rows = scores.where((F.col("year") == year) & (F.col("month") == month) & F.col("layer").isin(*rules.LAYERS))
    is_health = F.col("layer") == "health"
    per = rows.groupBy("unit_code").agg(
        F.max(is_health.cast("int")).alias("_has_health"),
        F.max(F.when(is_health, F.col("unit"))).alias("unit"),
        F.max(F.when(is_health, F.col("district"))).alias("district"),
        nonzero_mean_agg(F.col("score")).alias("score"))
    return per.where(F.col("_has_health") == 1).select(
        _code(), F.coalesce("unit", F.lit("")).alias("unit"), F.coalesce("district", F.lit("")).alias("district"),
        "score", F.lit(0).alias("grade"))


def annual_snapshot(scores: DataFrame, year: int, layer: str = "safety") -> DataFrame:
    check_layer(layer)
    rows = scores.where((F.col("layer") == layer) & (F.col("year") == year))
    per = rows.groupBy("unit_code").agg(
        F.min_by(F.struct("unit", "district", "grade"), F.col("month")).alias("_first"),
        nonzero_mean_agg(F.col("score")).alias("score"))
    return per.select(_code(), F.coalesce("_first.unit", F.lit("")).alias("unit"),
                      F.coalesce("_first.district", F.lit("")).alias("district"), "score",
                      F.coalesce("_first.grade", F.lit(0)).cast("int").alias("grade"))


def _layers_side_by_side() -> list[Column]:
    """Aggregates over one unit's rows of a month: each layer's score, and names from the first layer that has some."""
    priority = F.array_position(F.array(*[F.lit(l) for l in rules.LAYERS]), F.col("layer"))
    named = F.when(F.coalesce(F.col("unit"), F.lit("")) != "", F.struct("unit", "district"))
    return [*[F.coalesce(F.max(F.when(F.col("layer") == l, F.col("score"))), F.lit(0)).cast("int").alias(l)
              for l in rules.LAYERS],
            F.min_by(named, F.when(named.isNotNull(), priority)).alias("_names")]


def unit_detail(scores: DataFrame, year: int, month: int) -> DataFrame:
    """Every layer's score side by side (0 when absent); names from the first layer with a unit name."""
    _check_month(month)
    rows = scores.where((F.col("year") == year) & (F.col("month") == month) & F.col("layer").isin(*rules.LAYERS))
    per = rows.groupBy("unit_code").agg(*_layers_side_by_side())
    return per.select(_code(), F.coalesce("_names.unit", F.lit("")).alias("unit"),
                      F.coalesce("_names.district", F.lit("")).alias("district"), *rules.LAYERS)


def _period_within(start: int, end: int) -> Column:
    """The row's period, or null outside ``start..end``: such rows only tell that the unit exists."""
    period = _period(F.col("year"), F.col("month"))
    return F.when(period.between(start, end), period).alias("_p")


def _series(value: str, start: int, end: int) -> Column:
    """Dense array over periods start..end of one unit's (_p, value) rows; rows without period are passed over."""
    m = F.map_from_entries(F.collect_list(F.when(F.col("_p").isNotNull(), F.struct(F.col("_p"), F.col(value)))))
    return F.transform(F.sequence(F.lit(start), F.lit(end)),
                       lambda p: F.coalesce(F.try_element_at(m, p), F.lit(0)).cast("int"))


def _trend_columns(arr: str) -> Column:
    n = F.size(F.col(arr))
    return F.when(n >= 2, direction(F.element_at(arr, -1), F.element_at(arr, -2))).otherwise(F.lit(0))


def layer_trend(scores: DataFrame, layer: str, year: int, month: int) -> DataFrame:
    check_layer(layer)
    _check_month(month)
    start, end = (year - 1) * 12, year * 12 + month - 1
    rows = scores.where(F.col("layer") == layer).select("unit_code", _period_within(start, end), "score")
    out = rows.groupBy("unit_code").agg(_series("score", start, end).alias("score_trend"))
    return out.select(_code(), F.lit(layer).alias("layer"), "score_trend",
                      _trend_columns("score_trend").alias("recent_trend"))


def _by_month(scores: DataFrame, start: int, end: int, *more: Column) -> DataFrame:
    """Non-zero mean across layers (and ``more``) per (unit_code, period)."""
    rows = scores.where(F.col("layer").isin(*rules.LAYERS))
    return rows.groupBy("unit_code", _period_within(start, end)).agg(nonzero_mean_agg(F.col("score")).alias("overall"), *more)


def overall_trend(scores: DataFrame, year: int, month: int) -> DataFrame:
    _check_month(month)
    start, end = (year - 1) * 12, year * 12 + month - 1
    out = _by_month(scores, start, end).groupBy("unit_code").agg(_series("overall", start, end).alias("score_last_year"))
    return out.select(_code(), "score_last_year", _trend_columns("score_last_year").alias("recent_trend"))


def annual_trend(scores: DataFrame, years: tuple[int, ...] = rules.SAFETY_YEARS, layer: str = "safety") -> DataFrame:
    check_layer(layer)
    wanted = (F.col("month") == 1) & F.col("year").isin(*years)
    out = scores.where(F.col("layer") == layer).groupBy("unit_code").agg(
        F.map_from_entries(F.collect_list(F.when(wanted, F.struct("year", "score")))).alias("_m"))
    entries = F.array(*[F.struct(F.lit(y).alias("year"),
                                 F.coalesce(F.try_element_at("_m", F.lit(y)), F.lit(0)).cast("int").alias("score"))
                        for y in years])
    out = out.withColumn("score_trend", entries)
    last = F.col("score_trend")[len(years) - 1]["score"]
    before = F.col("score_trend")[len(years) - 2]["score"]
    return out.select(_code(), "score_trend", direction(last, before).alias("recent_trend"))


def unit_overview(scores: DataFrame, year: int, month: int) -> DataFrame:
    """One month's layers and their mean beside the overall series, in one pass over the score table."""
    _check_month(month)
    start, end = (year - 1) * 12, year * 12 + month - 1
    now = F.when(F.col("_p") == end, F.struct("_names", *rules.LAYERS))
    per = _by_month(scores, start, end, *_layers_side_by_side()).groupBy("unit_code").agg(
        F.max(now).alias("_now"), _series("overall", start, end).alias("score_last_year"))
    mean = nonzero_mean([F.col(l) for l in rules.LAYERS])
    return per.where(F.col("_now._names.unit") != "").select("*", "_now.*").select(
        _code(), "_names.unit", F.coalesce("_names.district", F.lit("")).alias("district"), mean.alias("score"), *rules.LAYERS,
        mean.alias("average_score"), "score_last_year", _trend_columns("score_last_year").alias("recent_trend"))
