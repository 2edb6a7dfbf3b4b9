"""Null profiles, range checks, key checks and keep-first."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType

from civicgrid import rules


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null count (NaN counts for floating columns), ratio and 2-decimal percentage.

    One aggregation pass over the input, then the single result row is
    turned into one row per column.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.sum(F.when(_missing(df, n), 1).otherwise(0)).cast("long").alias(f"_n{i}") for i, n in enumerate(names)],
    )
    rows = F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, n in enumerate(names)
    ]))
    long = counts.select("_total", rows)
    ratio = F.when(F.col("_total") > 0, F.col("null_count") / F.col("_total"))
    return long.select(
        "column_name",
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        ratio.alias("null_ratio"),
        F.bround(ratio * 100, 2).alias("null_pct"),
    )


def sparse_columns(df: DataFrame, threshold: float = rules.SPARSE_NULL_RATIO) -> DataFrame:
    """Columns whose null ratio is at least ``threshold``."""
    return null_profile(df).where(F.col("null_ratio") >= threshold).select("column_name", "null_ratio")


def drop_sparse_columns(df: DataFrame, profile: DataFrame, threshold: float = rules.SPARSE_NULL_RATIO,
                        keep: Iterable[str] = ()) -> DataFrame:
    """Drop the columns that ``profile`` (see ``null_profile``) shows as sparse; only their names reach the driver."""
    names = [r["column_name"] for r in profile.where(F.col("null_ratio") >= threshold).collect()]
    return df.drop(*set(names).difference(keep))


def null_out_of_range(df: DataFrame,
                      ranges: Mapping[str, tuple[float, float]] = rules.SENSOR_VALID_RANGES) -> DataFrame:
    """Set values outside inclusive bounds to null, keeping every row; absent columns are skipped."""
    present = {c: r for c, r in ranges.items() if c in df.columns}
    return df.withColumns({c: in_range(c, bounds) for c, bounds in present.items()})


def in_range(c: str, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return F.when(F.col(c).between(lo, hi), F.col(c))


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.na.drop(subset=list(cols))


def keep_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One whole row per key: the one smallest in ``order_by``.

    Written as ``min_by`` over a struct so it aggregates partially on each
    partition; a hot key never has to be sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.min_by(row, order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def keep_last(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One whole row per key: the one largest in ``order_by``."""
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
