"""Summaries: describe, exact and approximate quantiles, histograms, counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicgrid.operators.ordering import quantiles
from civicgrid.session import materialize


def describe(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """n, mean, sample std (null below 2 values), min, interpolated quartiles, max per group of non-null keys."""
    v = F.col(value)
    df = materialize(df.dropna(subset=keys).select(*keys, value), "described")
    out = df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )
    quartiles = quantiles(df, keys, v, [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n")
    return out.join(quartiles, on=keys, how="left").select(
        *keys, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def quantile_cuts(df: DataFrame, value: str, probs: tuple[float, ...], names: list[str]) -> DataFrame:
    """One row of exact, linearly interpolated quantiles of the non-null values."""
    q = df.agg(F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs])).alias("_q"))
    return q.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_quantile_cuts(df: DataFrame, value: str, probs: tuple[float, ...], names: list[str],
                         accuracy: int = 10000) -> DataFrame:
    """One row of approximate quantiles (relative rank error about 1/accuracy)."""
    q = df.agg(F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias("_q"))
    return q.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts over [min, max]; the maximum falls in the last bin.

    Bounds come from one small aggregate; every bin appears, empty ones with 0.
    Mean and median of all values repeat on every row.
    """
    spark = df.sparkSession
    v = F.col(value)
    stats = df.where(v.isNotNull()).agg(
        F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.avg(v).alias("mean"), F.median(v).alias("median"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = (df.where(v.isNotNull()).crossJoin(F.broadcast(stats))
              .select(F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                      .otherwise(F.least(F.floor((v - F.col("_lo")) / width) + 1, F.lit(bins)))
                      .cast("int").alias("bin")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.crossJoin(F.broadcast(stats))
            .join(counts, on="bin", how="left")
            .select("bin",
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("_lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "mean", "median"))


def rank_desc(value: Column, partition: list[str] | None = None) -> Column:
    """1 + number of rows (in the partition) with a strictly higher value; ties share."""
    from pyspark.sql import Window
    w = Window.partitionBy(*(partition or [])).orderBy(value.desc())
    return F.rank().over(w)
