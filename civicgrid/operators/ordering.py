"""Positions of rows in a global order, and values at given positions, without a window over a whole table or group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicgrid.session import materialize

_AT, _PART = "__at", "__part"
#: ``monotonically_increasing_id`` counts in these lower bits; the partition stands above them.
_COUNT_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no") -> DataFrame:
    """``df`` with ``name``: each row's position in the order, from 1 on, without gaps.

    Rows are dealt out by ranges of the order, sorted and counted in each
    range, and written once; a range's rows then start after those of all
    ranges before it.  Only one row per range is ever brought together.  The
    order should tell rows apart: equal rows get positions next to each other
    in no fixed order, and all go to one range.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn(_AT, F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(_AT, _COUNT_BITS)
    sizes = placed.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(_PART, F.coalesce(before, F.lit(0)).alias("__start"))
    # One row per partition, so the broadcast is bounded by the number of tasks.
    numbered = placed.join(F.broadcast(starts), part == F.col(_PART))
    within = F.col(_AT).bitwiseAND(F.lit((1 << _COUNT_BITS) - 1))
    return numbered.select(*df.columns, (F.col("__start") + within + 1).alias(name))


def page(numbered: DataFrame, number: int, size: int, name: str = "row_no") -> DataFrame:
    """Page ``number``, from 1 on, of ``size`` rows of a table with row numbers."""
    return numbered.where(F.col(name).between((number - 1) * size + 1, number * size)).orderBy(name)


def in_ranges(df: DataFrame, order: list[Column | str], name: str = "range_no") -> DataFrame:
    """``df``, written once, with ``name``: the range of the order that a row lies in, rising with it.

    Ranges hold about equally many rows each, so a long series or a large
    group falls into several.  Rows that are equal in the order share one.
    """
    return materialize(df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()), "ranges")


def values_at(df: DataFrame, keys: list[str], value: Column, positions: Callable[[Column], Column],
              weight: Column | None = None) -> DataFrame:
    """The values at some positions of each group's values in ascending order.

    ``positions`` turns the number of values of a group into an array of
    positions, from 0 on.  A row counts ``weight`` times (once by default);
    null values don't count.  Returns the keys, ``n`` (number of values) and
    ``found`` (values in the order of ``positions``; those outside the group
    are left out).  Null keys form groups; groups without a value have no row.

    Equal values are counted first and their counts dealt out by ranges.  The
    counts of whole ranges tell which range holds a position, and only those
    ranges are sorted, so that no task holds all values of a group.
    """
    weight = F.lit(1) if weight is None else weight
    group = F.struct(F.lit(0).alias("__all"), *keys).alias("__group")
    counted = (df.select(group, value.alias("__value"), weight.cast("long").alias("__n"))
               .where(F.col("__value").isNotNull() & (F.col("__n") > 0))
               .groupBy("__group", "__value").agg(F.sum("__n").alias("__n")))
    placed = in_ranges(counted, ["__group", "__value"], "__range")

    of_group = Window.partitionBy("__group")
    before = F.sum("__rows").over(of_group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = placed.groupBy("__group", "__range").agg(F.sum("__n").alias("__rows")).select(
        "*", F.coalesce(before, F.lit(0)).alias("__start"), F.sum("__rows").over(of_group).alias("n"))
    asked = F.transform(positions(F.col("n")), lambda at, i: F.struct(i.alias("i"), at.cast("long").alias("at")))
    holding = ranges.withColumn("__asked", F.filter(asked, lambda a: (a["at"] >= F.col("__start"))
                                                    & (a["at"] < F.col("__start") + F.col("__rows"))))
    holding = holding.where(F.size("__asked") > 0).drop("__rows")

    up_to = Window.partitionBy("__group", "__range").orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    near = placed.join(holding, on=["__group", "__range"]).withColumn("__end", F.col("__start") + F.sum("__n").over(up_to))
    hits = near.select("__group", "n", "__value", F.explode(F.filter("__asked", lambda a: (
        a["at"] >= F.col("__end") - F.col("__n")) & (a["at"] < F.col("__end")))).alias("__hit"))
    found = hits.groupBy("__group").agg(
        F.max("n").alias("n"),
        F.array_sort(F.collect_list(F.struct(F.col("__hit.i").alias("i"), F.col("__value").alias("value")))).alias("__found"))
    return found.select(*[F.col("__group").getField(k).alias(k) for k in keys], "n", F.col("__found.value").alias("found"))


def quantiles(df: DataFrame, keys: list[str], value: Column, probs: list[float], names: list[str],
              weight: Column | None = None) -> DataFrame:
    """Exact quantiles of each group's non-null values, linearly interpolated between neighbours.

    Returns the keys, ``n`` and one double column per name; see ``values_at``.
    """
    def around(n: Column) -> Column:
        return F.array(*[side((n - 1) * F.lit(p)) for p in probs for side in (F.floor, F.ceil)])

    found = values_at(df, keys, value.cast("double"), around, weight)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        low, high, at = F.col("found")[2 * i], F.col("found")[2 * i + 1], (F.col("n") - 1) * F.lit(p)
        part = at - F.floor(at)
        out.append(F.when(low == high, low).otherwise(low * (1 - part) + high * part).alias(name))
    return found.select(*keys, "n", *out)
