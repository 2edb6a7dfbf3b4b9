"""Small table operators used across the jobs: projection, filters, defaults, lookups, merges, sorting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def project(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = (),
            rename: Mapping[str, str] | None = None, ignore_missing: bool = True) -> DataFrame:
    """Select, drop and rename columns; absent names are skipped unless ``ignore_missing`` is false."""
    present = set(df.columns)
    if keep is not None:
        keep = [c for c in keep if c in present or not ignore_missing]
        df = df.select(*keep)
    df = df.drop(*[c for c in drop if c in df.columns])
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns or not ignore_missing})
    return df


def filter_rows(df: DataFrame, equals: Mapping[str, object] | None = None,
                not_equals: Mapping[str, object] | None = None, isin: Mapping[str, Iterable] | None = None,
                contains: Mapping[str, str] | None = None) -> DataFrame:
    """Conjunctive filters; ``not_equals`` keeps nulls, ``contains`` treats null as false."""
    conds: list[Column] = []
    conds += [F.col(c) == v for c, v in (equals or {}).items()]
    conds += [~F.col(c).eqNullSafe(v) for c, v in (not_equals or {}).items()]
    conds += [F.col(c).isin(*list(v)) for c, v in (isin or {}).items()]
    conds += [F.coalesce(F.col(c).contains(s), F.lit(False)) for c, s in (contains or {}).items()]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns})


def patch_values(df: DataFrame, key: str, patches: Mapping[object, Mapping[str, object]]) -> DataFrame:
    """Overwrite columns on rows whose ``key`` matches: ``{key value: {column: new value}}``."""
    cols = {c for p in patches.values() for c in p}
    out = {}
    for c in cols:
        expr = F.col(c)
        for k, p in patches.items():
            if c in p:
                expr = F.when(F.col(key) == F.lit(k), F.lit(p[c])).otherwise(expr)
        out[c] = expr
    return df.withColumns(out)


def merge_outer(frames: Mapping[str, DataFrame], on: list[str], missing: str = "missing") -> DataFrame:
    """Full outer join of named tables on the same keys, by one aggregation over the rows of all.

    Returns the keys, every table's other columns (null where it lacks the
    key) and ``missing``, the names of the tables without the key, in their
    order here.  Null keys match each other.  A table should hold a key once;
    of repeated ones each column keeps its largest value.  No two tables may
    share a column beside the keys.
    """
    columns = [c for f in frames.values() for c in f.columns if c not in on]
    if len(set(columns)) < len(columns):
        raise ValueError(f"tables share columns beside {on}: {sorted(columns)}")
    tagged = append(*[f.withColumn("__table", F.lit(name)) for name, f in frames.items()])
    merged = tagged.groupBy(*on).agg(F.collect_set("__table").alias("__table"), *[F.max(c).alias(c) for c in columns])
    names = F.array(*map(F.lit, frames))
    return merged.select(*on, *columns, F.array_except(names, "__table").alias(missing))


def map_lookup(df: DataFrame, col: str, mapping: DataFrame | Mapping[str, str], out: str,
               key: str = "key", value: str = "value") -> DataFrame:
    """Strict translation: unmapped values become null.

    A literal mapping becomes a map expression.  A table mapping is joined;
    of several values of one key the largest is taken, so that no row of
    ``df`` is repeated.
    """
    if isinstance(mapping, Mapping):
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        return df.withColumn(out, F.try_element_at(m, F.col(col)))
    lookup = mapping.groupBy(F.col(key).alias("_k")).agg(F.max(value).alias(out))
    return df.join(lookup, df[col] == lookup["_k"], "left").drop("_k")


def replace_aliases(df: DataFrame, col: str, aliases: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement; values without an alias pass through."""
    m = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return df.withColumn(col, F.coalesce(F.try_element_at(m, F.col(col)), F.col(col)))


def sort_rows(df: DataFrame, by: list[str], descending: Iterable[str] = (), limit: int | None = None,
              tail: bool = False) -> DataFrame:
    """Multi-key sort with nulls last; ``limit`` keeps the head, or the tail when ``tail`` is set."""
    desc = set(descending)

    def key(c: str, flip: bool) -> Column:
        # the reverse of "nulls last" puts nulls first
        down = (c in desc) != flip
        if flip:
            return F.col(c).desc_nulls_first() if down else F.col(c).asc_nulls_first()
        return F.col(c).desc_nulls_last() if down else F.col(c).asc_nulls_last()

    ordered = df.orderBy(*[key(c, tail) for c in by])
    if limit is None:
        return ordered
    picked = ordered.limit(limit)
    return picked.orderBy(*[key(c, False) for c in by]) if tail else picked


def append(*frames: DataFrame) -> DataFrame:
    """Union by column name; columns a frame lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Sum per group; an all-null group sums to 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(col), F.lit(0.0)).alias(name or col))


def cardinality(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count and non-null distinct count of each column, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_distinct(c).alias(f"{c}_distinct") for c in cols])


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()
