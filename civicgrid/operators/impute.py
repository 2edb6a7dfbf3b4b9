"""Gap filling: linear interpolation by row position and hierarchical medians."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from civicgrid.operators.ordering import quantiles
from civicgrid.session import materialize

_UNBOUNDED = Window.unboundedPreceding
_EPOCH = datetime(1970, 1, 1)
_LAST_BLOCK = 2**62


def time_blocks(ts: str, hours: int = 1) -> Column:
    """Contiguous blocks of a series ordered by ``ts``: ``hours``-wide buckets, null times last."""
    since = F.timestamp_diff("HOUR", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))
    return F.coalesce(F.floor(since / hours), F.lit(_LAST_BLOCK)).cast("long")


def interpolate_linear(df: DataFrame, key: str, order_by: list[str], cols: list[str],
                       direction: str = "both", block: Column | None = None) -> DataFrame:
    """Fill nulls in each ``key``'s series linearly by row position.

    Rows are numbered 1..n per key in ``order_by`` order (nulls last).  A
    null at position i between known values at p < i < q becomes
    ``v_p + (v_q - v_p) * (i - p) / (q - p)``, whatever the elapsed time.
    ``direction="both"`` extends the first and last known values outwards;
    ``"forward"`` only extends the last one, leaving leading nulls.  Rows
    with a null key keep their values.

    Scale: one key (sensor) may hold a large share of all rows, so a long
    series is cut into contiguous ``block``s (for example day buckets of the
    time column).  Windows run per (key, block), each block is summarised to
    one row, and a window over those small summaries carries positions and
    boundary values across blocks.  No task ever holds a whole series, and
    no frame ends at unbounded following (that frame is quadratic).  Without
    a block (short series such as monthly means) the windows run per key.
    """
    if direction not in ("both", "forward"):
        raise ValueError("direction must be 'both' or 'forward'")
    original = df.columns
    blocked = block is not None
    x = df.withColumn("_blk", block if blocked else F.lit(0).cast("long"))
    part = [key, "_blk"]
    asc = [F.col(c).asc_nulls_last() for c in order_by]
    desc = [F.col(c).desc_nulls_first() for c in order_by]
    w_num = Window.partitionBy(*part).orderBy(*asc)
    w_fwd = w_num.rowsBetween(_UNBOUNDED, Window.currentRow)
    w_bwd = Window.partitionBy(*part).orderBy(*desc).rowsBetween(_UNBOUNDED, Window.currentRow)

    x = x.withColumn("_rn", F.row_number().over(w_num))
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_rn").alias("i"), F.col(c).alias("v"))) for c in cols}
    x = x.withColumns({f"_prev_{c}": F.last(known[c], ignorenulls=True).over(w_fwd) for c in cols})
    x = x.withColumns({f"_next_{c}": F.last(known[c], ignorenulls=True).over(w_bwd) for c in cols})

    if blocked:
        # One row per (key, block): its size and its last and first known values.
        # Summaries of null-key rows are never joined back.
        summary = x.groupBy(*part).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.max(known[c]).alias(f"_blast_{c}") for c in cols],
            *[F.min(known[c]).alias(f"_bfirst_{c}") for c in cols],
        )
        w_before = Window.partitionBy(key).orderBy(F.col("_blk").asc()).rowsBetween(_UNBOUNDED, -1)
        w_after = Window.partitionBy(key).orderBy(F.col("_blk").desc()).rowsBetween(_UNBOUNDED, -1)
        summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(w_before), F.lit(0)).cast("long"))

        def shifted(s: str) -> Column:
            return F.when(F.col(s).isNotNull(),
                          F.struct((F.col("_off") + F.col(f"{s}.i")).alias("i"), F.col(f"{s}.v").alias("v")))

        summary = summary.withColumns({f"_glast_{c}": shifted(f"_blast_{c}") for c in cols}
                                      | {f"_gfirst_{c}": shifted(f"_bfirst_{c}") for c in cols})
        summary = summary.select(
            *part, "_off",
            *[F.last(f"_glast_{c}", ignorenulls=True).over(w_before).alias(f"_cprev_{c}") for c in cols],
            *[F.last(f"_gfirst_{c}", ignorenulls=True).over(w_after).alias(f"_cnext_{c}") for c in cols],
        )
        y = x.join(summary, on=part, how="left")
        offset = F.coalesce(F.col("_off"), F.lit(0))
    else:
        y = x
        offset = F.lit(0)

    pos = offset + F.col("_rn")
    filled = {}
    for c in cols:
        def in_block(s: str) -> Column:
            return F.when(F.col(s).isNotNull(), F.struct((offset + F.col(f"{s}.i")).alias("i"), F.col(f"{s}.v").alias("v")))

        prev = in_block(f"_prev_{c}") if not blocked else F.coalesce(in_block(f"_prev_{c}"), F.col(f"_cprev_{c}"))
        nxt = in_block(f"_next_{c}") if not blocked else F.coalesce(in_block(f"_next_{c}"), F.col(f"_cnext_{c}"))
        y = y.withColumns({f"_p_{c}": prev, f"_q_{c}": nxt})
        p, q = F.col(f"_p_{c}"), F.col(f"_q_{c}")
        between = p["v"] + (q["v"] - p["v"]) * (pos - p["i"]) / (q["i"] - p["i"])
        expr = (F.when(F.col(c).isNotNull() | F.col(key).isNull(), F.col(c))
                .when(p.isNotNull() & q.isNotNull(), between)
                .when(p.isNotNull(), p["v"]))
        if direction == "both":
            expr = expr.when(q.isNotNull(), q["v"])
        filled[c] = expr
    return y.withColumns(filled).select(*original)


_KNOWN = pa.struct([("i", pa.int64()), ("v", pa.float64())])
_RUN = pa.struct([("run", pa.int64()), ("n", pa.int64()), ("known", pa.list_(pa.struct([("first", _KNOWN), ("last", _KNOWN)])))])
_ADDED = ("_run long, _at long, _edge struct<run: long, n: long, known: array<struct<"
          "first: struct<i: long, v: double>, last: struct<i: long, v: double>>>>")


def _fill_runs(key: str, cols: list[str], direction: str):
    """Fill the gaps that one batch of sorted rows can fill; a key's rows in a batch are a run.

    A run with other keys on both sides is a whole series and is filled to its
    ends.  The first and last run of a batch may go on in other batches: their
    first row carries ``_edge``, the run's number, size and first and last
    known values, and rows with gaps left name their run and place in it.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(b for b in batches if b.num_rows):
            n, keys = batch.num_rows, batch.column(key)
            i, codes = np.arange(n), keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            sizes = np.diff(np.r_[starts, n])
            start, end = np.repeat(starts, sizes), np.repeat(starts + sizes - 1, sizes)
            named, whole = keys.is_valid().to_numpy(zero_copy_only=False), (start > 0) & (end < n - 1)
            outer = {int(s): {"run": part + 2 * number + (s > 0), "n": int(end[s] - s + 1), "known": []}
                     for s in (start[0], start[-1]) if named[s]}
            out, left = dict(zip(batch.schema.names, batch.columns)), np.zeros(n, bool)
            for c in cols:
                known = batch.column(c).is_valid().to_numpy(zero_copy_only=False)
                v = batch.column(c).to_numpy(zero_copy_only=False).copy()
                prev = np.maximum.accumulate(np.where(known, i, -1))
                nxt = np.minimum.accumulate(np.where(known, i, n)[::-1])[::-1]
                for s, run in outer.items():
                    ends = (nxt[s], prev[end[s]]) if nxt[s] <= end[s] else ()
                    run["known"].append(dict(zip(("first", "last"), ({"i": int(at - s), "v": float(v[at])} for at in ends))))
                gap, before, after = ~known & named, prev >= start, nxt <= end
                inside, tail, head = gap & before & after, gap & whole & before & ~after, gap & whole & after & ~before
                p, q = prev[inside], nxt[inside]
                v[inside] = v[p] + (v[q] - v[p]) * (i[inside] - p) / (q - p)
                v[tail] = v[prev[tail]]
                if direction == "both":
                    v[head] = v[nxt[head]]
                else:
                    head = np.zeros(n, bool)
                left |= gap & ~inside & ~whole
                out[c] = pa.array(v, mask=~(known | inside | tail | head), from_pandas=False)
            out["_run"] = pa.array(part + 2 * number + (start > 0), mask=~left)
            out["_at"] = pa.array(i - start, mask=~left)
            out["_edge"] = pa.array([outer.get(at) for at in range(n)], _RUN)
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))
    return fill


def interpolate_long_series(df: DataFrame, key: str, order_by: list[str], cols: list[str],
                            direction: str = "both") -> DataFrame:
    """``interpolate_linear`` for series of any length and floating ``cols``.

    Rows are dealt out by ranges of the order, sorted once, filled batch by
    batch and written.  Only gaps at the ends of a batch are left; they take
    the nearest known values of the key's other batches.  These come from at
    most two small rows per batch, so they are broadcast and the table is not
    shuffled again.
    """
    if direction not in ("both", "forward"):
        raise ValueError("direction must be 'both' or 'forward'")
    order = [F.col(key), *[F.col(c).asc_nulls_last() for c in order_by]]
    rows = df.withColumns({c: F.col(c).cast("double") for c in cols}).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(_ADDED).fields])
    placed = materialize(rows.mapInArrow(_fill_runs(key, cols, direction), schema), "runs")

    of_key = Window.partitionBy(key)
    before = of_key.orderBy(F.col("run").asc()).rowsBetween(_UNBOUNDED, -1)
    after = of_key.orderBy(F.col("run").desc()).rowsBetween(_UNBOUNDED, -1)
    runs = placed.where(F.col("_edge").isNotNull()).select(key, "_edge.*").withColumn(
        "_off", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = {f"_{side}_{c}": F.when(F.col("known")[k][side].isNotNull(), F.struct(
        (F.col("_off") + F.col("known")[k][side]["i"]).alias("i"), F.col("known")[k][side]["v"].alias("v")))
        for k, c in enumerate(cols) for side in ("first", "last")}
    edges = runs.select(key, "run", "_off", *[e.alias(n) for n, e in ends.items()]).select(
        "*", *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in cols],
        *[F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_after_{c}") for c in cols]).drop(key)
    # One struct, so that rows without a gap left don't unpack any of it.
    edges = materialize(edges.select("run", F.struct(*edges.drop("run").columns).alias("_near")), "run_edges")

    near = F.col("_near")
    at, filled = near["_off"] + F.col("_at"), {}
    for c in cols:
        first, last = near[f"_first_{c}"], near[f"_last_{c}"]
        p = F.when(last["i"] < at, last).otherwise(near[f"_before_{c}"])
        q = F.when(first["i"] > at, first).otherwise(near[f"_after_{c}"])
        between = p["v"] + (q["v"] - p["v"]) * (at - p["i"]) / (q["i"] - p["i"])
        value = F.when(F.col(c).isNotNull() | F.col("_run").isNull(), F.col(c)).when(
            p.isNotNull() & q.isNotNull(), between).when(p.isNotNull(), p["v"])
        filled[c] = value.when(q.isNotNull(), q["v"]) if direction == "both" else value
    return (placed.select(*df.columns, "_run", "_at").join(F.broadcast(edges), F.col("_run") == F.col("run"), "left")
            .withColumns(filled).select(*df.columns))


def fill_by_median(df: DataFrame, cols: list[str], district: str = "district", unit: str = "unit") -> DataFrame:
    """Fill nulls with the (district, unit) median, then the district median, then the overall one.

    Each level sees the values filled by the level before.  Rows are counted
    once per measure, district, unit and value; every level takes its medians
    from these counts, in which an earlier fill counts as often as it filled a
    null.  The table itself is joined once, at the end, to the medians of
    units and districts.
    """
    place = ["measure", district, unit]
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                                   for c in cols])).alias("m")
    counts = materialize(df.select(district, unit, measures).groupBy("m.measure", district, unit, "m.value").agg(
        F.count(F.lit(1)).alias("n")), "value_counts")
    known, gaps = counts.where(F.col("value").isNotNull()), counts.where(F.col("value").isNull()).drop("value")

    def medians(values: DataFrame, keys: list[str], name: str) -> DataFrame:
        found = quantiles(values.dropna(subset=keys), keys, F.col("value"), [0.5], ["value"], F.col("n"))
        return materialize(found.drop("n"), name)

    of_unit = medians(known, place, "unit_medians")
    tried = gaps.join(of_unit, on=place, how="left")
    known = known.unionByName(tried.where(F.col("value").isNotNull()))
    of_district = medians(known, place[:2], "district_medians")
    tried = tried.where(F.col("value").isNull()).drop("value").join(of_district, on=place[:2], how="left")
    overall = medians(known.unionByName(tried.where(F.col("value").isNotNull())), place[:1], "overall_medians")

    def wide(found: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return found.groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == c, F.col("value"))).alias(prefix + c) for c in cols])

    out = (df.join(wide(of_unit, [district, unit], "_u_"), on=[district, unit], how="left")
             .join(wide(of_district, [district], "_d_"), on=[district], how="left")
             .crossJoin(F.broadcast(wide(overall, [], "_g_"))))
    return out.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_u_{c}"), F.col(f"_d_{c}"), F.col(f"_g_{c}")) for c in cols
    }).select(*df.columns)
