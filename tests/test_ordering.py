import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicgrid.operators.ordering import in_ranges, number_rows, page, quantiles, values_at


def test_rows_are_numbered_in_order_and_pages_follow_each_other(spark):
    draw = random.Random(2)
    rows = [(draw.choice([None, "a", "B", "é"]), i, "kept") for i in range(2000)]
    table = spark.createDataFrame(rows, "serial string, n int, __rows string").repartition(7)
    numbered = number_rows(table, [F.col("serial").asc_nulls_last(), "n"], "at")
    expected = sorted(rows, key=lambda r: (r[0] is None, (r[0] or "").encode(), r[1]))
    got = sorted(numbered.collect(), key=lambda r: r["at"])
    assert [tuple(r) for r in got] == [(*r, i) for i, r in enumerate(expected, 1)]
    assert [r.n for r in page(numbered, 3, 50, "at").collect()] == [r[1] for r in expected[100:150]]
    assert number_rows(table.where("false"), ["n"]).count() == 0


def test_quantiles_of_groups_match_numpy(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["hot"] * 8 + ["cold", None]), draw.choice([None, -0.0, draw.gauss(0, 1e6), 3.5]), draw.randint(0, 3))
            for _ in range(3000)] + [("one", 7.0, 1), ("none", None, 1)]
    table = spark.createDataFrame(rows, "place string, v double, times int").repartition(5)
    probs, names = [0.0, 0.25, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"]
    for weight in (None, F.col("times")):
        values = {}
        for place, v, times in rows:
            if v is not None:
                values.setdefault(place, []).extend([v] * (1 if weight is None else times))
        got = {r.place: r for r in quantiles(table, ["place"], F.col("v"), probs, names, weight).collect()}
        assert got.keys() == values.keys()
        for place, row in got.items():
            assert row.n == len(values[place])
            assert [row[n] for n in names] == pytest.approx(np.quantile(values[place], probs))
    everything = quantiles(table, [], F.col("v"), [0.5], ["middle"]).collect()
    assert [r.middle for r in everything] == pytest.approx([np.median([v for _, v, _ in rows if v is not None])])
    assert quantiles(table.where("false"), ["place"], F.col("v"), [0.5], ["middle"]).count() == 0


def test_positions_outside_a_group_find_nothing(spark):
    table = spark.createDataFrame([("a", 3), ("a", 1), ("b", 9)], "k string, v int")
    got = values_at(table, ["k"], F.struct("v"), lambda n: F.array(F.lit(-1), F.lit(1), F.lit(0), n))
    assert {r.k: [v.v for v in r.found] for r in got.collect()} == {"a": [3, 1], "b": [9]}


def test_a_large_group_is_spread_over_ranges_of_like_size(spark):
    table = spark.range(80_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("k"), "id")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_ranges(table, ["k", "id"], "part").groupBy("part").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(sizes) == 8 and max(sizes) < 2 * 80_000 / 8
