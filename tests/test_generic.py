"""Generic operators on small rows with nulls and repeats."""

import pytest

from civicgrid.operators import generic as G


def test_filters_keep_nulls_for_not_equals(spark):
    df = spark.createDataFrame([("a", 2023), ("b", None), ("c", 2024), (None, 2025)], "name string, year int")
    got = G.filter_rows(df, not_equals={"year": 2023}, contains={"name": "b"}).collect()
    assert [tuple(r) for r in got] == [("b", None)]


def test_project_and_defaults(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, g int, c string")
    out = G.fill_defaults(G.project(df, keep=["a", "g", "missing"], rename={"a": "score"}), {"g": 3})
    assert out.columns == ["score", "g"] and tuple(out.first()) == (1, 3)


def test_patch_lookup_aliases(spark):
    df = spark.createDataFrame([("k1", "Yongsan 2-dong"), ("k2", "Other")], "code string, name string")
    patched = G.patch_values(df, "code", {"k2": {"name": "Fixed"}})
    assert [r.name for r in patched.orderBy("code").collect()] == ["Yongsan 2-dong", "Fixed"]
    aliased = G.replace_aliases(df, "name", {"Yongsan 2-dong": "Yongsan2ga-dong"})
    assert [r.name for r in aliased.orderBy("code").collect()] == ["Yongsan2ga-dong", "Other"]
    looked = G.map_lookup(df, "name", {"Other": "기타"}, "kor")
    assert [r.kor for r in looked.orderBy("code").collect()] == [None, "기타"]


def test_merge_outer_append_sort(spark):
    a = spark.createDataFrame([("d1", 1)], "district string, x int")
    b = spark.createDataFrame([("d2", 2)], "district string, y int")
    merged = G.merge_outer({"a": a, "b": b}, ["district"])
    assert merged.count() == 2
    appended = G.append(a, b)
    assert set(appended.columns) == {"district", "x", "y"} and appended.count() == 2
    rows = spark.createDataFrame([(3,), (None,), (1,), (2,)], "v int")
    assert [r.v for r in G.sort_rows(rows, ["v"]).collect()] == [1, 2, 3, None]
    assert [r.v for r in G.sort_rows(rows, ["v"], limit=2, tail=True).collect()] == [3, None]


def test_outer_merge_equals_chained_joins_in_any_order(spark):
    a = spark.createDataFrame([("x", 1), ("y", None), (None, 3)], "k string, a int")
    b = spark.createDataFrame([("y", "b"), ("z", "c")], "k string, b string")
    c = spark.createDataFrame([("x", 0.5), (None, 1.5)], "k string, c double")
    expected = {("x", 1, None, 0.5, ("b",)), ("y", None, "b", None, ("c",)), ("z", None, "c", None, ("a", "c")),
                (None, 3, None, 1.5, ("b",))}
    for frames in ({"a": a, "b": b, "c": c}, {"c": c, "b": b, "a": a}):
        rows = G.merge_outer(frames, ["k"], "lacking").collect()
        assert {(r.k, r.a, r.b, r.c, tuple(sorted(r.lacking))) for r in rows} == expected and len(rows) == 4
    with pytest.raises(ValueError):
        G.merge_outer({"a": a, "again": a}, ["k"])


def test_repeated_keys_of_a_lookup_repeat_no_row(spark):
    df = spark.createDataFrame([("k",), ("other",), (None,)], "code string")
    names = spark.createDataFrame([("k", "a"), ("k", "b"), (None, "c")], "key string, value string")
    assert {tuple(r) for r in G.map_lookup(df, "code", names, "name").collect()} == {("k", "b"), ("other", None), (None, None)}


def test_counts_and_sums(spark):
    df = spark.createDataFrame([("d", None), ("d", None), ("e", 2.0)], "district string, area double")
    sums = {r.district: r.area for r in G.sum_by(df, ["district"], "area").collect()}
    assert sums == {"d": 0.0, "e": 2.0}
    card = G.cardinality(df, ["district", "area"]).first()
    assert (card.rows, card.district_distinct, card.area_distinct) == (3, 2, 1)
