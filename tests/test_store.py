"""Score table: idempotent loads, upsert rules, deletes and lookup examples."""

import pytest
from pyspark.sql import functions as F

from civicgrid.operators import lookup
from civicgrid.operators import store as S
from civicgrid.plans import score_layers
from civicgrid.sources.tables import read_table

LS = ("record_no long, batch_id long, layer string, unit_code long, unit string, district string, "
      "year int, month int, score double, grade int")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*S.COLUMNS).collect())


def test_loading_twice_equals_loading_once(spark, tiny, scratch):
    store = score_layers.ScoreStore(spark, scratch)
    scores = read_table(spark, tiny, "layer_scores")
    annual = read_table(spark, tiny, "safety_annual")
    store.load(scores, annual)
    once = _rows(store.read())
    store.load(scores, annual)
    assert _rows(store.read()) == once
    assert len(store.table.committed()) == 2


def test_replayed_micro_batch_is_skipped(spark, tiny, scratch):
    store = score_layers.ScoreStore(spark, scratch)
    scores = read_table(spark, tiny, "layer_scores")
    assert store.load(scores, batch_id=0) is True
    assert store.load(scores, batch_id=0) is False


def test_long_stream_rewrites_the_table_rarely(spark, scratch):
    store = score_layers.ScoreStore(spark, scratch)
    rows = [(20 - i, i, "health", 1102051000, f"name {i}", "d", 2025, 1 + i % 2, float(i), 1) for i in range(5)]
    rows.append((50, 5, "expenses", 1102051000, None, None, 2025, 1, 7.0, 2))
    for i, row in enumerate(rows):
        assert store.load(spark.createDataFrame([row], LS), batch_id=i)
    assert store.load(spark.createDataFrame(rows[-1:], LS), batch_id=5) is False
    assert len(store.table.committed()) == 3  # after 1, 2 and 4 of the 6 batches
    whole = score_layers.ScoreStore(spark, f"{scratch}/whole")
    whole.load(spark.createDataFrame(rows, LS))
    expected = {tuple(r) for r in whole.read().collect()}
    assert {tuple(r) for r in store.read().collect()} == expected and len(expected) == 3
    store.load(spark.createDataFrame([(60, 6, "hvac", 1, "u", "d", 2025, 1, 1.0, 1)], LS))
    assert store.table.read().count() == 4  # a plain load stores the open changes too


def test_upsert_rules(spark, scratch):
    store = score_layers.ScoreStore(spark, scratch)
    first = spark.createDataFrame([
        (1, 0, "health", 11020510, "가1동", "가구", 2025, 1, 70.9, None),   # 8-digit code, truncated score, default grade
        (2, 0, "expenses", 1102051000, None, None, 2025, 1, 26.5, 2),       # names from health, half to even
        (3, 0, "stress", 1102051000, "x", "y", 2025, 1, 1.0, 1),            # unknown layer: rejected
        (4, 0, "comfort", 1102051000, "가1동", "가구", 2025, 1, None, 4),     # null score gives 0
    ], LS)
    store.load(first)
    got = {(r.layer, r.year, r.month): r for r in store.read().collect()}
    assert set(got) == {("health", 2025, 1), ("expenses", 2025, 1), ("comfort", 2025, 1)}
    assert got[("health", 2025, 1)].unit_code == 1102051000
    assert (got[("health", 2025, 1)].score, got[("health", 2025, 1)].grade) == (70, 3)
    assert (got[("expenses", 2025, 1)].unit, got[("expenses", 2025, 1)].score) == ("가1동", 26)
    assert got[("comfort", 2025, 1)].score == 0
    later = spark.createDataFrame([
        (0, 1, "health", 1102051000, "옛이름", "가구", 2025, 1, 10.0, 1),   # older record: loses to record 1
        (9, 1, "comfort", 1102051000, "가1동", "가구", 2025, 1, 55.0, 2),    # newer record: wins
    ], LS)
    store.load(later)
    got = {(r.layer, r.year, r.month): r for r in store.read().collect()}
    assert got[("health", 2025, 1)].score == 70
    assert got[("comfort", 2025, 1)].score == 55
    # the lowest-numbered health row now names the expenses row
    assert got[("expenses", 2025, 1)].unit == "옛이름"


def test_delete_twice_removes_nothing_more(spark, tiny, scratch):
    first = {r.layer: r for r in score_layers.delete_scores(spark, tiny, out_root=scratch).collect()}
    assert first["hvac"].remaining == 0
    assert first["health"].deleted > 0
    before = score_layers.ScoreStore(spark, scratch).table.read()
    registry = read_table(spark, tiny, "unit_registry")
    prefix = registry.select(F.min(F.substring(F.col("unit_code").cast("string"), 1, 5))).first()[0]
    codes = registry.where(F.substring(F.col("unit_code").cast("string"), 1, 5) == prefix)
    again = S.delete_rows(before, codes, "health", ("hvac",))
    assert again.count() == before.count()


def test_unknown_layer_is_rejected(spark, tiny):
    with pytest.raises(ValueError):
        score_layers.read_layer_scores(spark, tiny, "stress")
    assert score_layers.read_layer_scores(spark, tiny, "hvac").where(F.col("layer") != "hvac").count() == 0


def _table(spark, rows):
    return spark.createDataFrame(rows, "layer string, unit_code long, unit string, district string, "
                                       "year int, month int, score int, grade int")


def test_layer_trend_example(spark):
    t = _table(spark, [("comfort", 1, "u", "d", 2026, 4, 60, 2)])
    row = lookup.layer_trend(t, "comfort", 2026, 5).first()
    assert len(row.score_trend) == 17 and row.score_trend[-2:] == [60, 0] and row.recent_trend == 2


def test_overall_snapshot_example(spark):
    t = _table(spark, [("health", 1, "u", "d", 2026, 4, 70, 2), ("comfort", 1, "u", "d", 2026, 4, 0, 3),
                       ("expenses", 1, "", "", 2026, 4, 75, 2), ("comfort", 2, "v", "d", 2026, 4, 80, 1)])
    rows = lookup.overall_snapshot(t, 2026, 4).collect()
    assert [(r.code, r.score, r.grade) for r in rows] == [("1", 72, 0)]


def test_unit_detail_names_follow_layer_priority(spark):
    t = _table(spark, [("expenses", 1, "e", "de", 2026, 4, 10, 2), ("comfort", 1, "c", "dc", 2026, 4, 20, 2),
                       ("health", 1, "", "", 2026, 4, 30, 2)])
    row = lookup.unit_detail(t, 2026, 4).first()
    assert (row.unit, row.district, row.health, row.comfort, row.expenses) == ("c", "dc", 30, 20, 10)


def test_month_out_of_range(spark):
    with pytest.raises(ValueError):
        lookup.layer_snapshot(_table(spark, []), "health", 2026, 13)


def test_expand_safety_rounds_half_to_even(spark):
    annual = spark.createDataFrame([("가구 ", 26.5, 1, 27.5, None)],
                                   "district string, score_2017 double, grade_2017 int, score_2018 double, grade_2018 int")
    units = spark.createDataFrame([(1, "u", "가구"), (2, "w", "나구")], "unit_code long, unit string, district string")
    got = {(r.unit_code, r.year): (r.score, r.grade) for r in S.expand_to_units(S.safety_long_form(annual), units, (2017, 2018)).collect()}
    assert got == {(1, 2017): (26, 1), (1, 2018): (28, 3), (2, 2017): (0, 3), (2, 2018): (0, 3)}


def test_a_corrected_row_with_the_same_record_number_wins(spark):
    from civicgrid.operators import store
    columns = "layer string, unit_code long, unit string, district string, year int, month int, score int, grade int"
    rows = [[("safety", 1, "u", "d", 2020, 1, score, 3, 7)] for score in (90, 10)]
    stored, corrected = (spark.createDataFrame(r, f"{columns}, {store.VERSION} long") for r in rows)
    for parts in (1, 3):
        assert [r.score for r in store.merge(stored.repartition(parts), corrected).collect()] == [10]


def test_delivery_report_adds_up(spark, sf001):
    from civicgrid.plans.score_layers import load_score_layers, score_delivery_report
    report = score_delivery_report(spark, sf001)
    assert report.where("received <> inserted + changed + unchanged + rejected").count() == 0
    held = {r["layer"]: r["count"] for r in load_score_layers(spark, sf001).groupBy("layer").count().collect()}
    sums = report.groupBy("layer").sum("inserted", "current", "rejected").collect()
    assert {"health", "comfort", "expenses", "hvac"} <= {r["layer"] for r in sums}
    for r in sums:
        expected = 0 if r["sum(rejected)"] else held[r["layer"]]
        assert r["sum(inserted)"] == r["sum(current)"] == expected
