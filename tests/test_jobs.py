"""Whole jobs without a reference statement: invariants on clean and dirty tables."""

import os

import pytest
from pyspark.sql import functions as F
from civicgrid.operators import regions
from civicgrid.plans import monthly_risk, sensors
from civicgrid.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_panel_keys_and_sources(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    panel = monthly_risk.monthly_risk_panel(spark, data)
    assert panel.groupBy("unit_code", "year", "month").count().where("count > 1").count() == 0
    observed = monthly_risk.split_retired_units(spark, data)
    obs = panel.where(F.col("source") == "observed")
    keys = ["unit_code", "year", "month"]
    assert sorted(map(tuple, obs.select(keys).collect())) == sorted(map(tuple, observed.select(keys).collect()))
    imputed_units = panel.where(F.col("source") == "imputed").select("unit_code").distinct()
    assert imputed_units.join(observed.select("unit_code").distinct(), "unit_code").count() == 0
    assert panel.where((F.col("safety") != 100 - F.col("score_int"))).count() == 0


def test_imputed_rows_graded_after_rounding(spark, sf001):
    i = monthly_risk.PanelInputs.load(spark, sf001)
    cuts = monthly_risk.scored_panel(i).cuts.first()
    rows = monthly_risk.score_imputed(i).where("score IS NOT NULL").collect()
    assert rows
    for r in rows:
        assert r.score_int == round(r.score) or abs(r.score - round(r.score)) == 0.5
        v = float(r.score_int)
        expected = 1 if v <= cuts.q20 else 2 if v <= cuts.q40 else 3 if v <= cuts.q60 else 4 if v <= cuts.q80 else 5
        assert r.grade == expected


def test_panel_season_and_successors(spark, tiny):
    successors = spark.read.parquet(f"{tiny}/unit_successors.parquet")
    panel = monthly_risk.monthly_risk_panel(spark, tiny, successors=successors)
    assert panel.where("season is null").count() == 0
    assert panel.join(successors, panel["unit_code"] == successors["retired_code"], "left_semi").count() == 0
    assert panel.groupBy("unit_code", "year", "month").count().where("count > 1").count() == 0


def test_panel_repairs_units_by_default(spark, tiny):
    successors = {r.successor_code: r for r in read_table(spark, tiny, "unit_successors").collect()}
    registry = {r.unit_code: r for r in read_table(spark, tiny, "unit_registry").collect()}
    expected = {c for c, r in successors.items() if r.retired_code in registry}
    patched = min(expected)
    resolved = monthly_risk.resolve_reading_units(spark, tiny).where("unit_code is not null").orderBy("unit_code", "unit_en").first()
    other = next(r for c, r in sorted(registry.items()) if r.district == resolved.district and c != resolved.unit_code)
    panel = monthly_risk.monthly_risk_panel(spark, tiny, aliases={resolved.unit_en: other.unit_en},
                                            patches={patched: {"unit": "renamed"}})
    units = {r.unit_code: r for r in panel.groupBy("unit_code").agg(
        F.min("unit").alias("unit"), F.collect_set("source").alias("sources")).collect()}
    assert expected <= set(units)
    assert not {r.retired_code for r in successors.values()} & set(units)
    assert all(units[c].unit == ("renamed" if c == patched else successors[c].successor_unit) for c in expected)
    assert units[other.unit_code].sources == ["observed"] and units[resolved.unit_code].sources == ["imputed"]


def test_health_layer_is_a_delivery_the_score_table_loads(spark, tiny, scratch):
    from civicgrid.plans.score_layers import ScoreStore
    layer = monthly_risk.health_layer(spark, tiny)
    store = ScoreStore(spark, f"{scratch}/scores")
    store.load(monthly_risk.health_delivery(layer))
    assert store.read().where("layer = 'health'").count() == layer.count() > 0


def test_every_name_gets_the_nearest_unit(spark):
    registry = spark.createDataFrame(
        [(2, "나구", "Na-gu", "가동", "Gaonnarae-dong"), (1, "가구", "Ga-gu", "가동", "Gaonnarae-dong"), (3, "가구", "Ga-gu", "다동", None),
         (4, "가구", "Ga-gu", "라동", "Ra")], "unit_code long, district string, district_en string, unit string, unit_en string")
    pairs = spark.createDataFrame([("Na-gu", "Gaonarae-dong"), ("?", "gaonnaraedon"), ("Ga-gu", "(x)"), ("Ga-gu", "y" * 60)],
                                  "district_en string, unit_en string")
    found = {r.unit_en: (r.unit_code, r.distance) for r in regions.suggest_units(pairs, registry).collect()}
    assert found == {"Gaonarae-dong": (2, 1), "gaonnaraedon": (1, 1), "(x)": (4, 2), "y" * 60: (1, 60)}
    assert regions.suggest_units(pairs.where("false"), registry).count() == 0
