"""Monthly score examples, stratified split, forest quality and approximate results."""

import pytest
from pyspark.sql import functions as F

from civicgrid import rules
from civicgrid.operators import ml, scoring
from civicgrid.operators.stats import histogram
from civicgrid.plans import monthly_risk, sensors, static_risk


def test_quintile_cut_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "score double")
    row = scoring.fit_cuts(df, "score", rules.QUINTILE_PROBS, scoring.QUINTILE_NAMES).first()
    assert [row.q20, row.q40, row.q60, row.q80] == pytest.approx([1.6, 2.4, 3.6, 5.6])


def test_grades_at_cuts(spark):
    df = spark.createDataFrame([(1.6, 1.6), (1.7, 1.6), (None, 1.6)], "v double, c double")
    up = [r[0] for r in df.select(scoring.grade_below(F.col("v"), ["c"])).collect()]
    down = [r[0] for r in df.select(scoring.grade_at_or_below(F.col("v"), ["c"])).collect()]
    assert up == [1, 1, None] and down == [1, 2, None]


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "risk double")
    rows = histogram(df, "risk", 30).orderBy("bin").collect()
    assert len(rows) == 30 and rows[0].rows == 2 and sum(r.rows for r in rows) == 2


def test_safety_example(spark):
    df = spark.createDataFrame([(1, 2025, 1, 30, 2), (2, 2025, 1, None, None)],
                               "unit_code long, year int, month int, score_int int, grade int")
    assert [(r.safety, r.grade) for r in monthly_risk.safety_rows(df).collect()] == [(70, 2), (None, None)]


def test_panel_keys_unique_and_scores_in_range(spark, sf001):
    scores = monthly_risk.monthly_scores(spark, sf001)
    assert scores.groupBy("unit_code", "year", "month").count().where("count > 1").count() == 0
    assert scores.where((F.col("score") < 0) | (F.col("score") > 100)).count() == 0
    assert scores.where(F.col("year") == 2023).count() == 0


def test_stratified_split_sizes_and_repeatability(spark, sf001):
    a = static_risk.stratified_grade_split(spark, sf001)
    b = static_risk.stratified_grade_split(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for row in a.groupBy("grade").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        expected = row.n // 5
        if row.n >= 5 and expected < 1:
            expected = 1
        assert row.t == expected


def test_split_does_not_depend_on_partitioning(spark, sf001):
    grades = static_risk.static_risk_grades(spark, sf001)
    a = ml.stratified_split(grades.repartition(1), "grade", ["district", "unit"])
    b = ml.stratified_split(grades.repartition(7), "grade", ["district", "unit"])
    assert sorted(map(tuple, a.select("district", "unit", "split").collect())) == \
        sorted(map(tuple, b.select("district", "unit", "split").collect()))


def test_forest_quality_report_and_importances(spark, sf001, scratch):
    forest = static_risk.GradeForest(spark, sf001, out_root=scratch)
    test = forest.test_predictions()
    train = forest.rows.where(F.col("split") == "train")
    majority = train.groupBy("grade").count().orderBy(F.desc("count")).first()["grade"]
    n = test.count()
    accuracy = test.where(F.col("grade") == F.col("prediction")).count() / n
    baseline = test.where(F.col("grade") == majority).count() / n
    assert accuracy >= baseline
    report = {r.label: r for r in ml.classification_report(test).collect()}
    assert report["accuracy"].precision == pytest.approx(accuracy)
    assert report["weighted"].support == n
    imp = ml.feature_importances(forest.model, static_risk.SCALED_FEATURES).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r.rank for r in imp) == list(range(1, 7))


def test_classification_report_rule_based(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)], "grade int, prediction int")
    rep = {r.label: r for r in ml.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(2 / 4) and rep["1"].recall == pytest.approx(1.0)
    assert rep["2"].precision == 0.0 and rep["2"].f1 == 0.0 and rep["2"].support == 1
    assert rep["accuracy"].precision == pytest.approx(3 / 5)
    assert rep["macro"].recall == pytest.approx((0.5 + 1.0 + 0.0) / 3)


def test_approx_quintiles_within_rank_error(spark, sf001):
    approx = monthly_risk.approx_quintile_cuts(spark, sf001).first()
    values = sorted(r.score for r in monthly_risk.monthly_scores(spark, sf001).where("score IS NOT NULL").collect())
    n = len(values)
    import math
    for p, v in zip((0.2, 0.4, 0.6, 0.8), approx):
        lo = values[min(max(math.floor((p - 0.01) * n), 1), n) - 1]
        hi = values[min(max(math.ceil((p + 0.01) * n), 1), n) - 1]
        assert lo <= v <= hi
    assert list(approx) == sorted(approx)


def test_approx_distinct_sensors_within_five_percent(spark, sf001):
    approx = sensors.approx_distinct_sensors(spark, sf001)
    readings = sensors._readings(spark, sf001).where("serial IS NOT NULL AND district IS NOT NULL")
    exact = readings.groupBy("district", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count_distinct("serial").alias("exact"), F.count("*").alias("n"))
    joined = approx.join(exact, ["district", "year", "month"]).collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert abs(r.sensors - r.exact) <= 0.05 * r.exact and r.readings == r.n


def test_approx_noise_quantiles_within_rank_error(spark, sf001):
    import math
    got = sensors.approx_district_noise_quantiles(spark, sf001).collect()
    readings = sensors._readings(spark, sf001).where("district IS NOT NULL AND noise_mean BETWEEN 0 AND 120")
    groups = {}
    for r in readings.select("district", F.year("ts").alias("y"), F.month("ts").alias("m"), "noise_mean").collect():
        groups.setdefault((r.district, r.y, r.m), []).append(r.noise_mean)
    for r in got:
        vals = sorted(groups[(r.district, r.year, r.month)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n + 1e-9


def test_split_units_copies_rows_per_successor(spark):
    from civicgrid.operators.panel import split_units
    panel = spark.createDataFrame([(1, "old", 2025, 1, 10.0), (2, "keep", 2025, 1, 20.0)],
                                  "unit_code long, unit string, year int, month int, temp_avg double")
    successors = spark.createDataFrame([(1, 11, "new-a"), (1, 12, "new-b")],
                                       "retired_code long, successor_code long, successor_unit string")
    got = sorted(tuple(r) for r in split_units(panel, successors).collect())
    assert got == [(2, "keep", 2025, 1, 20.0), (11, "new-a", 2025, 1, 10.0), (12, "new-b", 2025, 1, 10.0)]
