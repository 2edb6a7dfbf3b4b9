"""Gap filling against straightforward pandas versions on seeded random series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicgrid.operators.impute import fill_by_median, interpolate_linear, interpolate_long_series, time_blocks


def _random_series(seed, n=600, keys=4, null_share=0.4):
    rng = np.random.default_rng(seed)
    df = pd.DataFrame({
        "k": rng.choice([f"s{i}" for i in range(keys)] + [None], n, p=[0.7 / keys] * keys + [0.3]),
        "ts": pd.Timestamp("2025-01-01") + pd.to_timedelta(rng.integers(0, 60 * 24 * 20, n), unit="min"),
        "rid": [f"r{i:05d}" for i in range(n)],
        "v": np.round(rng.normal(20, 5, n), 1),
    })
    df.loc[rng.random(n) < null_share, "v"] = np.nan
    df.loc[df.k == "s0", "v"] = np.nan  # one series with no known value
    return df


def _spark_frame(spark, pdf):
    rows = [(r.k, r.ts.to_pydatetime(), r.rid, None if pd.isna(r.v) else float(r.v)) for r in pdf.itertuples()]
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, rid string, v double")


def _expected(pdf, direction):
    keyed = pdf[pdf.k.notna()].sort_values(["k", "ts", "rid"])
    limit = "both" if direction == "both" else "forward"
    filled = keyed.groupby("k")["v"].transform(
        lambda s: s.interpolate(method="linear", limit_direction=limit, limit_area=None))
    if direction == "forward":
        # leading nulls stay null even though pandas would keep them anyway
        pass
    out = dict(zip(keyed.rid, filled))
    out.update({r: (None if pd.isna(v) else v) for r, v in zip(pdf[pdf.k.isna()].rid, pdf[pdf.k.isna()].v)})
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("direction", ["both", "forward"])
@pytest.mark.parametrize("block_hours", [None, 1, 24, "ranges"])
def test_interpolation_matches_pandas(spark, seed, direction, block_hours):
    pdf = _random_series(seed)
    if block_hours == "ranges":
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small rows would share one range
        got = interpolate_long_series(_spark_frame(spark, pdf), "k", ["ts", "rid"], ["v"], direction).toPandas()
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    else:
        block = None if block_hours is None else time_blocks("ts", block_hours)
        got = interpolate_linear(_spark_frame(spark, pdf), "k", ["ts", "rid"], ["v"], direction, block).toPandas()
    expected = _expected(pdf, direction)
    for rid, v in zip(got.rid, got.v):
        e = expected[rid]
        if e is None or (isinstance(e, float) and np.isnan(e)):
            assert v is None or np.isnan(v), rid
        else:
            assert v == pytest.approx(e, abs=1e-9), rid


def test_long_series_are_filled_across_small_batches(spark):
    pdf = _random_series(5, null_share=0.8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    long = interpolate_long_series(_spark_frame(spark, pdf), "k", ["ts", "rid"], ["v"])
    got = {r.rid: r.v for r in long.collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == pytest.approx({r.rid: r.v for r in interpolate_linear(
        _spark_frame(spark, pdf), "k", ["ts", "rid"], ["v"]).collect()}, abs=1e-9)
    # One sort of the rows, and no window that holds them: only block edges meet again.
    assert "Window" not in long._jdf.queryExecution().executedPlan().toString()


def test_long_series_are_not_shuffled_again_for_gaps_between_batches(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        long = interpolate_long_series(_spark_frame(spark, _random_series(6)), "k", ["ts", "rid"], ["v"])
        assert "Exchange hashpartitioning" not in long._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_interpolation_keeps_every_row_and_null_keys(spark):
    pdf = _random_series(7)
    got = interpolate_linear(_spark_frame(spark, pdf), "k", ["ts", "rid"], ["v"], "both", time_blocks("ts", 1))
    assert got.count() == len(pdf)
    nulls = got.where(F.col("k").isNull()).toPandas().set_index("rid")["v"]
    src = pdf[pdf.k.isna()].set_index("rid")["v"]
    pd.testing.assert_series_equal(nulls.sort_index(), src.sort_index(), check_names=False)


def test_interpolation_by_position_not_time(spark):
    rows = [("a", f"2025-01-01 0{h}:00:00", f"r{h}", v) for h, v in [(0, 0.0), (1, None), (9, 30.0)]]
    df = spark.createDataFrame(rows, "k string, t string, rid string, v double").withColumn("ts", F.to_timestamp_ntz("t"))
    got = {r.rid: r.v for r in interpolate_linear(df, "k", ["ts", "rid"], ["v"]).collect()}
    assert got["r1"] == 15.0


def _median_expected(pdf, cols):
    q = pdf.copy()
    keyed = q.district.notna() & q.unit.notna()
    for c in cols:
        unit_med = q[keyed].groupby(["district", "unit"])[c].transform("median")
        q.loc[keyed, c] = q.loc[keyed, c].fillna(unit_med)
        has_d = q.district.notna()
        dist_med = q[has_d].groupby("district")[c].transform("median")
        q.loc[has_d, c] = q.loc[has_d, c].fillna(dist_med)
        q[c] = q[c].fillna(q[c].median())
    return q


@pytest.mark.parametrize("seed", [11, 12])
def test_median_fill_matches_pandas(spark, seed):
    rng = np.random.default_rng(seed)
    n = 500
    pdf = pd.DataFrame({
        "rid": [f"r{i}" for i in range(n)],
        "district": rng.choice(["d1", "d2", "d3", None], n),
        "unit": rng.choice(["u1", "u2", "u3", "u4", None], n),
        "a": np.round(rng.normal(10, 3, n), 1),
        "b": np.round(rng.normal(50, 9, n), 1),
    })
    pdf.loc[rng.random(n) < 0.5, "a"] = np.nan
    pdf.loc[(pdf.district == "d1") & (pdf.unit == "u1"), "b"] = np.nan
    pdf.loc[rng.random(n) < 0.3, "b"] = np.nan
    rows = [(r.rid, r.district, r.unit, None if pd.isna(r.a) else r.a, None if pd.isna(r.b) else r.b) for r in pdf.itertuples()]
    df = spark.createDataFrame(rows, "rid string, district string, unit string, a double, b double")
    got = fill_by_median(df, ["a", "b"], "district", "unit").toPandas().set_index("rid").sort_index()
    exp = _median_expected(pdf, ["a", "b"]).set_index("rid").sort_index()
    for c in ("a", "b"):
        np.testing.assert_allclose(got[c].astype(float), exp[c].astype(float), atol=1e-9)


def test_median_fill_all_null_measure_stays_null(spark):
    df = spark.createDataFrame([("r1", "d", "u", None), ("r2", None, None, None)], "rid string, district string, unit string, a double")
    assert [r.a for r in fill_by_median(df, ["a"]).collect()] == [None, None]
