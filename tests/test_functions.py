"""Scalar expressions on hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicgrid.functions import scoring as fs
from civicgrid.functions.text import extract_first, first_number, is_valid_district, romanised_key, to_number, widen_code
from civicgrid.functions.time import calendar_columns, parse_sensor_time, season, stamp_month, stamp_to_time
from civicgrid import rules


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2025-03-17_17:19:11", dt.datetime(2025, 3, 17, 17, 19, 11)),
    ("2025-03-17 17:19:11", dt.datetime(2025, 3, 17, 17, 19, 11)),
    ("2025-02-30_01:00:00", None),
    ("00000000_000000", None),
    ("", None),
    ("N/A", None),
    (None, None),
    ("2025-3-7_01:02:03", None),
])
def test_parse_sensor_time(spark, text, expected):
    assert one(spark, parse_sensor_time("v"), text) == expected


@pytest.mark.parametrize("stamp,expected,month", [
    ("2025010124", dt.datetime(2025, 1, 2, 0, 0), 1),
    ("2025123124", dt.datetime(2026, 1, 1, 0, 0), 12),
    ("2025010101", dt.datetime(2025, 1, 1, 1, 0), 1),
    ("2025010100", None, 1),
    ("2025010125", None, 1),
    ("2025023001", None, 2),
    ("202501010", None, 1),
    ("abcdefghij", None, None),
])
def test_stamps(spark, stamp, expected, month):
    assert one(spark, stamp_to_time("v"), stamp) == expected
    assert one(spark, stamp_month("v"), stamp) == month


@pytest.mark.parametrize("text,expected", [
    ("12", 12.0), (" 3.5 ", 3.5), ("-", None), ("", None), ("NaN", None), ("점검중", None), (None, None),
    ("1e5", None), (".5", 0.5), ("Infinity", None),
])
def test_to_number(spark, text, expected):
    assert one(spark, to_number("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1,234.5㎡", 1.0), ("약 3,200 ㎡", 3.0), ("12000", 12000.0), ("미상", None), (None, None),
    ("1702.6(조성 1021.6)", 1702.6), ("1.2.3", None),
])
def test_first_number(spark, text, expected):
    assert one(spark, first_number("v"), text) == expected


def test_lot_address_unit(spark):
    pattern = rules.PATTERNS.unit_from_lot
    assert one(spark, extract_first("v", pattern), "서울특별시 성동구 성수동2가 1") == "성수동2가"
    assert one(spark, extract_first("v", pattern), "서울특별시 종로구 종로1가 1") is None
    # made-up address with an ideographic space between district and unit
    assert one(spark, extract_first("v", pattern), "서울특별시 성동구　행당동 1") == "행당동"


@pytest.mark.parametrize("name,valid", [
    ("빛리구", True), (" 빛리구 ", True), ("서울특별시 온달구", False), ("가나다라마구", False), ("구", False),
    (None, False), ("Nama-gu", False),
])
def test_valid_district(spark, name, valid):
    assert one(spark, is_valid_district("v"), name) is valid


def test_romanised_key_equates_variants(spark):
    keys = {one(spark, romanised_key("v"), n) for n in ("Sae-sol2(i)-dong", "Saesol2-dong", "saesol2(i)dong", " SAESOL2-Dong")}
    assert keys == {"saesol2dong"}


def test_widen_code_is_idempotent(spark):
    assert one(spark, widen_code("v"), 11020510, "v long") == 1102051000
    assert one(spark, widen_code("v"), 1102051000, "v long") == 1102051000


def test_heat_index_branches(spark):
    df = spark.createDataFrame([(20.0, None), (30.0, 50.0), (None, 50.0), (27.0, None)], "t double, h double")
    got = [r["hi"] for r in df.select(fs.heat_index("t", "h").alias("hi")).collect()]
    assert got[0] == 20.0
    assert got[1] == pytest.approx(31.05, abs=0.1)
    assert got[2] is None and got[3] is None


def test_exposure_example(spark):
    df = spark.createDataFrame([(36.0, 101.0, -1.0, -1.0, 19.0, 71.0)],
                               "pm25 double, pm10 double, heat_index_avg double, temp_avg double, humidity_avg double, noise_avg double")
    assert df.select(fs.exposure().alias("e")).first()["e"] == pytest.approx(1.55)


def test_exposure_null_adds_nothing(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None)],
                               "pm25 double, pm10 double, heat_index_avg double, temp_avg double, humidity_avg double, noise_avg double")
    assert df.select(fs.exposure().alias("e")).first()["e"] == 0.0


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (150.0,), (None,), (42.0,)], "v double")
    assert [r[0] for r in df.select(fs.clip("v", 0.0, 100.0)).collect()] == [0.0, 100.0, None, 42.0]


def test_nonzero_mean_example(spark):
    df = spark.createDataFrame([(70, 0, 75, 0, 0), (0, 0, 0, 0, 0), (1, 2, 0, 0, 0)], "a int, b int, c int, d int, e int")
    got = [r[0] for r in df.select(fs.nonzero_mean([F.col(c) for c in "abcde"])).collect()]
    assert got == [72, 0, 2]


def test_calendar_and_season(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 16, 7, 0),)], "ts timestamp_ntz")  # a Sunday
    row = df.select(*[c.alias(n) for n, c in calendar_columns("ts").items()], season(F.lit(12)).alias("s")).first()
    assert (row["weekday"], row["is_weekend"], row["hour"], row["day"]) == (6, 1, 7, 16)
    assert row["s"] == rules.SEASON_WINTER


def test_seasonal_ceiling(spark):
    months = spark.createDataFrame([(1,), (7,), (4,)], "m int")
    assert [r[0] for r in months.select(fs.seasonal_ceiling("m")).collect()] == [30.0, 40.0, 35.0]


def test_normalize_name(spark):
    from civicgrid.functions.text import normalize_name
    expr = normalize_name("v", [("Sin-gil", "Singil"), ("Singil 1", "Singil1")])
    assert one(spark, expr, "Sin-gil1(il)-dong") == "Singil1(il)-dong"
    assert one(spark, normalize_name("v"), "Chang5-dong") == "Chang 5-dong"
