"""Sensor log jobs: typed ingest, cleaning steps, profiles and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicgrid import rules
from civicgrid.functions.time import calendar_columns
from civicgrid.operators import cleaning, impute, stats
from civicgrid.operators.ordering import number_rows, quantiles
from civicgrid.session import job_dir, materialize
from civicgrid.sources import sensor
from civicgrid.sources.tables import read_table
from civicgrid.sources.versioned import VersionedTable


def _readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Typed readings with only ``columns`` (all when none are named) scanned and kept."""
    return sensor.sensor_readings(read_table(spark, data_dir, "sensor_log"), tuple(columns) if columns else None)


def ingest_sensor_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the typed reading table and its quarantine; return the written readings."""
    root = out_root or job_dir(spark, "sensor_readings")
    raw = read_table(spark, data_dir, "sensor_log")
    readings_path, _ = sensor.write_sensor_readings(raw, f"{root}/readings", f"{root}/quarantine")
    return spark.read.parquet(readings_path)


def ordered_readings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the typed readings in order of sensor, time and record, numbered, and return them.

    Rows lie in the files in this order, so ``ordering.page`` opens only the files that hold a page.
    """
    root = out_root or job_dir(spark, "ordered_readings")
    readings = _readings(spark, data_dir, "record_no", "serial", "ts", "district", "unit")
    numbered = number_rows(readings, [F.col("serial").asc_nulls_last(), "ts", "record_no"])
    path = VersionedTable(spark, f"{root}/readings").write(numbered.select("row_no", *readings.columns))
    return spark.read.parquet(path)


def sensor_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_profile(read_table(spark, data_dir, "sensor_log"))


def sparse_sensor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sparse_columns(read_table(spark, data_dir, "sensor_log"), rules.SPARSE_NULL_RATIO)


def null_out_of_range_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = list(rules.SENSOR_VALID_RANGES)
    return cleaning.null_out_of_range(_readings(spark, data_dir, "record_no", *cols))


def interpolate_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = list(rules.SENSOR_MEAN_MEASURES)
    readings = _readings(spark, data_dir, "record_no", "serial", "ts", *cols)
    return impute.interpolate_long_series(readings, "serial", ["ts", "record_no"], cols)


def fill_sensor_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = list(rules.SENSOR_MEAN_MEASURES)
    readings = materialize(_readings(spark, data_dir, "record_no", "district", "unit", *cols), "median_input")
    return impute.fill_by_median(readings, cols)


def _keyed(readings: DataFrame) -> DataFrame:
    return cleaning.require_keys(readings, ["ts", "zone_type", "district", "unit"])


def sensor_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = _keyed(_readings(spark, data_dir, "record_no", "ts", "zone_type", "district", "unit"))
    return keyed.select("record_no", "ts", *[c.alias(n) for n, c in calendar_columns("ts").items()])


def sensor_stress_view(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = _keyed(_readings(spark, data_dir, "record_no", "serial", "ts", "zone_type", "district", "unit",
                             "noise_mean", "noise_max", "noise_min", "vibration_x", "vibration_y", "vibration_z"))
    cal = calendar_columns("ts")
    return keyed.select("record_no", "serial", "ts", "district", "unit",
                        cal["hour"].alias("hour"), cal["weekday"].alias("weekday"),
                        "noise_mean", "noise_max", "noise_min", "vibration_x", "vibration_y", "vibration_z")


def district_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and valid mean temperature ``t`` of every reading that names its district."""
    readings = _readings(spark, data_dir, "record_no", "district", "temp_mean").where(F.col("district").isNotNull())
    return readings.select("district", cleaning.in_range("temp_mean", rules.SENSOR_VALID_RANGES["temp_mean"]).alias("t"))


def describe_sensor_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(district_temperatures(spark, data_dir), ["district"], "t")


def approx_district_noise_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of mean noise per district and month, by mergeable sketches."""
    readings = _readings(spark, data_dir, "record_no", "district", "ts", "noise_mean").where(F.col("district").isNotNull())
    noise = readings.select("district", F.year("ts").alias("year"), F.month("ts").alias("month"),
                            cleaning.in_range("noise_mean", rules.SENSOR_VALID_RANGES["noise_mean"]).alias("v"))
    q = (noise.where(F.col("v").isNotNull()).groupBy("district", "year", "month")
         .agg(F.count("v").alias("n"), F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q")))
    return q.select("district", "year", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_sensors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct sensors per district and month by HyperLogLog++ (mergeable, fixed memory per group)."""
    readings = _readings(spark, data_dir, "record_no", "serial", "district", "ts").where(
        F.col("serial").isNotNull() & F.col("district").isNotNull())
    return (readings.groupBy("district", F.year("ts").alias("year"), F.month("ts").alias("month"))
            .agg(F.approx_count_distinct("serial", rsd).alias("sensors"), F.count(F.lit(1)).alias("readings")))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, sensors, units and the busiest sensor's share per district and month.

    Readings are counted once per district, month, serial and unit; sensors
    and units are then both counted from those few rows, so no list of serials
    meets in one task.
    """
    keys = ["district", "year", "month"]
    counted = _readings(spark, data_dir, "record_no", "district", "ts", "serial", "unit").groupBy(
        "district", F.year("ts").alias("year"), F.month("ts").alias("month"), "serial", "unit").agg(
        F.count(F.lit(1)).alias("n"))
    each = counted.groupingSets([[*keys, "serial"], [*keys, "unit"]], *keys, "serial", "unit").agg(
        F.sum("n").alias("n"), F.grouping("unit").alias("by_serial"))
    by_serial = F.col("by_serial") == 1
    out = each.groupBy(*keys).agg(
        F.sum(F.when(by_serial, F.col("n"))).alias("readings"),
        F.count("serial").alias("sensors"), F.count("unit").alias("units"),
        F.max(F.when(by_serial & F.col("serial").isNotNull(), F.col("n"))).alias("top"))
    return out.select(*keys, "readings", "sensors", "units",
                      F.coalesce(F.col("top") / F.col("readings"), F.lit(0.0)).alias("top_share"))


FEATURE_VIEWS: dict[str, tuple[str, ...]] = {
    "base": ("zone_type", "day", "is_weekend", "temp_mean", "humidity_mean", "lux_mean", "uv_mean", "noise_mean"),
    "comfort": ("temp_mean", "humidity_mean", "lux_mean", "uv_mean", "noise_mean"),
    "health": ("temp_mean", "humidity_mean", "uv_mean", "noise_mean"),
    "stress": ("noise_mean", "noise_max", "noise_min", "vibration_x", "vibration_y", "vibration_z"),
    "energy": ("temp_mean", "temp_max", "temp_min", "humidity_mean", "lux_mean"),
}
VIEW_KEYS = ("serial", "ts", "district", "unit", "hour", "weekday")


def clean_sensor_rows(readings: DataFrame, profile: DataFrame) -> DataFrame:
    """Typed readings to the clean table.

    Measures that are sparse by the null ``profile`` are dropped, out-of-range values nulled, mean
    measures interpolated per sensor and median-filled per unit/district/city;
    then rows lacking time or region are dropped and calendar fields added.
    """
    kept_ids = ("record_no", "serial", "ts", "zone_type", "district", "unit")
    ranged = cleaning.null_out_of_range(cleaning.drop_sparse_columns(readings, profile, keep=kept_ids))
    means = [c for c in rules.SENSOR_MEAN_MEASURES if c in ranged.columns]
    interpolated = impute.interpolate_long_series(ranged, "serial", ["ts", "record_no"], means)
    filled = impute.fill_by_median(interpolated, means)
    keyed = _keyed(filled)
    return keyed.withColumns(calendar_columns("ts"))


def feature_views(clean: DataFrame) -> dict[str, DataFrame]:
    """Five projections of the clean table; columns absent after the sparse drop are skipped.

    Parquet reads only the columns a view names, so views are not stored.
    """
    views = {}
    for name, cols in FEATURE_VIEWS.items():
        present = [c for c in (*VIEW_KEYS, *cols) if c in clean.columns]
        views[name] = clean.select("record_no", *present)
    return views


def clean_sensor_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole cleaning job: typed readings, their quarantine and the clean table, all written.

    Columns are judged sparse on the log as delivered.  The typed readings are
    written first (that is the ingest job), so the cleaning steps read a
    compact Parquet copy.  ``feature_views`` gives the five views of the
    written clean table.  Returns the null ratio of every raw column before
    and after cleaning (null after means dropped).
    """
    root = out_root or job_dir(spark, "sensor_clean")
    raw = read_table(spark, data_dir, "sensor_log")
    before = materialize(cleaning.null_profile(raw), "raw_profile")
    readings_path, _ = sensor.write_sensor_readings(raw, f"{root}/readings", f"{root}/quarantine")
    clean = clean_sensor_rows(spark.read.parquet(readings_path), before)
    written = spark.read.parquet(VersionedTable(spark, f"{root}/clean").write(clean))
    after = cleaning.null_profile(written).select("column_name", F.col("null_ratio").alias("clean_null_ratio"))
    return (before.select("column_name", F.col("null_ratio").alias("raw_null_ratio"))
            .join(after, on="column_name", how="left")
            .withColumn("dropped", F.col("clean_null_ratio").isNull()))


def sensor_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings arrive, per district and month of measurement.

    readings, late_readings (arrived more than 24 hours after measuring),
    late_share, and the exact median delay in minutes.  Delays are counted
    in microseconds between the zone-less times, so no time zone enters.
    """
    keys = ["district", "year", "month"]
    readings = _readings(spark, data_dir, "record_no", "district", "ts", "collected_at").where(
        F.col("district").isNotNull())
    delays = materialize(readings.select(
        "district", F.year("ts").alias("year"), F.month("ts").alias("month"),
        F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("collected_at")).alias("delay"),
        (F.col("collected_at") > F.timestamp_add("HOUR", F.lit(24), F.col("ts"))).alias("late")), "delays")
    out = delays.groupBy(*keys).agg(F.count(F.lit(1)).alias("readings"), F.count_if("late").alias("late_readings"))
    medians = quantiles(delays, keys, F.col("delay"), [0.5], ["_median_us"]).drop("n")
    return out.join(medians, on=keys, how="left").select("district", "year", "month", "readings", "late_readings",
                      (F.col("late_readings") / F.col("readings")).alias("late_share"),
                      (F.col("_median_us") / F.lit(60_000_000.0)).alias("median_delay_minutes"))
