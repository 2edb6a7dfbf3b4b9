"""The neighbourhood x month panel: rollup, air, exposure, per-capita rates and repairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from civicgrid import rules
from civicgrid.functions import scoring as fs
from civicgrid.functions.text import to_number
from civicgrid.functions.time import parse_sensor_time, season, stamp_month, stamp_year
from civicgrid.operators.cleaning import keep_first
from civicgrid.operators.impute import interpolate_linear

PANEL_KEY = ["unit_code", "year", "month"]
FACILITIES = ["hospitals", "park_area", "smoke_free_zones"]
CLIMATE_MEANS = ["temp_avg", "humidity_avg", "noise_avg", "heat_index_avg"]
FLAG_RATES = {"high_temp": "high_temp_rate", "low_temp": "low_temp_rate",
              "humidity_risk": "humidity_rate", "noise_risk": "noise_rate"}
PERIOD_MEASURES = ["exposure", "pm25", "pm10", "temp_avg", "humidity_avg", "heat_index_avg", "noise_avg",
                   "high_temp_rate", "low_temp_rate", "humidity_rate", "noise_rate"]


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Parse ``ts`` (either ``_`` or a space between date and time); unparsable rows are dropped."""
    return readings.withColumn("ts", parse_sensor_time("ts_text")).where(F.col("ts").isNotNull())


def unparsable_readings(readings: DataFrame) -> DataFrame:
    """Rows whose time does not parse: reported, not used."""
    return readings.where(parse_sensor_time("ts_text").isNull())


def seasonal_filter(readings: DataFrame, temp: str = "temp", ts: str = "ts") -> DataFrame:
    """Keep rows at or under the month's temperature ceiling; null temperature is dropped."""
    return readings.where(F.col(temp) <= fs.seasonal_ceiling(F.month(ts)))


def with_heat_and_flags(readings: DataFrame) -> DataFrame:
    r = readings.withColumn("heat_index", fs.heat_index("temp", "humidity"))
    return r.withColumns(fs.risk_flags("heat_index", "temp", "humidity", "noise"))


def unit_month_rollup(readings: DataFrame) -> DataFrame:
    """Resolved, time-parsed, filtered readings to one row per (unit_code, year, month).

    A facility figure is the one at the month's earliest time that has any,
    the smallest on ties.  Readings are first summed per unit, month and
    facility figures, which needs numbers only and so runs as a hash
    aggregation with partial sums on every partition.  The first figures are
    then picked from those few rows.
    """
    r = with_heat_and_flags(readings).withColumns({"year": F.year("ts"), "month": F.month("ts")})
    means = {"temp": "temp_avg", "humidity": "humidity_avg", "noise": "noise_avg", "heat_index": "heat_index_avg"} | FLAG_RATES
    summed = r.groupBy(*PANEL_KEY, *FACILITIES).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ts").alias("_ts"),
        *[F.sum(F.col(c).cast("double")).alias(f"_sum_{c}") for c in means],
        *[F.count(c).alias(f"_n_{c}") for c in means],
    )
    agg = summed.groupBy(*PANEL_KEY).agg(
        F.sum("_rows").alias("readings"),
        *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(mean) for c, mean in means.items()],
        *[F.min(F.when(F.col(c).isNotNull(), F.struct("_ts", c)))[c].alias(c) for c in FACILITIES],
    )
    return agg.select(*PANEL_KEY, season("month").alias("season"), "readings", *CLIMATE_MEANS[:3],
                      "heat_index_avg", *FLAG_RATES.values(), *FACILITIES)


def station_monthly_air(air: DataFrame, districts: DataFrame) -> DataFrame:
    """Mean PM per (district station, year, month) of stamp, before gap filling."""
    stations = air.join(districts.select(F.col("district").alias("station")).distinct(), on="station", how="left_semi")
    parsed = stations.select(
        F.col("station").alias("district"),
        stamp_year("stamp").alias("year"), stamp_month("stamp").alias("month"),
        to_number("pm25").alias("pm25"), to_number("pm10").alias("pm10"))
    return (parsed.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("district", "year", "month")
            .agg(F.avg("pm25").alias("pm25"), F.avg("pm10").alias("pm10"), F.count(F.lit(1)).alias("records")))


def monthly_air_means(air: DataFrame, districts: DataFrame) -> DataFrame:
    """Monthly PM means per district station, gaps inside each series filled forward linearly.

    The aggregated series has one row per district and month, so the
    interpolation window is small whatever the size of the raw records.
    """
    monthly = station_monthly_air(air, districts).drop("records")
    return interpolate_linear(monthly, "district", ["year", "month"], ["pm25", "pm10"], direction="forward")


def unit_districts(registry: DataFrame) -> DataFrame:
    return registry.select("unit_code", "district", "unit")


def with_exposure(rollup: DataFrame, air_means: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the district's monthly PM and score exposure by weighted tiers."""
    with_district = rollup.join(unit_districts(registry).drop("unit"), on="unit_code", how="left")
    with_air = with_district.join(air_means, on=["district", "year", "month"], how="left")
    return with_air.withColumn("exposure", fs.exposure())


def patients_per_capita(disease: DataFrame, population: DataFrame,
                        per: float = rules.PER_CAPITA_BASE) -> DataFrame:
    """Patients per ``per`` residents by district from the two reports."""
    cases = disease.where(
        (F.col("province") == rules.CITY_PROVINCE) & F.col("district").isNotNull()
        & (F.col("district") != rules.DISEASE_TOTAL))
    cases = keep_first(cases.select("district", "row_no", "patients_1"), ["district"], ["row_no"])
    people = population.where(
        (F.col("unit") == rules.POPULATION_SUBTOTAL) & (F.col("item") == rules.POPULATION_ALL_ITEMS)
        & (F.col("district") != rules.POPULATION_GRAND_TOTAL))
    people = keep_first(people.select("district", "row_no", "population"), ["district"], ["row_no"])
    joined = cases.drop("row_no").join(people.drop("row_no"), on="district", how="left")
    rate = F.when(F.col("population") != 0, F.col("patients_1") / F.col("population") * F.lit(per))
    return joined.select("district", F.col("patients_1").alias("patients"), "population",
                         rate.alias("patient_rate"))


def carry_facilities(rollup: DataFrame, key: str = "unit_code") -> DataFrame:
    """Rows with no facility figure take those of the unit's earliest earlier row that has one."""
    w = Window.partitionBy(key).orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    has_any = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in FACILITIES])
    donor = F.first(F.when(has_any, F.struct(*[F.col(c) for c in FACILITIES])), ignorenulls=True).over(w)
    carried = rollup.withColumn("_donor", donor)
    return carried.withColumns({
        c: F.when(has_any, F.col(c)).otherwise(F.col(f"_donor.{c}")) for c in FACILITIES
    }).drop("_donor")


def district_period_means(exposed: DataFrame) -> DataFrame:
    """Unweighted mean of unit-level measures per (district, year, month)."""
    return exposed.groupBy("district", "year", "month").agg(*[F.avg(c).alias(c) for c in PERIOD_MEASURES])


def district_first_facilities(carried: DataFrame) -> DataFrame:
    """Facility figures of each district's first panel row (lowest code, then earliest period)."""
    row = F.struct(*[F.col(c) for c in FACILITIES])
    order = F.struct("unit_code", "year", "month")
    picked = carried.where(F.col("district").isNotNull()).groupBy("district").agg(F.min_by(row, order).alias("_f"))
    return picked.select("district", *[F.col(f"_f.{c}").alias(c) for c in FACILITIES])


def impute_missing_units(registry: DataFrame, carried: DataFrame, period_means: DataFrame) -> DataFrame:
    """Rows for registry units without readings, from their district's monthly means and first facilities."""
    missing = registry.select("unit_code", "unit", "district").join(
        carried.select("unit_code").distinct(), on="unit_code", how="left_anti")
    rows = missing.join(period_means, on="district", how="inner")
    rows = rows.join(district_first_facilities(carried), on="district", how="left")
    return rows.select("unit_code", "unit", "district", "year", "month", *PERIOD_MEASURES, *FACILITIES)


def clone_unit_periods(rollup: DataFrame, registry: DataFrame, year: int,
                       source: int | None = None, target: int | None = None) -> DataFrame:
    """Copies of one unit's rows of ``year`` under a sibling's code and name.

    Without explicit codes the source is the lowest code with rows that year
    and the target the next higher registry code in the source's district.
    Periods the target already has are skipped.  Source and target are
    derived with small aggregates and joins, not collected to the driver.
    """
    year_rows = rollup.where(F.col("year") == year)
    reg = registry.select("unit_code", "unit", "district")
    if source is None:
        src = year_rows.agg(F.min("unit_code").alias("_source"))
    else:
        src = year_rows.sparkSession.range(1).select(F.lit(source).cast("long").alias("_source"))
    src = src.join(reg.select(F.col("unit_code").alias("_source"), F.col("district").alias("_district")),
                   on="_source", how="inner")
    if target is None:
        tgt = (src.join(reg, (reg["district"] == src["_district"]) & (reg["unit_code"] > src["_source"]), "inner")
               .groupBy("_source").agg(F.min("unit_code").alias("_target")))
    else:
        tgt = src.select("_source", F.lit(target).cast("long").alias("_target"))
    tgt = tgt.join(reg.select(F.col("unit_code").alias("_target"), F.col("unit").alias("_target_unit")),
                   on="_target", how="inner")
    copies = year_rows.join(F.broadcast(tgt), year_rows["unit_code"] == tgt["_source"], "inner")
    existing = rollup.select(F.col("unit_code").alias("_target"), "year", "month")
    copies = copies.join(existing, on=["_target", "year", "month"], how="left_anti")
    cols = [c for c in rollup.columns if c != "unit_code"]
    return copies.select(F.col("_target").alias("unit_code"), F.col("_target_unit").alias("unit"), *cols)


def split_units(panel: DataFrame, successors: DataFrame, code: str = "unit_code", name: str = "unit") -> DataFrame:
    """Replace a retired unit's rows by one full copy per successor (values copied, not apportioned).

    ``successors`` maps ``retired_code`` to ``successor_code`` and ``successor_unit``.
    """
    joined = panel.join(successors, panel[code] == successors["retired_code"], "left")
    return joined.withColumns({
        code: F.coalesce(F.col("successor_code"), F.col(code)),
        name: F.coalesce(F.col("successor_unit"), F.col(name)),
    }).select(*panel.columns)
