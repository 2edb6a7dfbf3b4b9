"""Facility registers: hospitals, smoke-free zones and parks per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicgrid import rules
from civicgrid.functions.text import extract_first, first_number, is_valid_district

P = rules.PATTERNS


def open_hospitals_by_unit(hospitals: DataFrame) -> DataFrame:
    """Open hospitals with district and unit parsed from the road address (nulls when unmatched)."""
    open_ = hospitals.where(F.col("status") == rules.OPEN_HOSPITAL_STATUS)
    return open_.select("hospital_id",
                        extract_first("road_address", P.district_from_road).alias("district"),
                        extract_first("road_address", P.unit_from_road).alias("unit"))


def hospital_unit_counts(hospitals: DataFrame) -> DataFrame:
    parsed = open_hospitals_by_unit(hospitals).where(F.col("district").isNotNull() & F.col("unit").isNotNull())
    return parsed.groupBy("district", "unit").agg(F.count_distinct("hospital_id").alias("hospitals"))


def unmatched_hospital_units(hospitals: DataFrame, registry: DataFrame) -> DataFrame:
    """Parsed (district, unit) of open hospitals that the registry does not know, with their counts."""
    parsed = open_hospitals_by_unit(hospitals).where(F.col("district").isNotNull() & F.col("unit").isNotNull())
    unknown = parsed.join(registry.select("district", "unit").distinct(), on=["district", "unit"], how="left_anti")
    return unknown.groupBy("district", "unit").agg(F.count(F.lit(1)).alias("hospitals"))


def lot_address_units(hospitals: DataFrame) -> DataFrame:
    return hospitals.select("hospital_id", extract_first("lot_address", P.unit_from_lot).alias("unit"))


def smoke_free_zone_counts(zones: DataFrame) -> DataFrame:
    """Distinct zones per district value exactly as registered."""
    return (zones.where(F.col("district").isNotNull())
            .groupBy("district").agg(F.count_distinct("zone_id").alias("zones")))


def park_areas(parks: DataFrame) -> DataFrame:
    return parks.withColumn("area", first_number("area_text"))


def park_area_by_district(parks: DataFrame) -> DataFrame:
    """Sum of the first number in each park's area text, for districts containing 구."""
    named = park_areas(parks).where(F.col("district").contains("구"))
    return named.groupBy("district").agg(
        F.coalesce(F.sum("area"), F.lit(0.0)).alias("park_area"), F.count(F.lit(1)).alias("parks"))


def valid_district_names(*frames: DataFrame) -> DataFrame:
    """Distinct district values (null included) with whether each is a valid district name."""
    values = frames[0].select("district")
    for f in frames[1:]:
        values = values.unionByName(f.select("district"))
    return values.distinct().select("district", is_valid_district("district").alias("valid"))


def district_air_means(items: DataFrame) -> DataFrame:
    """Mean PM per district named by the station (first ``...구`` word)."""
    named = items.withColumn("district", extract_first("station", P.district_from_station))
    return (named.where(F.col("district").isNotNull()).groupBy("district")
            .agg(F.avg("pm25").alias("pm25"), F.avg("pm10").alias("pm10"), F.count(F.lit(1)).alias("items")))
