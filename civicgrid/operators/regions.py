"""Region names and codes: romanised-name resolution, audits, code prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicgrid.functions.text import code_prefix, romanised_key, widen_code
from civicgrid.session import materialize


def registry_district_keys(registry: DataFrame) -> DataFrame:
    """Romanised district normal form -> district, only where the form is unambiguous."""
    keyed = registry.select("district", romanised_key("district_en").alias("_dkey")).distinct()
    return (keyed.groupBy("_dkey").agg(F.count(F.lit(1)).alias("_n"), F.min("district").alias("_district"))
            .where(F.col("_n") == 1).select("_dkey", "_district"))


def registry_unit_keys(registry: DataFrame) -> DataFrame:
    """(district, romanised unit normal form) -> unit code and name, with the number of matches.

    The registry is a dimension of the city: its size is fixed by the
    number of neighbourhoods, not by the readings.
    """
    return (registry.where(F.col("unit_en").isNotNull())
            .groupBy(F.col("district").alias("_district"), romanised_key("unit_en").alias("_ukey"))
            .agg(F.count(F.lit(1)).alias("_matches"), F.min("unit_code").alias("_code"), F.min("unit").alias("_unit")))


def resolve_units(df: DataFrame, registry: DataFrame, district_en: str = "district_en",
                  unit_en: str = "unit_en") -> DataFrame:
    """Add ``district``, ``unit_code`` and ``unit`` resolved from romanised names.

    Names compare by normal form (no parenthesised parts, lower case, ASCII
    letters and digits).  A unit resolves only when exactly one registry unit
    of the resolved district has that form; otherwise code and unit are null
    while a found district is kept.  Works on any row set, so the readings are
    resolved in one pass against two small registry-derived tables.
    """
    keyed = df.withColumns({"_dkey": romanised_key(district_en), "_ukey": romanised_key(unit_en)})
    with_district = keyed.join(registry_district_keys(registry), on="_dkey", how="left")
    units = registry_unit_keys(registry)
    joined = with_district.join(units, on=["_district", "_ukey"], how="left")
    one = F.col("_matches") == 1
    return joined.withColumns({
        "district": F.col("_district"),
        "unit_code": F.when(one, F.col("_code")),
        "unit": F.when(one, F.col("_unit")),
    }).drop("_dkey", "_ukey", "_district", "_matches", "_code", "_unit")


def suggest_units(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """``pairs(district_en, unit_en)`` with the registry unit spelled most like each, however far off it is.

    Normal forms are compared by edit distance.  Of equally near units those
    of the named district come first, then the lowest code.  Names can't be
    nearer than their lengths differ, so each round compares only names of
    about equal length and ends the search for all pairs whose best unit is nearer than
    any left out; the rest widen their reach.
    """
    left = pairs.withColumns({"_dkey": romanised_key("district_en"), "_ukey": romanised_key("unit_en")}).join(
        registry_district_keys(registry), "_dkey", "left").withColumn("_size", F.length("_ukey"))
    left = materialize(left.select("district_en", "unit_en", "_district", "_ukey", "_size"), "names")
    units = registry.where(F.col("unit_en").isNotNull()).select("unit_code", "district", "unit", romanised_key("unit_en").alias("_key"))
    units = units.withColumn("_length", F.length("_key"))
    longest = max(df.agg(F.max(c)).first()[0] or 0 for df, c in ((left, "_size"), (units, "_length")))
    found, reach = None, 1
    while found is None or reach < 4 * longest and left.take(1):
        lengths = F.explode(F.sequence(F.col("_size") - reach, F.col("_size") + reach))
        best = left.withColumn("_length", lengths).join(units, "_length").groupBy("district_en", "unit_en").agg(F.min(F.struct(
            F.levenshtein("_ukey", "_key").alias("distance"), F.coalesce(F.col("district") != F.col("_district"), F.lit(True)).alias("elsewhere"),
            "unit_code", "district", "unit")).alias("best"))
        near = materialize(best.where(F.col("best.distance") <= reach), "suggested")
        found = near if found is None else found.unionByName(near)
        left, reach = left.join(near, ["district_en", "unit_en"], "left_anti"), 4 * reach
    return found.select("district_en", "unit_en", "best.unit_code", "best.district", "best.unit", "best.distance")


def audit_hierarchy(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Romanised (district, unit) pairs whose unit exists in the registry only in other districts."""
    keyed = pairs.withColumns({"_dkey": romanised_key("district_en"), "_ukey": romanised_key("unit_en")})
    resolved = keyed.join(registry_district_keys(registry), on="_dkey", how="left")
    units = (registry.where(F.col("unit_en").isNotNull())
             .select(romanised_key("unit_en").alias("_ukey"), F.col("district").alias("_reg_district")))
    matched = resolved.join(units, on="_ukey", how="inner")
    grouped = matched.groupBy("district_en", "unit_en").agg(
        F.sort_array(F.collect_set("_reg_district")).alias("registry_districts"),
        F.max(F.coalesce(F.col("_reg_district") == F.col("_district"), F.lit(False))).alias("_inside"),
    )
    return grouped.where(~F.col("_inside")).select("district_en", "unit_en", "registry_districts")


def district_prefixes(registry: DataFrame, width: int = 5) -> DataFrame:
    """5-digit code prefix -> district, from the registry."""
    return (registry.select(code_prefix("unit_code", width).alias("_prefix"), "district")
            .groupBy("_prefix").agg(F.min("district").alias("district")))


def district_from_code(codes: DataFrame, registry: DataFrame, code: str = "unit_code") -> DataFrame:
    """Widen legacy codes, derive the district from the prefix, flag registry membership."""
    widened = codes.withColumn("widened_code", widen_code(code))
    with_prefix = widened.withColumn("_prefix", code_prefix("widened_code"))
    known = registry.select(F.col("unit_code").alias("widened_code"), F.lit(True).alias("in_registry"))
    return (with_prefix.join(district_prefixes(registry), on="_prefix", how="left")
            .join(known, on="widened_code", how="left")
            .select(code, "widened_code", "district",
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry")))
