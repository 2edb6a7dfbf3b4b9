"""Region registry responses: names split into district and unit pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

REGCODES_SCHEMA = StructType([StructField("regcodes", ArrayType(StructType([StructField("name", StringType())])))])


def registry_response(registry: DataFrame) -> DataFrame:
    """Registry responses built from the registry: every unit name plus one name per district.

    One document per district (its own name and its units' names), so no
    document grows with the whole city; parsed back by ``parse_region_names``.
    """
    units = registry.select("province", "district", F.concat_ws(" ", "province", "district", "unit").alias("name"))
    districts = registry.select("province", "district",
                                F.concat_ws(" ", "province", "district").alias("name")).distinct()
    names = units.unionByName(districts)
    docs = names.groupBy("province", "district").agg(F.collect_list(F.struct("name")).alias("regcodes"))
    return docs.select(F.to_json(F.struct("regcodes")).alias("body"))


def parse_region_names(responses: DataFrame, body: str = "body") -> DataFrame:
    """Distinct (district, unit) from three-part names of ``regcodes[].name``."""
    doc = responses.select(F.from_json(body, REGCODES_SCHEMA).alias("doc"))
    names = doc.select(F.explode("doc.regcodes.name").alias("name"))
    parts = names.select(F.split(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""), r"(?U)\s+").alias("p"))
    return (parts.where(F.size("p") == 3)
            .select(F.col("p")[1].alias("district"), F.col("p")[2].alias("unit")).distinct())
