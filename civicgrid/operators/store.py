"""The score table: one row per (layer, unit_code, year, month), upserted by batches.

Rows of delivered layers are conformed (codes widened, scores rounded or
truncated, defaults applied), the last delivery per key wins by record
number, and a batch is merged into the current table version with a
``left_anti`` + union: rows not in the batch stay as they are, and applying
the same batch twice changes nothing.  Safety rows come from the annual
district table, spread to every unit code that has health rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicgrid import rules
from civicgrid.functions.text import strip_ws, widen_code
from civicgrid.operators.cleaning import keep_first, keep_last

KEY = ["layer", "unit_code", "year", "month"]
COLUMNS = ["layer", "unit_code", "unit", "district", "year", "month", "score", "grade"]
# Internal column: the delivery record number a row came from (computed rows rank above every delivery).
VERSION = "record_no"
SAFETY_VERSION = 2**62


def check_layer(layer: str) -> str:
    if layer not in rules.LAYERS:
        raise ValueError(f"unknown layer {layer!r}; known layers: {', '.join(rules.LAYERS)}")
    return layer


def delivered(scores: DataFrame) -> DataFrame:
    """Rows of known delivered layers with widened codes."""
    known = scores.where(F.col("layer").isin(*rules.DELIVERED_LAYERS))
    return known.withColumn("unit_code", widen_code("unit_code"))


def rejected_counts(scores: DataFrame) -> DataFrame:
    """Rows per unknown layer name (rejected, not loaded)."""
    return (scores.where(~F.col("layer").isin(*rules.DELIVERED_LAYERS) | F.col("layer").isNull())
            .groupBy("layer").agg(F.count(F.lit(1)).alias("rejected")))


def delivery_report(scores: DataFrame) -> DataFrame:
    """What each delivery batch did to each layer of the score table.

    A row is inserted if no earlier record has its key, unchanged if the
    record before it loads the same score and grade, and changed otherwise;
    rows of unknown layers are rejected.  ``current`` counts the rows that
    the loaded table still holds.
    """
    known = F.coalesce(F.col("layer").isin(*rules.DELIVERED_LAYERS), F.lit(False))
    loaded = scores.select(
        "batch_id", VERSION, "layer", widen_code("unit_code").alias("unit_code"), "year", "month",
        F.struct(_score_column().alias("score"), F.coalesce("grade", F.lit(rules.DEFAULT_GRADE)).alias("grade")).alias("now"))
    order = Window.partitionBy(*KEY).orderBy(VERSION)
    compared = loaded.withColumns({"before": F.lag("now").over(order), "after": F.lead("now").over(order)})
    inserted = F.col("before").isNull()
    same = F.col("before") == F.col("now")
    return compared.groupBy("batch_id", "layer").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(known & inserted).alias("inserted"),
        F.count_if(known & ~inserted & ~same).alias("changed"),
        F.count_if(known & ~inserted & same).alias("unchanged"),
        F.count_if(~known).alias("rejected"),
        F.count_if(known & F.col("after").isNull()).alias("current"))


def health_names(rows: DataFrame) -> DataFrame:
    """Unit and district of the lowest-record health row per (widened) code."""
    health = rows.where(F.col("layer") == "health").select("unit_code", VERSION, "unit", "district")
    first = keep_first(health, ["unit_code"], [VERSION])
    return first.select("unit_code", F.col(VERSION).alias("name_record"),
                        F.col("unit").alias("health_unit"), F.col("district").alias("health_district"))


def computed_health(panel: DataFrame) -> DataFrame:
    """Health rows of the score table from the monthly risk panel; grade 1 stays the safest."""
    return panel.where(F.col("score_int").isNotNull()).select(
        F.lit("health").alias("layer"), "unit_code", "unit", "district", "year", "month",
        (F.lit(100) - F.col("score_int")).cast("int").alias("score"), F.col("grade").cast("int").alias("grade"),
        F.lit(SAFETY_VERSION).cast("long").alias(VERSION))


def earliest_names(health: DataFrame) -> DataFrame:
    """Unit and district of each code's earliest health row; deliveries that follow don't rename it."""
    first = keep_first(health.select("unit_code", "year", "month", "unit", "district"), ["unit_code"], ["year", "month"])
    return first.select("unit_code", F.lit(-1).cast("long").alias("name_record"),
                        F.col("unit").alias("health_unit"), F.col("district").alias("health_district"))


def _score_column() -> Column:
    truncated = F.col("score").cast("long").cast("int")
    rounded = F.bround(F.col("score"), 0).cast("int")
    return F.coalesce(F.when(F.col("layer") == "health", truncated).otherwise(rounded), F.lit(0))


def conform(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered rows to score-table rows; expenses take names from the code's first health row."""
    joined = rows.join(names, on="unit_code", how="left")
    is_expenses = F.col("layer") == "expenses"
    return joined.select(
        "layer", "unit_code",
        F.coalesce(F.when(is_expenses, F.col("health_unit")).otherwise(F.col("unit")), F.lit("")).alias("unit"),
        F.coalesce(F.when(is_expenses, F.col("health_district")).otherwise(F.col("district")), F.lit("")).alias("district"),
        "year", "month",
        _score_column().alias("score"),
        F.coalesce(F.col("grade"), F.lit(rules.DEFAULT_GRADE)).cast("int").alias("grade"),
        VERSION,
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The highest record number per key wins (partial aggregation, no sort of a hot key)."""
    return keep_last(rows, KEY, [VERSION])


def safety_long_form(annual: DataFrame, years: tuple[int, ...] = rules.SAFETY_YEARS) -> DataFrame:
    """One row per (district, year) from the wide annual table; years without a column are skipped."""
    present = [y for y in years if f"score_{y}" in annual.columns]
    rows = F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(f"score_{y}").cast("double").alias("score"),
                 (F.col(f"grade_{y}") if f"grade_{y}" in annual.columns else F.lit(None)).cast("int").alias("grade"))
        for y in present]))
    return annual.select("district", rows)


def expand_to_units(long_form: DataFrame, units: DataFrame, years: tuple[int, ...] = rules.SAFETY_YEARS) -> DataFrame:
    """Each unit x year at month 1 with its district's safety score (rounded half to even) and grade.

    ``units`` has unit_code, unit, district; the annual row matches on the
    trimmed district name.  No match or a null gives score 0 and grade 3.
    """
    spark = units.sparkSession
    year_rows = spark.createDataFrame([(y,) for y in years], "year int")
    spine = units.crossJoin(F.broadcast(year_rows))
    annual = long_form.select(strip_ws("district").alias("_district"), "year",
                              F.col("score").alias("_score"), F.col("grade").alias("_grade"))
    annual = keep_first(annual, ["_district", "year"], ["_score"])
    joined = spine.join(annual, (spine["district"] == annual["_district"]) & (spine["year"] == annual["year"]), "left")
    return joined.select(
        "unit_code", "unit", "district", spine["year"].alias("year"), F.lit(1).alias("month"),
        F.coalesce(F.bround("_score", 0).cast("int"), F.lit(0)).alias("score"),
        F.coalesce("_grade", F.lit(rules.DEFAULT_GRADE)).cast("int").alias("grade"))


def safety_rows(names: DataFrame, annual: DataFrame) -> DataFrame:
    units = names.select("unit_code", F.coalesce("health_unit", F.lit("")).alias("unit"),
                         F.coalesce("health_district", F.lit("")).alias("district"))
    spread = expand_to_units(safety_long_form(annual), units)
    return spread.select(F.lit("safety").alias("layer"), "unit_code", "unit", "district", "year", "month",
                         "score", "grade", F.lit(SAFETY_VERSION).cast("long").alias(VERSION))


def batch_rows(scores: DataFrame, annual: DataFrame | None = None) -> DataFrame:
    """Conformed rows of one delivery (and safety rows when the annual table is given)."""
    rows = delivered(scores)
    names = health_names(rows)
    out = latest_per_key(conform(rows, names))
    if annual is not None:
        out = out.unionByName(safety_rows(names, annual))
    return out


def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: a key takes the update unless the table holds a later record; other rows stay.

    Of equal record numbers the update wins, so a corrected annual table replaces the stored one.
    """
    stored = current.select(*COLUMNS, VERSION, F.lit(0).alias("_incoming"))
    both = stored.unionByName(updates.select(*COLUMNS, VERSION, F.lit(1).alias("_incoming")))
    return keep_last(both, KEY, [VERSION, "_incoming"]).drop("_incoming")


def rename_expenses(table: DataFrame, names: DataFrame) -> DataFrame:
    """Expenses rows take the current first-health-row names of their code."""
    joined = table.join(names, on="unit_code", how="left")
    is_expenses = F.col("layer") == "expenses"
    return joined.select(
        "layer", "unit_code",
        F.when(is_expenses, F.coalesce("health_unit", F.lit(""))).otherwise(F.col("unit")).alias("unit"),
        F.when(is_expenses, F.coalesce("health_district", F.lit(""))).otherwise(F.col("district")).alias("district"),
        "year", "month", "score", "grade", VERSION)


def delete_rows(table: DataFrame, codes: DataFrame | None, code_layer: str | None,
                empty_layers: tuple[str, ...] = ()) -> DataFrame:
    """Rows left after removing ``codes`` from ``code_layer`` and emptying ``empty_layers``."""
    kept = table.where(~F.col("layer").isin(*empty_layers)) if empty_layers else table
    if codes is not None and code_layer is not None:
        doomed = codes.select("unit_code").distinct().withColumn("layer", F.lit(code_layer))
        kept = kept.join(doomed, on=["layer", "unit_code"], how="left_anti")
    return kept
