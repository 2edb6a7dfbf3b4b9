"""Monthly health risk: hourly readings to a scored, graded neighbourhood x month panel.

Stages: parse times, resolve romanised names to unit codes, drop readings
over the seasonal ceiling, roll up per unit and month (the one large
aggregation), then attach district air, exposure tiers and per-capita
patient rates, carry facility figures forward, scale over all periods, score
and grade by pooled quintiles.  Everything after the rollup touches only
panel-sized data (units x months), which does not grow with the readings.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicgrid import rules
from civicgrid.functions import scoring as fs
from civicgrid.functions.time import season
from civicgrid.operators import panel as P
from civicgrid.operators import generic, regions, scoring, stats
from civicgrid.session import job_dir, materialize
from civicgrid.sources.tables import read_table
from civicgrid.sources.versioned import VersionedTable

EXCLUDED_YEAR = 2023
SCALED = {"exposure": "exposure_n", "patient_rate": "patient_n", "hospitals": "hospitals_n",
          "park_area": "park_n", "smoke_free_zones": "zones_n"}
SCORE_COLUMNS = ["unit_code", "year", "month", "exposure_n", "patient_n", "hospitals_n", "park_n", "zones_n",
                 "score", "score_int", "grade"]


# ---------------------------------------------------------------- readings

def resolved_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with a parsed time and a resolved unit code, under the seasonal ceiling."""
    timed = P.with_reading_time(readings)
    resolved = regions.resolve_units(timed, registry).where(F.col("unit_code").isNotNull())
    return P.seasonal_filter(resolved)


def reading_heat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "risk_readings")
    return r.select("ts_text", "district_en", "unit_en", "temp", "humidity",
                    fs.heat_index("temp", "humidity").alias("heat_index"))


def report_unparsable(readings: DataFrame) -> None:
    """Write how many readings of each source file are left out because their time can't be read."""
    counts = P.unparsable_readings(readings).groupBy("source_file").agg(F.count(F.lit(1)).alias("readings"))
    materialize(counts, "unparsable_readings")


def seasonal_temperature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "risk_readings")
    report_unparsable(readings)
    r = P.with_reading_time(readings)
    kept = P.seasonal_filter(r)
    return kept.select("ts_text", "ts", "source_file", "district_en", "unit_en", "temp", "humidity", "noise")


def reading_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "risk_readings")
    flagged = P.with_heat_and_flags(r)
    return flagged.select("ts_text", "district_en", "unit_en", "high_temp", "low_temp", "humidity_risk", "noise_risk")


def resolve_reading_units(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "risk_readings")
    registry = read_table(spark, data_dir, "unit_registry")
    pairs = r.where(F.col("unit_en").isNotNull()).select("district_en", "unit_en").distinct()
    return regions.resolve_units(pairs, registry).select("district_en", "unit_en", "district", "unit_code", "unit")


def suggest_unit_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in the readings that resolve to no unit, the readings they cost, and the unit spelled most like each."""
    registry = read_table(spark, data_dir, "unit_registry")
    pairs = read_table(spark, data_dir, "risk_readings").where(F.col("unit_en").isNotNull()).groupBy("district_en", "unit_en").agg(
        F.count(F.lit(1)).alias("readings"))
    lost = materialize(regions.resolve_units(pairs, registry).where(F.col("unit_code").isNull()).select(*pairs.columns), "unresolved")
    return lost.join(regions.suggest_units(lost.drop("readings"), registry), ["district_en", "unit_en"]).select(
        *pairs.columns, "unit_code", "district", "unit", "distance")


def audit_unit_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "risk_readings")
    registry = read_table(spark, data_dir, "unit_registry")
    pairs = r.select("district_en", "unit_en").distinct()
    return regions.audit_hierarchy(pairs, registry)


# ---------------------------------------------------------------- panel

@dataclass
class PanelInputs:
    readings: DataFrame
    registry: DataFrame
    air: DataFrame
    disease: DataFrame
    population: DataFrame
    _exposed: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "PanelInputs":
        return cls(*(read_table(spark, data_dir, n) for n in
                     ("risk_readings", "unit_registry", "air_history", "disease_report", "population_report")))

    def exposed(self) -> DataFrame:
        """The carried, exposed rollup, materialised once.

        Scaling bounds, quintile cuts, the scored rows and the imputation all
        read this panel; writing it to the shared folder runs the one large
        aggregation over the readings a single time and cuts the lineage, so
        a lost executor recomputes nothing before it.  The panel has one row
        per unit and month, whatever the number of readings.
        """
        if self._exposed is None:
            self._exposed = materialize(exposed_rollup(self, carry=True), "unit_month_panel")
        return self._exposed


def unit_month_rollup(readings: DataFrame, registry: DataFrame) -> DataFrame:
    return P.unit_month_rollup(resolved_readings(readings, registry))


def unit_month_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    report_unparsable(i.readings)
    return unit_month_rollup(i.readings, i.registry)


def monthly_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    air = read_table(spark, data_dir, "air_history")
    registry = read_table(spark, data_dir, "unit_registry")
    return P.monthly_air_means(air, registry)


def exposed_rollup(i: PanelInputs, carry: bool = False) -> DataFrame:
    """Rollup rows (optionally with facilities carried) with district, PM and exposure."""
    rollup = unit_month_rollup(i.readings, i.registry)
    if carry:
        rollup = P.carry_facilities(rollup)
    return P.with_exposure(rollup, P.monthly_air_means(i.air, i.registry), i.registry)


def unit_month_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    exposed = PanelInputs.load(spark, data_dir).exposed()
    return exposed.select("unit_code", "year", "month", "pm25", "pm10", "exposure")


def patients_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.patients_per_capita(read_table(spark, data_dir, "disease_report"),
                                 read_table(spark, data_dir, "population_report"))


def carry_facility_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    carried = P.carry_facilities(unit_month_rollup(i.readings, i.registry))
    return carried.select("unit_code", "year", "month", *P.FACILITIES)


def district_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    exposed = PanelInputs.load(spark, data_dir).exposed()
    return P.district_period_means(exposed.where(F.col("district").isNotNull()))


def impute_missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    exposed = i.exposed()
    means = P.district_period_means(exposed.where(F.col("district").isNotNull()))
    return P.impute_missing_units(i.registry, exposed, means)


def scoring_panel(i: PanelInputs) -> DataFrame:
    """Carried, exposed rollup rows with the district's patient rate, year 2023 excluded."""
    exposed = i.exposed()
    rates = P.patients_per_capita(i.disease, i.population).select("district", "patient_rate")
    return (exposed.where(F.col("year") != EXCLUDED_YEAR)
            .join(rates, on="district", how="left"))


@dataclass
class ScoredPanel:
    rows: DataFrame
    bounds: DataFrame
    cuts: DataFrame


def score(panel: DataFrame, bounds: DataFrame | None = None, cuts: DataFrame | None = None,
          grade_on_rounded: bool = False,
          weights: rules.MonthlyScoreWeights = rules.MonthlyScoreWeights()) -> ScoredPanel:
    """Scale, score and grade panel rows.

    Bounds and cuts are fitted over all given rows (every period pooled)
    unless frozen ones are passed in, so new rows can be scored against an
    existing panel.  Both are one-row tables, broadcast to the rows.
    """
    if bounds is None:
        bounds = scoring.fit_minmax(panel, list(SCALED))
    scaled = scoring.apply_minmax(panel, bounds, SCALED)
    scored = scaled.withColumn("score", scoring.monthly_score(weights))
    scored = scored.withColumn("score_int", fs.round_to_int("score"))
    if cuts is None:
        cuts = scoring.fit_cuts(scored, "score", rules.QUINTILE_PROBS, scoring.QUINTILE_NAMES)
    graded_on = F.col("score_int").cast("double") if grade_on_rounded else F.col("score")
    graded = (scored.crossJoin(F.broadcast(cuts))
              .withColumn("grade", scoring.grade_at_or_below(graded_on, scoring.QUINTILE_NAMES))
              .drop(*scoring.QUINTILE_NAMES))
    return ScoredPanel(graded, bounds, cuts)


def scored_panel(i: PanelInputs) -> ScoredPanel:
    return score(scoring_panel(i))


def monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored panel rows (lazy, nothing written)."""
    return scored_panel(PanelInputs.load(spark, data_dir)).rows.select(*SCORE_COLUMNS)


def monthly_risk_scores(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Score the panel, keep the fitted bounds and cuts, export the panel as CSV.

    Bounds and cuts are written next to the scored rows so later rows can be
    scored against them (see ``score``).  The CSV export is a headered UTF-8
    folder written fresh for this run.
    """
    root = out_root or job_dir(spark, "monthly_risk_scores")
    result = scored_panel(PanelInputs.load(spark, data_dir))
    rows_path = VersionedTable(spark, f"{root}/scores").write(result.rows.select(*SCORE_COLUMNS))
    VersionedTable(spark, f"{root}/bounds").write(result.bounds.coalesce(1))
    VersionedTable(spark, f"{root}/cuts").write(result.cuts.coalesce(1))
    written = spark.read.parquet(rows_path)
    written.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(f"{root}/csv")
    return written


def score_quintile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_panel(PanelInputs.load(spark, data_dir)).cuts


def approx_quintile_cuts(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quintile cuts from mergeable quantile sketches, for panels too large for exact percentiles."""
    rows = monthly_scores(spark, data_dir)
    return stats.approx_quantile_cuts(rows, "score", rules.QUINTILE_PROBS, scoring.QUINTILE_NAMES, accuracy)


def safety_rows(scores: DataFrame) -> DataFrame:
    """Health safety = 100 - rounded risk; grade 1 stays the safest."""
    return scores.select("unit_code", "year", "month",
                         (F.lit(100) - F.col("score_int")).cast("int").alias("safety"),
                         F.col("grade").cast("int").alias("grade"))


def safety_from_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety_rows(monthly_scores(spark, data_dir))


def named(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the unit's registry district and unit name."""
    return scores.drop("district", "unit").join(P.unit_districts(registry), on="unit_code", how="left")


def health_delivery(layer: DataFrame, batch_id: int = 1, first_record: int = 1 << 40) -> DataFrame:
    """Health rows as a delivery that the score table can load.

    Record numbers start at ``first_record``, so the delivery must be given one above those loaded before it.
    """
    return layer.select(
        (F.monotonically_increasing_id() + first_record).alias("record_no"), F.lit(batch_id).cast("long").alias("batch_id"),
        "layer", "unit_code", "unit", "district", "year", "month", F.col("score").cast("double").alias("score"), "grade")


def panel_to_health_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel's health rows as a delivery for the score table and return them."""
    delivery = materialize(health_delivery(health_layer(spark, data_dir)), "health_delivery")
    return delivery.select("layer", "unit_code", "unit", "district", "year", "month",
                           F.col("score").cast("int").alias("score"), "grade")


def health_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "unit_registry")
    safety = safety_rows(monthly_scores(spark, data_dir)).where(F.col("safety").isNotNull())
    return named(safety, registry).select(
        F.lit("health").alias("layer"), "unit_code", "unit", "district", "year", "month",
        F.col("safety").alias("score"), F.coalesce("grade", F.lit(rules.DEFAULT_GRADE)).alias("grade"))


def panel_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "unit_registry")
    rows = named(monthly_scores(spark, data_dir), registry)
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unit_code").alias("units"),
        F.count_distinct("district").alias("districts"),
        F.count_distinct("month").alias("months"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
    )


# ---------------------------------------------------------------- reports over the scored panel

def _report_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "unit_registry")
    return named(monthly_scores(spark, data_dir).where(F.col("score_int").isNotNull()), registry)


def grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.value_counts(monthly_scores(spark, data_dir), "grade")


def mean_score_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _report_panel(spark, data_dir)
    return p.groupBy("year").agg(F.bround(F.avg("score_int"), 1).alias("mean_score"),
                                 F.count(F.lit(1)).alias("rows"))


def mean_score_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _report_panel(spark, data_dir)
    means = p.groupBy("district").agg(F.avg("score_int").alias("mean_score"))
    return means.withColumn("rank", stats.rank_desc(F.col("mean_score")))


def mean_score_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _report_panel(spark, data_dir)
    return p.groupBy("month").agg(F.avg("score_int").alias("mean_score"))


def district_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """District x calendar month means; the twelve months are fixed, so the pivot needs no value scan."""
    p = _report_panel(spark, data_dir)
    wide = p.groupBy("district").pivot("month", list(range(1, 13))).agg(F.avg("score_int"))
    return wide.select("district", *[F.col(str(m)).alias(f"m{m}") for m in range(1, 13)])


def top_bottom_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest and k lowest units by mean score (a top-k report: the limit is the feature)."""
    p = _report_panel(spark, data_dir)
    means = p.groupBy("district", "unit").agg(F.avg("score_int").alias("mean_score"))
    label = F.concat_ws(" ", "district", "unit").alias("label")
    top = (means.orderBy(F.col("mean_score").desc(), "district", "unit").limit(k)
           .select(F.lit("top").alias("side"), "district", "unit", label, "mean_score"))
    bottom = (means.orderBy(F.col("mean_score").asc(), F.col("district").desc(), F.col("unit").desc()).limit(k)
              .select(F.lit("bottom").alias("side"), "district", "unit", label, "mean_score"))
    return top.unionByName(bottom)


def extreme_safety_rows(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    registry = read_table(spark, data_dir, "unit_registry")
    safety = named(safety_rows(monthly_scores(spark, data_dir)).where(F.col("safety").isNotNull()), registry)
    cols = ["unit_code", "unit", "year", "month", "safety", "grade"]
    tie = ["year", "month", "unit_code"]
    high = safety.orderBy(F.col("safety").desc(), *tie).limit(k).select(F.lit("highest").alias("side"), *cols)
    low = safety.orderBy(F.col("safety").asc(), *tie).limit(k).select(F.lit("lowest").alias("side"), *cols)
    return high.unionByName(low)


def district_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    result = scored_panel(i)
    p = named(result.rows.where(F.col("score_int").isNotNull()), i.registry)
    means = p.groupBy("district", "unit").agg(F.avg("score_int").alias("mean_score"))
    banded = means.crossJoin(F.broadcast(result.cuts.select("q40", "q80")))
    band = (F.when(F.col("mean_score") >= F.col("q80"), F.lit("high"))
            .when(F.col("mean_score") >= F.col("q40"), F.lit("middle")).otherwise(F.lit("low")))
    return banded.select("district", "unit", "mean_score", band.alias("band"),
                         stats.rank_desc(F.col("mean_score"), ["district"]).alias("position"))


def describe_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    p = monthly_scores(spark, data_dir).where(F.col("score_int").isNotNull())
    return stats.describe(p.withColumn("v", F.col("score_int").cast("double")), ["year"], "v")


# ---------------------------------------------------------------- repairs and imputation

def score_imputed(i: PanelInputs) -> DataFrame:
    """Imputed rows scored with the observed panel's frozen bounds and cuts, graded after rounding."""
    observed = scored_panel(i)
    exposed = i.exposed()
    means = P.district_period_means(exposed.where(F.col("district").isNotNull()))
    imputed = P.impute_missing_units(i.registry, exposed, means).where(F.col("year") != EXCLUDED_YEAR)
    rates = P.patients_per_capita(i.disease, i.population).select("district", "patient_rate")
    imputed = imputed.join(rates, on="district", how="left")
    return score(imputed, bounds=observed.bounds, cuts=observed.cuts, grade_on_rounded=True).rows


def score_imputed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = score_imputed(PanelInputs.load(spark, data_dir))
    return rows.select("unit_code", "unit", "district", "year", "month", "exposure", "patient_rate",
                       *P.FACILITIES, "score", "score_int", "grade")


def clone_unit_periods(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    rollup = unit_month_rollup(i.readings, i.registry)
    copies = P.clone_unit_periods(rollup, i.registry, year)
    return copies.select("unit_code", "unit", "year", "month", "readings", "temp_avg", "noise_avg")


def split_retired_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scores with each retired unit's rows copied to all of its successors."""
    scores = named(monthly_scores(spark, data_dir), read_table(spark, data_dir, "unit_registry"))
    split = P.split_units(scores, read_table(spark, data_dir, "unit_successors"))
    return split.select("unit_code", "unit", "district", "year", "month", "score", "score_int", "grade")


PANEL_COLUMNS = ["unit_code", "unit", "district", "year", "month", "season", "readings", "exposure",
                 "pm25", "pm10", "temp_avg", "humidity_avg", "heat_index_avg", "noise_avg",
                 "high_temp_rate", "low_temp_rate", "humidity_rate", "noise_rate",
                 "hospitals", "park_area", "smoke_free_zones", "patient_rate",
                 "score", "score_int", "grade", "safety", "source"]


def risk_panel(i: PanelInputs) -> DataFrame:
    """Observed and imputed rows, observed winning, with safety and registry names."""
    observed = scored_panel(i).rows.withColumn("source", F.lit("observed"))
    imputed = score_imputed(i).withColumns({"source": F.lit("imputed"), "season": season("month")})
    imputed = imputed.join(observed.select(*P.PANEL_KEY), on=P.PANEL_KEY, how="left_anti")
    observed = named(observed, i.registry)
    both = observed.unionByName(imputed, allowMissingColumns=True)
    both = both.withColumn("safety", (F.lit(100) - F.col("score_int")).cast("int"))
    return both.select(*PANEL_COLUMNS)


def monthly_risk_panel(spark: SparkSession, data_dir: str, out_root: str | None = None,
                       successors: DataFrame | None = None, aliases: Mapping[str, str] | None = None,
                       patches: Mapping[int, Mapping[str, object]] | None = None) -> DataFrame:
    """Whole monthly job: write the scored, repaired panel and return it.

    Retired units are replaced by the units that took their place, as ``successors`` or else the
    ``unit_successors`` table names them.  ``aliases`` replaces romanised unit names of the readings before
    they are resolved; ``patches`` overwrites columns of the finished panel by unit code, successors included.
    """
    root = out_root or job_dir(spark, "monthly_risk_panel")
    inputs = PanelInputs.load(spark, data_dir)
    if aliases:
        inputs.readings = generic.replace_aliases(inputs.readings, "unit_en", aliases)
    if successors is None:
        successors = read_table(spark, data_dir, "unit_successors")
    panel = P.split_units(risk_panel(inputs), successors)
    if patches:
        panel = generic.patch_values(panel, "unit_code", patches)
    path = VersionedTable(spark, f"{root}/panel").write(panel)
    return spark.read.parquet(path)
