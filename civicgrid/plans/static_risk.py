"""Static health risk: facility, air and disease features per neighbourhood, scored and graded.

One row per registry neighbourhood; every register is aggregated to district
or unit level before it is joined to that spine, so the joins stay
dimension-sized whatever the size of the registers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicgrid import rules
from civicgrid.functions.text import is_valid_district
from civicgrid.operators import facilities as fac
from civicgrid.operators import ml, scoring, stats
from civicgrid.operators.cleaning import keep_first
from civicgrid.operators.generic import merge_outer
from civicgrid.sources import air as air_src
from civicgrid.sources import registry as reg_src
from civicgrid.session import job_dir, materialize
from civicgrid.sources.tables import read_table
from civicgrid.sources.versioned import VersionedTable

FEATURES = ["pm25", "pm10", "patients", "hospitals", "smoke_free_zones", "park_area"]
SCALED_FEATURES = [f"{f}_scaled" for f in FEATURES]


def city_patients(disease: DataFrame) -> DataFrame:
    """Patients of each district's first row in the disease report."""
    cases = disease.where((F.col("province") == rules.CITY_PROVINCE) & F.col("district").isNotNull())
    return keep_first(cases.select("district", "row_no", "patients"), ["district"], ["row_no"]).drop("row_no")


def static_features(registry: DataFrame, hospitals: DataFrame, zones: DataFrame, parks: DataFrame,
                    payloads: DataFrame, disease: DataFrame) -> DataFrame:
    spine = registry.select("district", "unit").distinct()
    items = air_src.payload_items(payloads, result_code="00")
    districts = merge_outer({
        "smoke_free_zones": fac.smoke_free_zone_counts(zones).withColumnRenamed("zones", "smoke_free_zones"),
        "parks": fac.park_areas(parks).where(F.col("district").isNotNull()).groupBy("district").agg(
            F.sum("area").alias("park_area")),
        "air": fac.district_air_means(items).select("district", "pm25", "pm10"),
        "disease": city_patients(disease)}, on=["district"])
    out = (spine.join(fac.hospital_unit_counts(hospitals), on=["district", "unit"], how="left")
           .join(districts, on="district", how="left"))
    return out.select("district", "unit",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                        for c in ("hospitals", "smoke_free_zones", "park_area", "pm25", "pm10", "patients")])


def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility, air and disease figures of every district name that any source has.

    Names are kept as stored, so a padded one has a row of its own; ``missing`` tells which sources lack a name, and
    their figures are 0.  Names that are no district's are left out.
    """
    hospitals, zones, parks, payloads, disease = (read_table(spark, data_dir, n) for n in (
        "hospitals", "smoke_free_zones", "parks", "air_payloads", "disease_report"))
    items = air_src.payload_items(payloads, result_code="00")
    merged = merge_outer({
        "hospitals": fac.hospital_unit_counts(hospitals).groupBy("district").agg(F.sum("hospitals").alias("hospitals")),
        "smoke_free_zones": fac.smoke_free_zone_counts(zones).withColumnRenamed("zones", "smoke_free_zones"),
        "parks": fac.park_area_by_district(parks).select("district", "park_area"),
        "air": fac.district_air_means(items).select("district", "pm25", "pm10"),
        "disease": city_patients(disease)}, on=["district"])
    figures = [c for c in merged.columns if c not in ("district", "missing")]
    return merged.where(is_valid_district("district")).select(
        "district", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures], "missing")


def _load(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in
            ("unit_registry", "hospitals", "smoke_free_zones", "parks", "air_payloads", "disease_report")]


def static_unit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return it."""
    return materialize(static_features(*_load(spark, data_dir)), "static_unit_features")


def risk_grades(features: DataFrame,
                weights: rules.StaticScoreWeights = rules.StaticScoreWeights()) -> DataFrame:
    """Scale features to 0-100 over all rows, score, grade by quartiles (a score on a cut goes up)."""
    bounds = scoring.fit_minmax(features, FEATURES)
    scaled = scoring.apply_minmax(features, bounds, {f: f"{f}_scaled" for f in FEATURES}, scale=100.0)
    scored = scaled.withColumn("risk", scoring.static_score(weights))
    cuts = scoring.fit_cuts(scored, "risk", rules.QUARTILE_PROBS, scoring.QUARTILE_NAMES)
    graded = scored.crossJoin(F.broadcast(cuts)).withColumn(
        "grade", scoring.grade_below(F.col("risk"), scoring.QUARTILE_NAMES).cast("int"))
    return graded.select("district", "unit", *SCALED_FEATURES, "risk", "grade")


def static_risk_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_grades(static_unit_features(spark, data_dir))


def static_risk_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return stats.histogram(static_risk_grades(spark, data_dir), "risk", bins)


def unmatched_hospital_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.unmatched_hospital_units(read_table(spark, data_dir, "hospitals"),
                                        read_table(spark, data_dir, "unit_registry"))


def hospital_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.hospital_unit_counts(read_table(spark, data_dir, "hospitals"))


def lot_address_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.lot_address_units(read_table(spark, data_dir, "hospitals"))


def smoke_free_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.smoke_free_zone_counts(read_table(spark, data_dir, "smoke_free_zones"))


def park_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.park_area_by_district(read_table(spark, data_dir, "parks"))


def valid_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.valid_district_names(read_table(spark, data_dir, "smoke_free_zones"),
                                    read_table(spark, data_dir, "parks"))


def flatten_air_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of all stored responses; the number of rejected responses is written beside them."""
    materialize(rejected_air_payloads(spark, data_dir), "rejected_air_payloads")
    return air_src.payload_items(read_table(spark, data_dir, "air_payloads")).select(*air_src.ITEM_COLUMNS)


def rejected_air_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of stored responses that are not JSON or carry no item list."""
    return air_src.rejected_payloads(read_table(spark, data_dir, "air_payloads")).agg(
        F.count(F.lit(1)).alias("rejected"))


def district_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    items = air_src.payload_items(read_table(spark, data_dir, "air_payloads"), result_code="00")
    return fac.district_air_means(items)


def parse_region_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "unit_registry")
    return reg_src.parse_region_names(reg_src.registry_response(registry))


def ingest_air_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write typed station-hour rows and the quarantine of invalid stamps; return the typed rows."""
    root = out_root or job_dir(spark, "air_history")
    air = read_table(spark, data_dir, "air_history")
    path = VersionedTable(spark, f"{root}/rows").write(air_src.typed_air_history(air))
    VersionedTable(spark, f"{root}/quarantine").write(air_src.air_history_quarantine(air))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- grade forest

def stratified_grade_split(spark: SparkSession, data_dir: str) -> DataFrame:
    grades = static_risk_grades(spark, data_dir)
    return ml.stratified_split(grades, "grade", ["district", "unit"]).select("district", "unit", "grade", "split")


class GradeForest:
    """Train (or reuse) the static grade forest for one data folder.

    The split is materialised once so training and evaluation see
    the same rows without recomputing the feature job; the fitted model is
    saved under the run folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_root: str | None = None,
                 params: rules.ForestParams = rules.ForestParams()):
        self.params = params
        grades = static_risk_grades(spark, data_dir)
        self.rows = materialize(ml.stratified_split(grades, "grade", ["district", "unit"], params), "grade_split")
        self.model = ml.train_forest(self.rows.where(F.col("split") == "train"), SCALED_FEATURES, "grade", params)
        self.model_path = f"{out_root or job_dir(spark, 'static_grade_forest')}/model"
        self.model.write().save(self.model_path)

    def test_predictions(self) -> DataFrame:
        test = self.rows.where(F.col("split") == "test")
        return ml.predict(self.model, test).select("district", "unit", "grade", "prediction")

    def all_predictions(self) -> DataFrame:
        return ml.predict(self.model, self.rows).select("district", "unit", "grade", "prediction")


def importances(forest: GradeForest) -> DataFrame:
    found = ml.feature_importances(forest.model, SCALED_FEATURES)
    return found.withColumn("feature", F.regexp_replace("feature", "_scaled$", ""))


def train_static_grade_forest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Train and save the forest, with its test report and feature importances beside it."""
    root = out_root or job_dir(spark, "static_grade_forest")
    forest = GradeForest(spark, data_dir, root)
    predictions = materialize(forest.test_predictions(), "test_predictions")
    ml.classification_report(predictions).write.parquet(f"{root}/report")
    importances(forest).write.parquet(f"{root}/importances")
    return predictions


def grade_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.classification_report(GradeForest(spark, data_dir).test_predictions())


def static_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return importances(GradeForest(spark, data_dir))


def predict_static_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return GradeForest(spark, data_dir).all_predictions()
