"""Score table jobs: load delivered layers and annual safety, read, delete, and serve queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from civicgrid import schemas
from civicgrid.operators import lookup, regions
from civicgrid.operators.cleaning import keep_first
from civicgrid.operators.reports import annual_scorecard
from civicgrid.operators import store as S
from civicgrid.plans import monthly_risk
from civicgrid.session import job_dir
from civicgrid.sources.tables import read_table
from civicgrid.sources.versioned import VersionedTable
from civicgrid.streaming.sinks import AppendOnceLog

# Stored rows carry the record number they came from, so later deliveries can be compared with them.
TABLE_SCHEMA = StructType([*schemas.SCORE_TABLE.fields, StructField("record_no", LongType())])
NAMES_SCHEMA = StructType([StructField("unit_code", LongType()), StructField("name_record", LongType()),
                           StructField("health_unit", StringType()), StructField("health_district", StringType())])
BATCHES_SCHEMA = StructType([StructField("batch_id", LongType())])


class ScoreStore:
    """The score table plus what its upserts need to stay exact across batches.

    ``table`` holds the rows; ``names`` the first (lowest record number)
    health row of every code seen so far, which names expenses rows even
    after that row lost an upsert.  A micro-batch is upserted by writing its
    own rows to ``changes``, where a replay is recognised by its id; readers
    merge them with the table.  ``applied`` lists the micro-batches that the
    stored table version holds already.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/table", TABLE_SCHEMA)
        self.names = VersionedTable(spark, f"{self.root}/health_names", NAMES_SCHEMA)
        self.changes = AppendOnceLog(spark, f"{self.root}/changes")
        self.applied = VersionedTable(spark, f"{self.root}/applied_batches", BATCHES_SCHEMA)

    def load(self, scores: DataFrame, annual: DataFrame | None = None, batch_id: int | None = None) -> bool:
        """Upsert one delivery (plus safety rows when ``annual`` is given); False if the batch was applied.

        A micro-batch costs what its own rows cost.  The stored table takes up
        the changes whenever the number of micro-batches has doubled, so a
        stream of n of them rewrites it about log2(n) times.
        """
        if batch_id is not None and self.changes.committed(batch_id):
            return False
        delivered = S.delivered(scores)
        if batch_id is None or annual is not None:
            self._store(delivered, annual)
        if batch_id is not None:
            self.changes.append(delivered, batch_id)
            if (batch_id + 1).bit_count() == 1:
                self._store()
        return True

    def _open_changes(self) -> DataFrame | None:
        """Rows of the micro-batches that the stored table lacks; None if it holds all."""
        applied = {r["batch_id"] for r in self.applied.read_or_empty().collect()}
        if applied.issuperset(self.changes.committed()):
            return None
        return self.changes.read(schemas.LAYER_SCORES, applied)

    def _first_names(self, delivered: DataFrame) -> DataFrame:
        return keep_first(self.names.read_or_empty().unionByName(S.health_names(delivered)), ["unit_code"], ["name_record"])

    def _upserted(self, delivered: DataFrame, names: DataFrame, annual: DataFrame | None = None) -> DataFrame:
        """The stored table with ``delivered`` rows (and annual safety) merged into it."""
        updates = S.latest_per_key(S.conform(delivered, names))
        if annual is not None:
            updates = updates.unionByName(S.safety_rows(names, annual))
        return S.rename_expenses(S.merge(self.table.read_or_empty(), updates), names)

    def _store(self, delivered: DataFrame | None = None, annual: DataFrame | None = None) -> None:
        """Write the next table version, with all changes; merging one again after a failure alters nothing."""
        parts = [rows for rows in (self._open_changes(), delivered) if rows is not None]
        if not parts:
            return
        rows = reduce(DataFrame.unionByName, parts)
        self.names.write(self._first_names(rows))
        self.table.write(self._upserted(rows, self.names.read(), annual))
        self._mark_applied()

    def _mark_applied(self) -> None:
        done = [(batch_id,) for batch_id in self.changes.committed()]
        if done:
            self.applied.write(self.table.spark.createDataFrame(done, BATCHES_SCHEMA))

    def replace(self, rows: DataFrame, names: DataFrame) -> None:
        """Make ``rows`` the whole table; what earlier loads left and a rebuild doesn't make is gone."""
        self.names.write(names)
        self.table.write(rows.select(*S.COLUMNS, S.VERSION))
        self._mark_applied()

    def read(self) -> DataFrame:
        changes = self._open_changes()
        table = self.table.read_or_empty() if changes is None else self._upserted(changes, self._first_names(changes))
        return table.select(*S.COLUMNS)


def scores_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table as one load of the data folder would leave it (lazy, nothing written)."""
    rows = S.batch_rows(read_table(spark, data_dir, "layer_scores"), read_table(spark, data_dir, "safety_annual"))
    return rows.select(*S.COLUMNS)


def load_score_layers(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the delivered layers and annual safety into a fresh score table; count rejected rows."""
    root = out_root or job_dir(spark, "score_table")
    store = ScoreStore(spark, root)
    scores = read_table(spark, data_dir, "layer_scores")
    store.load(scores, read_table(spark, data_dir, "safety_annual"))
    VersionedTable(spark, f"{root}/rejected").write(S.rejected_counts(scores))
    return store.read()


def publish_city_scores(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the served score table from raw readings and deliveries, and return it.

    Health scores come from the monthly panel, those delivered are left out.  The
    other delivered layers and annual safety follow, named after the earliest
    health row of each unit.  Rejected rows are counted beside the table.
    """
    root = out_root or job_dir(spark, "city_scores")
    panel = monthly_risk.monthly_risk_panel(spark, data_dir, root)
    scores = read_table(spark, data_dir, "layer_scores")
    health = S.computed_health(panel)
    names = S.earliest_names(health)
    delivered = S.delivered(scores).where(F.col("layer") != "health")
    rows = health.unionByName(S.latest_per_key(S.conform(delivered, names))).unionByName(
        S.safety_rows(names, read_table(spark, data_dir, "safety_annual")))
    store = ScoreStore(spark, root)
    store.replace(rows, names)
    VersionedTable(spark, f"{root}/rejected").write(S.rejected_counts(scores))
    return store.read()


def score_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each delivery batch added, changed, repeated or had rejected, per layer."""
    return S.delivery_report(read_table(spark, data_dir, "layer_scores"))


def read_layer(table: DataFrame, layer: str) -> DataFrame:
    S.check_layer(layer)
    return table.where(F.col("layer") == layer)


def read_layer_scores(spark: SparkSession, data_dir: str, layer: str = "hvac") -> DataFrame:
    return read_layer(scores_of(spark, data_dir), layer)


def delete_scores(spark: SparkSession, data_dir: str, empty_layer: str = "hvac", code_layer: str = "health",
                  out_root: str | None = None) -> DataFrame:
    """Delete one district's codes from a layer and empty another; report rows lost per layer.

    The district is the registry district with the smallest 5-digit prefix.
    The table is rewritten as a new version without the deleted rows.
    """
    S.check_layer(empty_layer)
    S.check_layer(code_layer)
    root = out_root or job_dir(spark, "score_table")
    store = ScoreStore(spark, root)
    store.load(read_table(spark, data_dir, "layer_scores"), read_table(spark, data_dir, "safety_annual"))
    table = store.table
    before = table.read()
    registry = read_table(spark, data_dir, "unit_registry")
    prefixed = registry.withColumn("_prefix", F.substring(F.col("unit_code").cast("string"), 1, 5))
    first = prefixed.agg(F.min("_prefix").alias("_prefix"))
    codes = prefixed.join(first, on="_prefix", how="left_semi").select("unit_code")
    table.write(S.delete_rows(before, codes, code_layer, (empty_layer,)))
    after = table.read()
    counts_before = before.groupBy("layer").agg(F.count(F.lit(1)).alias("_before"))
    counts_after = after.groupBy("layer").agg(F.count(F.lit(1)).alias("remaining"))
    out = counts_before.join(counts_after, on="layer", how="left")
    return out.select("layer", (F.col("_before") - F.coalesce("remaining", F.lit(0))).alias("deleted"),
                      F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining"))


def safety_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.safety_long_form(read_table(spark, data_dir, "safety_annual"))


def expand_safety_to_units(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "unit_registry").select("unit_code", "unit", "district")
    return S.expand_to_units(S.safety_long_form(read_table(spark, data_dir, "safety_annual")), registry)


def district_from_code(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = read_table(spark, data_dir, "layer_scores").select("unit_code").distinct()
    return regions.district_from_code(codes, read_table(spark, data_dir, "unit_registry"))


def layer_snapshot(spark: SparkSession, data_dir: str, layer: str = "health", year: int = 2026,
                   month: int = 4) -> DataFrame:
    return lookup.layer_snapshot(scores_of(spark, data_dir), layer, year, month)


def overall_snapshot(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    return lookup.overall_snapshot(scores_of(spark, data_dir), year, month)


def annual_safety_snapshot(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return lookup.annual_snapshot(scores_of(spark, data_dir), year)


def unit_detail(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    return lookup.unit_detail(scores_of(spark, data_dir), year, month)


def layer_trend(spark: SparkSession, data_dir: str, layer: str = "comfort", year: int = 2026,
                month: int = 4) -> DataFrame:
    return lookup.layer_trend(scores_of(spark, data_dir), layer, year, month)


def overall_trend(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    return lookup.overall_trend(scores_of(spark, data_dir), year, month)


def annual_safety_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.annual_trend(scores_of(spark, data_dir))


def unit_overview(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    return lookup.unit_overview(scores_of(spark, data_dir), year, month)


def annual_safety_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_scorecard(S.safety_long_form(read_table(spark, data_dir, "safety_annual")))
