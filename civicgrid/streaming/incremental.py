"""Incremental monthly rollup: fold each newly arrived readings file into the unit-month table.

Mergeable partial sums (rows, sums and counts of the means, flag counts) per
(source_file, unit_code, year, month) are computed for all new files in one
pass and stored.  Files are then folded in one by one from that store: each
recomputes only the unit-months it touches, so after every file the table
equals a full rebuild over the files seen so far.  A record of processed files
makes a restart skip them, and reprocessing one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from civicgrid.operators import panel as P
from civicgrid.plans.monthly_risk import resolved_readings
from civicgrid.session import job_dir
from civicgrid.sources.tables import read_table
from civicgrid.sources.versioned import VersionedTable

KEY = P.PANEL_KEY
_S, _L, _I, _D = StringType(), LongType(), IntegerType(), DoubleType()


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PARTIAL_SCHEMA = _struct(("source_file", _S), ("unit_code", _L), ("year", _I), ("month", _I), ("readings", _L),
                         ("temp_sum", _D), ("temp_n", _L), ("noise_sum", _D), ("noise_n", _L), ("high_temp_n", _L))
RESULT_SCHEMA = _struct(("unit_code", _L), ("year", _I), ("month", _I), ("readings", _L), ("temp_avg", _D),
                        ("noise_avg", _D), ("high_temp_rate", _D))
FILES_SCHEMA = _struct(("source_file", _S))


def file_partials(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Mergeable per-(file, unit, month) sums of resolved, filtered readings."""
    r = P.with_heat_and_flags(resolved_readings(readings, registry))
    r = r.withColumns({"year": F.year("ts"), "month": F.month("ts")})
    return r.groupBy("source_file", *KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temp").alias("temp_sum"), F.count("temp").alias("temp_n"),
        F.sum("noise").alias("noise_sum"), F.count("noise").alias("noise_n"),
        F.sum("high_temp").cast("long").alias("high_temp_n"))


def combine(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy(*KEY).agg(
        F.sum("readings").alias("readings"), F.sum("temp_sum").alias("_ts"), F.sum("temp_n").alias("_tn"),
        F.sum("noise_sum").alias("_ns"), F.sum("noise_n").alias("_nn"), F.sum("high_temp_n").alias("_h"))
    return agg.select(*KEY, F.col("readings").cast("long").alias("readings"),
                      F.when(F.col("_tn") > 0, F.col("_ts") / F.col("_tn")).alias("temp_avg"),
                      F.when(F.col("_nn") > 0, F.col("_ns") / F.col("_nn")).alias("noise_avg"),
                      (F.col("_h") / F.col("readings")).alias("high_temp_rate"))


class IncrementalRollup:
    def __init__(self, spark: SparkSession, root: str):
        self.partials = VersionedTable(spark, f"{root}/partials", PARTIAL_SCHEMA)
        self.result = VersionedTable(spark, f"{root}/result", RESULT_SCHEMA)
        self.files = VersionedTable(spark, f"{root}/processed_files", FILES_SCHEMA)

    def process(self, readings: DataFrame, registry: DataFrame) -> list[str]:
        """Fold in every file of ``readings`` not processed before, by name; return their names.

        Rows without a file name count as one file with an empty name.
        """
        named = readings.withColumn("source_file", F.coalesce("source_file", F.lit("")))
        done = self.files.read_or_empty()
        new = named.join(done, on="source_file", how="left_anti")
        names = sorted(r["source_file"] for r in new.select("source_file").distinct().collect())
        if names:
            kept = self.partials.read_or_empty().join(done, on="source_file", how="left_semi")
            self.partials.write(kept.unionByName(file_partials(new, registry)))
        for name in names:
            self._fold(name)
        return names

    def _fold(self, source_file: str) -> None:
        """Recompute the unit-months of one stored file; it counts as processed once they are written."""
        spark = self.files.spark
        seen = self.files.read_or_empty().unionByName(spark.createDataFrame([(source_file,)], FILES_SCHEMA))
        partials = self.partials.read().join(seen, on="source_file", how="left_semi")
        touched = self.partials.read().where(F.col("source_file") == source_file).select(*KEY).distinct()
        recomputed = combine(partials.join(touched, on=KEY, how="left_semi"))
        old = self.result.read_or_empty().join(touched, on=KEY, how="left_anti")
        self.result.write(old.unionByName(recomputed).coalesce(1))
        self.files.write(seen.coalesce(1))

    def read(self) -> DataFrame:
        return self.result.read_or_empty()


def incremental_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every readings file of the folder into a fresh table."""
    job = IncrementalRollup(spark, job_dir(spark, "incremental_rollup"))
    job.process(read_table(spark, data_dir, "risk_readings"), read_table(spark, data_dir, "unit_registry"))
    return job.read()
