"""Streams stop and restart without loss or double counting; results equal the batch queries."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicgrid.plans import monthly_risk
from civicgrid.sources.tables import read_table
from civicgrid.streaming import incremental
from tests.compare import compare


def _split(data_dir, table, folder, parts, repeat_first=False):
    """Deliver one table as several files (the first again at the end when asked)."""
    os.makedirs(folder)
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    size = -(-t.num_rows // parts)
    chunks = [t.slice(i * size, size) for i in range(parts)]
    if repeat_first:
        chunks.append(chunks[0])
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _run_in_two_goes(start, files_first):
    """Process some files, stop, then restart from the same checkpoint for the rest."""
    q = start(max_files=files_first)
    q.processAllAvailable()
    q.stop()
    start(max_files=1).awaitTermination()


def _batch_of(query_df):
    import pandas as pd
    return query_df.toPandas() if not isinstance(query_df, pd.DataFrame) else query_df


@pytest.mark.parametrize("order", ["forward", "reverse"])
def test_incremental_rollup_equals_full_rebuild(spark, sf001, scratch, order):
    readings = read_table(spark, sf001, "risk_readings")
    registry = read_table(spark, sf001, "unit_registry")
    files = sorted(r[0] for r in readings.select("source_file").distinct().collect())
    first = files[:3] if order == "forward" else files[-3:]
    job = incremental.IncrementalRollup(spark, f"{scratch}/job")
    assert job.process(readings.where(F.col("source_file").isin(first)), registry) == first
    assert job.process(readings.where(F.col("source_file") == first[0]), registry) == []
    restarted = incremental.IncrementalRollup(spark, f"{scratch}/job")
    assert restarted.process(readings, registry) == [f for f in files if f not in first]
    full = monthly_risk.unit_month_risk_rollup(spark, sf001).select(*incremental.RESULT_SCHEMA.fieldNames())
    assert compare(restarted.read(), full.toPandas()) == []


def test_incremental_table_matches_rollup_after_each_file(spark, sf001, scratch, monkeypatch):
    readings = read_table(spark, sf001, "risk_readings")
    registry = read_table(spark, sf001, "unit_registry")
    files = sorted(r[0] for r in readings.select("source_file").distinct().collect())[:3]
    job, fold, seen = incremental.IncrementalRollup(spark, f"{scratch}/job"), incremental.IncrementalRollup._fold, []

    def fold_and_compare(self, name):
        fold(self, name)
        seen.append(name)
        full = monthly_risk.unit_month_rollup(readings.where(F.col("source_file").isin(seen)), registry)
        assert compare(self.read(), full.select(*incremental.RESULT_SCHEMA.fieldNames()).toPandas()) == []
    monkeypatch.setattr(incremental.IncrementalRollup, "_fold", fold_and_compare)
    job.process(readings.where(F.col("source_file").isin(files)), registry)
    assert seen == files
