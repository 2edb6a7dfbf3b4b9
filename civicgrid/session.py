"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs write typed tables, score-table versions and stream checkpoints under
the folder named by ``spark.checkpoint.dir``.  A session without that setting
only gets one when it runs in local mode (tests, laptops); on a cluster the
setting must name shared storage, because executors can be lost at any time
and a machine-local folder would lose their output with them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT = "civicgrid"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="civicgrid-")
        sc.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/{_ROOT}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` once to a fresh folder below the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the plan a single
    time (a reliable checkpoint of an unpersisted plan runs it twice: once to
    count, once to save).  Used for small intermediate tables that several
    later steps read, such as the unit x month panel.
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, 'stage')}/{label}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
