"""civicgrid: neighbourhood health-risk analytics on Spark.

Raw city sensor logs, hourly readings, air-quality records and facility
registers become per-neighbourhood static and monthly risk scores, a
multi-layer score table, and the snapshot, trend and overview queries served
from it.  Every operator takes and returns a Spark ``DataFrame``.
"""

__all__ = ["rules", "schemas", "session"]
