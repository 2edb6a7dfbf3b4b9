"""Typed sensor readings from the raw sensor log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicgrid import rules
from civicgrid.functions.text import clean_name, nan_to_null
from civicgrid.functions.time import parse_sensor_time
from civicgrid.sources.versioned import VersionedTable

READING_COLUMNS = (
    "record_no", "serial", "ts", "collected_at", "zone_type", "district", "unit",
    *rules.SENSOR_MEASURES,
)


NAME_COLUMNS = ("zone_type", "district", "unit")


def typed_sensor_rows(rows: DataFrame) -> DataFrame:
    """Parse ``ts`` from ``ts_text``, trim names (empty becomes null) and turn NaN into null.

    Works on any subset of the raw columns (``ts_text`` must be present).
    """
    out = []
    for c in rows.columns:
        if c == "ts_text":
            out += [parse_sensor_time("ts_text").alias("ts"), F.col("ts_text")]
        elif c in NAME_COLUMNS:
            out.append(clean_name(c).alias(c))
        elif c in rules.SENSOR_MEASURES:
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def _raw_columns(columns: tuple[str, ...] | None) -> list[str]:
    if columns is None:
        return ["record_no", "serial", "ts_text", "collected_at", *NAME_COLUMNS, *rules.SENSOR_MEASURES]
    raw = ["record_no", "ts_text"]
    raw += [c for c in columns if c not in ("record_no", "ts", "ts_text")]
    return list(dict.fromkeys(raw))


def parse_sensor_rows(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per record_no with ``ts`` parsed, names trimmed and NaN as null.

    Rows sharing a record_no are whole copies of one delivery, so dropping
    exact repeats of any column subset that includes record_no leaves one row
    per record_no.  Only the columns a job needs are scanned and compared;
    ``distinct`` runs as a hash aggregation with map-side combining (a keyed
    ``dropDuplicates`` keeps string columns in a sort-based aggregate) and
    spreads rows by their content, so no record_no can be hot.
    """
    return typed_sensor_rows(raw.select(*_raw_columns(columns)).distinct())


def sensor_readings(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed readings: delivered rows with a usable measuring time (``columns`` picks what is kept)."""
    keep = list(columns) if columns is not None else list(READING_COLUMNS)
    return parse_sensor_rows(raw, columns).where(F.col("ts").isNotNull()).select(*keep)


def sensor_quarantine(raw: DataFrame) -> DataFrame:
    """Deliveries whose time text is null or not a valid date-time."""
    return (
        parse_sensor_rows(raw, ("serial", "collected_at")).where(F.col("ts").isNull())
        .select("record_no", "serial", "ts_text", "collected_at",
                F.lit("unusable measuring time").alias("reason"))
    )


def write_sensor_readings(raw: DataFrame, readings_root: str, quarantine_root: str) -> tuple[str, str]:
    """Write the typed table and its quarantine as new versions; a rerun replaces both.

    Each is its own scan: rows are told apart by their time before they are
    de-duplicated, and the quarantine reads four columns only.
    """
    spark = raw.sparkSession
    return (VersionedTable(spark, readings_root).write(sensor_readings(raw)),
            VersionedTable(spark, quarantine_root).write(sensor_quarantine(raw)))
