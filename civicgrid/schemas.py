"""Declared schemas of the raw input tables (no inference on read)."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _D, _L, _I, _T = StringType(), DoubleType(), LongType(), IntegerType(), TimestampNTZType()

SENSOR_LOG = _struct(
    ("serial", _S), ("model", _S), ("record_no", _S), ("ts_text", _S), ("collected_at", _T),
    ("zone_type", _S), ("district", _S), ("unit", _S),
    *[(f"{m}_{s}", _D) for m in ("temp", "humidity", "lux", "uv", "noise") for s in ("mean", "max", "min")],
    ("vibration_x", _D), ("vibration_y", _D), ("vibration_z", _D),
)

RISK_READINGS = _struct(
    ("ts_text", _S), ("source_file", _S), ("district_en", _S), ("unit_en", _S),
    ("temp", _D), ("humidity", _D), ("noise", _D), ("uv", _D),
    ("vibration_x", _D), ("vibration_y", _D), ("vibration_z", _D),
    ("hospitals", _D), ("park_area", _D), ("smoke_free_zones", _D),
)

AIR_HISTORY = _struct(("station", _S), ("stamp", _S), ("pm25", _S), ("pm10", _S))

AIR_PAYLOADS = _struct(("payload_id", _L), ("fetched_at", _T), ("body", _S))

HOSPITALS = _struct(
    ("hospital_id", _L), ("name", _S), ("kind", _S), ("status", _S),
    ("road_address", _S), ("lot_address", _S), ("x", _D), ("y", _D),
)

SMOKE_FREE_ZONES = _struct(
    ("zone_id", _L), ("district", _S), ("name", _S), ("kind", _S), ("lat", _D), ("lon", _D),
)

PARKS = _struct(
    ("park_id", _L), ("name", _S), ("area_text", _S), ("district", _S), ("lon", _D), ("lat", _D),
)

LAYER_SCORES = _struct(
    ("record_no", _L), ("batch_id", _L), ("layer", _S), ("unit_code", _L), ("unit", _S),
    ("district", _S), ("year", _I), ("month", _I), ("score", _D), ("grade", _I),
)

UNIT_REGISTRY = _struct(
    ("unit_code", _L), ("province", _S), ("district", _S), ("district_en", _S),
    ("unit", _S), ("unit_en", _S),
)

DISEASE_REPORT = _struct(
    ("row_no", _I), ("disease", _S), ("province", _S), ("district", _S),
    ("patients", _L), ("patients_1", _L),
)

POPULATION_REPORT = _struct(
    ("row_no", _I), ("district", _S), ("unit", _S), ("item", _S), ("population", _L),
)

SAFETY_ANNUAL = _struct(
    ("district", _S),
    *[pair for y in range(2017, 2025) for pair in ((f"score_{y}", _D), (f"grade_{y}", _I))],
)

# Retired units and the units that took their place, one row per successor.
UNIT_SUCCESSORS = _struct(("successor_code", _L), ("successor_unit", _S), ("retired_code", _L))

# Rows of the score table, one per (layer, unit_code, year, month).
SCORE_TABLE = _struct(
    ("layer", _S), ("unit_code", _L), ("unit", _S), ("district", _S),
    ("year", _I), ("month", _I), ("score", _I), ("grade", _I),
)

TABLES: dict[str, StructType] = {
    "sensor_log": SENSOR_LOG,
    "risk_readings": RISK_READINGS,
    "air_history": AIR_HISTORY,
    "air_payloads": AIR_PAYLOADS,
    "hospitals": HOSPITALS,
    "smoke_free_zones": SMOKE_FREE_ZONES,
    "parks": PARKS,
    "layer_scores": LAYER_SCORES,
    "unit_registry": UNIT_REGISTRY,
    "disease_report": DISEASE_REPORT,
    "population_report": POPULATION_REPORT,
    "safety_annual": SAFETY_ANNUAL,
    "unit_successors": UNIT_SUCCESSORS,
}
