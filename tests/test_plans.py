"""Plan shape: jobs stay on the JVM and scans read only what they use."""

import pytest

from tests.queries import query

LAZY_QUERIES = [
    "sensor_null_profile", "null_out_of_range_measures", "interpolate_sensor_gaps", "sensor_calendar_features",
    "sensor_stress_view", "describe_sensor_temperature", "approx_district_noise_quantiles", "sensor_coverage",
    "approx_distinct_sensors", "reading_heat_index", "seasonal_temperature_filter", "reading_risk_flags",
    "resolve_reading_units", "audit_unit_hierarchy", "unit_month_risk_rollup", "monthly_air_means",
    "patients_per_capita", "carry_facility_attributes", "static_unit_features", "static_risk_grades",
    "flatten_air_payloads", "district_air_means", "hospital_unit_counts", "layer_snapshot", "overall_trend",
    "unit_overview", "annual_safety_scorecard", "district_from_code", "expand_safety_to_units",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, tiny, name):
    plan = _plan(query(name)(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_sensor_projection_reads_only_needed_columns(spark, tiny):
    plan = _plan(query("district_temperatures")(spark, tiny))
    scan = [line for line in plan.splitlines() if "sensor_log" in line and "ReadSchema" in line]
    assert scan and "vibration" not in scan[0] and "lux_mean" not in scan[0]


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(query("hospital_unit_counts")(spark, tiny))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status," in plan


def test_readings_are_rolled_up_by_hash(spark, tiny):
    lines = _plan(query("unit_month_risk_rollup")(spark, tiny)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "risk_readings" in line)
    aggregates = [line for line in lines[:scan] if "Aggregate(" in line]
    assert all("HashAggregate" in line for line in aggregates[-2:])
