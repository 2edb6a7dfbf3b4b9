"""Constants the scores and checks are defined by.

They are plain data so callers can pass their own variants; every operator
takes the relevant rule as an argument with these as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Inclusive physically valid ranges of the sensor measures: column -> (low, high).
SENSOR_VALID_RANGES: dict[str, tuple[float, float]] = {
    "temp_mean": (-30.0, 50.0),
    "temp_max": (-30.0, 60.0),
    "temp_min": (-40.0, 50.0),
    "humidity_mean": (0.0, 100.0),
    "humidity_max": (0.0, 100.0),
    "humidity_min": (0.0, 100.0),
    "lux_mean": (0.0, 200000.0),
    "lux_max": (0.0, 200000.0),
    "lux_min": (0.0, 200000.0),
    "uv_mean": (0.0, 20.0),
    "uv_max": (0.0, 20.0),
    "uv_min": (0.0, 20.0),
    "noise_mean": (0.0, 120.0),
    "noise_max": (0.0, 140.0),
    "noise_min": (0.0, 120.0),
}

# The 18 measure columns of a sensor row, in table order.
SENSOR_MEASURES: tuple[str, ...] = (
    "temp_mean", "temp_max", "temp_min",
    "humidity_mean", "humidity_max", "humidity_min",
    "lux_mean", "lux_max", "lux_min",
    "uv_mean", "uv_max", "uv_min",
    "noise_mean", "noise_max", "noise_min",
    "vibration_x", "vibration_y", "vibration_z",
)

# Mean measures that gap filling works on.
SENSOR_MEAN_MEASURES: tuple[str, ...] = (
    "temp_mean", "humidity_mean", "lux_mean", "uv_mean", "noise_mean",
)

# A column is sparse, and dropped by cleaning, when its null ratio reaches this.
SPARSE_NULL_RATIO = 0.9

# Heat index polynomial for T >= 27 C: (power of T, power of RH) -> coefficient.
HEAT_INDEX_THRESHOLD = 27.0
HEAT_INDEX_COEFFICIENTS: dict[tuple[int, int], float] = {
    (0, 0): -8.78469475556,
    (1, 0): 1.61139411,
    (0, 1): 2.33854883889,
    (1, 1): -0.14611605,
    (2, 0): -0.012308094,
    (0, 2): -0.0164248277778,
    (2, 1): 0.002211732,
    (1, 2): 0.00072546,
    (2, 2): -0.000003582,
}

# Seasonal temperature ceilings: winter (Dec-Feb), summer (Jun-Aug), other months.
WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)
CEILING_WINTER = 30.0
CEILING_SUMMER = 40.0
CEILING_OTHER = 35.0

# Season labels by month: spring 3-5, summer 6-8, autumn 9-11, otherwise winter.
SEASON_SPRING = "봄"
SEASON_SUMMER = "여름"
SEASON_AUTUMN = "가을"
SEASON_WINTER = "겨울"

# Per-reading risk flag thresholds.
FLAG_HEAT_INDEX_ABOVE = 35.0
FLAG_COLD_BELOW = 5.0
FLAG_DRY_BELOW = 30.0
FLAG_HUMID_ABOVE = 80.0
FLAG_NOISE_ABOVE = 55.0


@dataclass(frozen=True)
class Tier:
    """One exposure factor: weight and per-level thresholds (level 1 first).

    ``above`` thresholds trigger on value > t, ``below`` on value < t; a level
    may carry both (a band outside which the level applies).  The highest true
    level counts and a null value adds nothing.
    """

    column: str
    weight: float
    above: tuple[float | None, ...] = ()
    below: tuple[float | None, ...] = ()


# Exposure tiers over monthly means (weight, thresholds for levels 1, 2, 3).
EXPOSURE_TIERS: tuple[Tier, ...] = (
    Tier("pm25", 0.20, above=(15.0, 25.0, 35.0)),
    Tier("pm10", 0.10, above=(50.0, 100.0)),
    Tier("heat_index_avg", 0.18, above=(30.0, 35.0, 40.0)),
    Tier("temp_avg", 0.08, below=(10.0, 5.0, 0.0)),
    Tier("humidity_avg", 0.08, above=(70.0, 80.0, 90.0), below=(40.0, 30.0, 20.0)),
    Tier("noise_avg", 0.09, above=(55.0, 65.0, 70.0)),
)


@dataclass(frozen=True)
class MonthlyScoreWeights:
    """Weights of the 0-100 monthly risk score over 0-1 scaled features."""

    exposure: float = 0.73
    hospitals_inverted: float = 0.10
    patient_rate: float = 0.07
    park_inverted: float = 0.08
    zones_inverted: float = 0.05
    offset: float = -0.03


@dataclass(frozen=True)
class StaticScoreWeights:
    """Weights of the static risk score over 0-100 scaled features."""

    pm25: float = 0.30
    pm10: float = 0.15
    patients: float = 0.25
    hospitals_inverted: float = 0.20
    zones_inverted: float = 0.05
    park_inverted: float = 0.05


QUINTILE_PROBS: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)
QUARTILE_PROBS: tuple[float, ...] = (0.25, 0.5, 0.75)

# Layers of the score table, in name-priority order.
LAYERS: tuple[str, ...] = ("health", "comfort", "safety", "hvac", "expenses")
# Layers delivered as score rows (safety comes from the annual district table).
DELIVERED_LAYERS: tuple[str, ...] = ("health", "comfort", "expenses", "hvac")
SAFETY_YEARS: tuple[int, ...] = tuple(range(2017, 2025))
DEFAULT_GRADE = 3

# Status of an open medical facility in the hospital register.
OPEN_HOSPITAL_STATUS = "영업/정상"
# Province value of city rows in the disease report.
CITY_PROVINCE = "서울"
# Report markers: totals in the disease report, grand total / subtotal / all-items in the population report.
DISEASE_TOTAL = "계"
POPULATION_GRAND_TOTAL = "합계"
POPULATION_SUBTOTAL = "소계"
POPULATION_ALL_ITEMS = "계"
PER_CAPITA_BASE = 100000.0


@dataclass(frozen=True)
class RegionPatterns:
    """Regular expressions that pull region names out of free text (group 1)."""

    district_from_road: str = r"서울특별시 (\S+구)"
    unit_from_road: str = r"\(([가-힣]+동)\)"
    district_from_station: str = r"(\S+구)"
    unit_from_lot: str = r"[가-힣]+구\s+(\S+동\d*가?)"
    valid_district: str = r"^[가-힣]{1,4}구$"
    area_number: str = r"([\d.]+)"


PATTERNS = RegionPatterns()


@dataclass(frozen=True)
class ScorecardRule:
    """Annual safety scorecard parameters."""

    base_year: int = 2022
    last_year: int = 2024
    flat_band: float = 3.0
    cuts: tuple[float, ...] = (75.0, 63.0, 50.0, 38.0)


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings for the static grade classifier."""

    num_trees: int = 100
    seed: int = 42
    max_depth: int = 30
    feature_subset: str = "sqrt"
    test_fraction: float = 0.2
    min_rows_for_test: int = 5
    extra: dict = field(default_factory=dict)
