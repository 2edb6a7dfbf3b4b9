"""Score formulas as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

from civicgrid import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def heat_index(t: Column | str, rh: Column | str,
               coefficients: dict[tuple[int, int], float] = rules.HEAT_INDEX_COEFFICIENTS,
               threshold: float = rules.HEAT_INDEX_THRESHOLD) -> Column:
    """Temperature below the threshold, otherwise the polynomial in T and RH.

    Null temperature gives null; null humidity gives null only on the
    polynomial branch.
    """
    t, rh = _col(t), _col(rh)
    terms = [F.lit(coef) * _power(t, i) * _power(rh, j) for (i, j), coef in coefficients.items()]
    poly = reduce(lambda a, b: a + b, terms)
    return F.when(t < threshold, t).when(t >= threshold, poly)


def _power(c: Column, n: int) -> Column:
    if n == 0:
        return F.lit(1.0)
    return reduce(lambda a, b: a * b, [c] * n)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (null counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def risk_flags(heat: Column | str, temp: Column | str, humidity: Column | str,
               noise: Column | str) -> dict[str, Column]:
    heat, temp, humidity, noise = map(_col, (heat, temp, humidity, noise))
    return {
        "high_temp": flag(heat > rules.FLAG_HEAT_INDEX_ABOVE),
        "low_temp": flag(temp < rules.FLAG_COLD_BELOW),
        "humidity_risk": flag((humidity < rules.FLAG_DRY_BELOW) | (humidity > rules.FLAG_HUMID_ABOVE)),
        "noise_risk": flag(noise > rules.FLAG_NOISE_ABOVE),
    }


def seasonal_ceiling(month: Column | str) -> Column:
    m = _col(month)
    return (
        F.when(m.isin(*rules.WINTER_MONTHS), F.lit(rules.CEILING_WINTER))
        .when(m.isin(*rules.SUMMER_MONTHS), F.lit(rules.CEILING_SUMMER))
        .otherwise(F.lit(rules.CEILING_OTHER))
    )


def tier_level(tier: rules.Tier) -> Column:
    """Highest true level of one factor (0 when none, or when the value is null)."""
    c = F.col(tier.column)
    levels = max(len(tier.above), len(tier.below))
    expr = F.lit(0)
    for level in range(1, levels + 1):
        conds = []
        if level <= len(tier.above) and tier.above[level - 1] is not None:
            conds.append(c > tier.above[level - 1])
        if level <= len(tier.below) and tier.below[level - 1] is not None:
            conds.append(c < tier.below[level - 1])
        cond = reduce(lambda a, b: a | b, conds)
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(level)).otherwise(expr)
    return expr


def exposure(tiers: tuple[rules.Tier, ...] = rules.EXPOSURE_TIERS) -> Column:
    """Sum of level x weight over the tiered factors."""
    terms = [tier_level(t) * F.lit(t.weight) for t in tiers]
    return reduce(lambda a, b: a + b, terms)


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi], keeping null (``greatest``/``least`` would not)."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    return F.bround(_col(c), scale)


def round_to_int(c: Column | str) -> Column:
    return F.bround(_col(c), 0).cast("int")


def nonzero_mean(values: list[Column]) -> Column:
    """Mean of the values that exist and are not 0, rounded half to even; 0 if none."""
    keep = [F.when(v != 0, v) for v in values]
    total = reduce(lambda a, b: a + b, [F.coalesce(k.cast("double"), F.lit(0.0)) for k in keep])
    count = reduce(lambda a, b: a + b, [F.when(k.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for k in keep])
    return F.when(count > 0, F.bround(total / count, 0)).otherwise(F.lit(0.0)).cast("int")
