"""Time parsing and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from civicgrid import rules

SENSOR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(c: Column | str, fmt: str = SENSOR_TIME_FORMAT) -> Column:
    """Strictly parse text as a zone-less timestamp; anything else gives null.

    ``try_to_timestamp`` decides validity (strict, no exceptions under ANSI);
    the value itself comes from ``to_timestamp_ntz`` so no session time zone
    ever shifts the wall-clock time.
    """
    c = _col(c)
    fmt_lit = F.lit(fmt)
    return F.when(F.try_to_timestamp(c, fmt_lit).isNotNull(), F.to_timestamp_ntz(c, fmt_lit))


_SENSOR_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_sensor_time(c: Column | str) -> Column:
    """Sensor time text, ``_`` or a space between date and time: ``2025-03-17_17:19:11``.

    The shape check makes the format strict (two-digit fields, nothing
    else); the cast then rejects impossible dates and times.  This gives the
    same result as parsing with the ``yyyy-MM-dd HH:mm:ss`` pattern at about
    half the cost.
    """
    text = F.replace(_col(c), F.lit("_"), F.lit(" "))
    return F.when(text.rlike(_SENSOR_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(_col(ts))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    ts = _col(ts)
    wd = weekday_monday0(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "weekday": wd,
        "is_weekend": F.when(wd >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


def season(month: Column | str) -> Column:
    m = _col(month)
    return (
        F.when(m.isin(3, 4, 5), F.lit(rules.SEASON_SPRING))
        .when(m.isin(6, 7, 8), F.lit(rules.SEASON_SUMMER))
        .when(m.isin(9, 10, 11), F.lit(rules.SEASON_AUTUMN))
        .otherwise(F.lit(rules.SEASON_WINTER))
    )


def stamp_year(stamp: Column | str) -> Column:
    """Characters 1-4 of a compact ``yyyyMMddHH`` stamp."""
    return F.substring(_col(stamp), 1, 4).try_cast("int")


def stamp_month(stamp: Column | str) -> Column:
    """Characters 5-6 of a compact stamp: its calendar month, even for hour 24."""
    return F.substring(_col(stamp), 5, 2).try_cast("int")


def stamp_to_time(stamp: Column | str) -> Column:
    """``yyyyMMddHH`` with hours 01-24 to a timestamp; hour 24 is midnight ending the day.

    Anything else (wrong length, non-digits, hour 00 or above 24, impossible
    date) gives null.
    """
    s = _col(stamp)
    hour = F.substring(s, 9, 2).try_cast("int")
    day = parse_local_time(F.substring(s, 1, 8), "yyyyMMdd")
    valid = s.rlike(r"^[0-9]{10}$") & hour.between(1, 24) & day.isNotNull()
    return F.when(valid, F.timestamp_add("HOUR", hour, day))
