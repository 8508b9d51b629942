"""Derived reading measures: discomfort index, rain flag, wind class, day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.rounding import round2

# Primary conditions that count as rain (exact, case-sensitive text).
RAIN_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")

# Wind classes by rounded speed in m/s: below 5 calm, below 15 moderate; any
# other speed, including null and NaN, falls to the last class.
WIND_THRESHOLDS = ((5.0, "calm"), (15.0, "moderate"))
WIND_FALLBACK = "strong"


def heat_index(temp_c: Column, humidity: Column) -> Column:
    """Thom's discomfort index T - 0.55 (1 - RH/100) (T - 14.5), rounded to 2 places.

    The stored name is ``heat_index``. T should already be rounded; the
    arithmetic is in doubles in exactly this order.
    """
    t = temp_c.cast("double")
    rh = humidity.cast("double")
    return round2(t - F.lit(0.55) * (F.lit(1.0) - rh / F.lit(100.0)) * (t - F.lit(14.5)))


def is_raining(weather_main: Column, conditions: tuple[str, ...] = RAIN_CONDITIONS) -> Column:
    """True when the primary condition is one of ``conditions``; null stays null."""
    return weather_main.isin(*conditions)


def wind_category(
    wind_speed: Column,
    thresholds: tuple[tuple[float, str], ...] = WIND_THRESHOLDS,
    fallback: str = WIND_FALLBACK,
    null_label: str | None = None,
) -> Column:
    """Class of a (rounded) wind speed. A null speed gets ``null_label`` if given,
    else the fallback class, as the stored table does."""
    expr = None
    for limit, label in thresholds:
        cond = wind_speed < F.lit(limit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    out = expr.otherwise(F.lit(fallback))
    if null_label is not None:
        out = F.when(wind_speed.isNull(), F.lit(null_label)).otherwise(out)
    return out


def reading_date(extracted_at: Column) -> Column:
    """Calendar day of a wall-clock UTC time (TIMESTAMP_NTZ -> DATE)."""
    return F.to_date(extracted_at)
