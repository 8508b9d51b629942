"""Forecast temperatures from each station's own level and daily curve.

A station's temperature is its level plus a curve over the local day (one sine and
one cosine). The curve all stations share is fitted first, from how temperatures
move within stations. Each station then bends it as far as its readings support:
a station with few readings keeps the shared curve. Everything is computed from sums
over each station's readings, so no task holds a station's history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def observed(observations: DataFrame) -> DataFrame:
    """One reading per station and observation time: ``id``, ``dt``, ``temp`` (the mean of its rows)
    and ``s`` and ``c``, sine and cosine of the local time of day.

    Local time follows the reported time-zone offset, or the longitude where there is none.
    """
    temp = F.col("main.temp")
    rows = observations.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & temp.isNotNull() & ~F.isnan(temp))
    readings = rows.groupBy("id", "dt").agg(F.avg(temp).alias("temp"), F.max("timezone").alias("offset"), F.max("coord.lon").alias("lon"))
    by_sun = F.when(F.abs("lon") <= 180, F.col("lon") * 240)
    angle = 2 * math.pi * F.pmod(F.col("dt") + F.coalesce(F.col("offset").cast("double"), by_sun, F.lit(0.0)), F.lit(float(DAY_SECONDS))) / DAY_SECONDS
    return readings.select("id", "dt", "temp", F.sin(angle).alias("s"), F.cos(angle).alias("c"))


def _slopes(ss: Column, cc: Column, sc: Column, st: Column, ct: Column, extra: float) -> tuple[Column, Column]:
    """The least-squares weights of sine and cosine from their summed products; ``extra`` pulls them towards 0."""
    ss, cc = ss + extra, cc + extra
    size = ss * cc - sc * sc
    return (cc * st - sc * ct) / size, (ss * ct - sc * st) / size


def station_curves(readings: DataFrame, steadiness: float = 20.0) -> tuple[DataFrame, tuple[float, float, float]]:
    """``id``, ``level``, ``by_s`` and ``by_c`` for each station, and the same three for a station never seen.

    ``steadiness`` is the number of readings, spread over the day, at which a station's own
    curve weighs about as much as the shared one.
    """
    n = F.col("n")
    pairs = {"ss": ("s", "s"), "cc": ("c", "c"), "sc": ("s", "c"), "st": ("s", "temp"), "ct": ("c", "temp")}
    sums = readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.avg(x).alias(x) for x in ("s", "c", "temp")),
        *(F.sum(F.col(a) * F.col(b)).alias(name) for name, (a, b) in pairs.items()),
    )
    # products around the station's own means
    inner = sums.withColumns({name: F.col(name) - n * F.col(a) * F.col(b) for name, (a, b) in pairs.items()})
    shared_s, shared_c = _slopes(*(F.sum(name) for name in pairs), 1e-9)
    by_s, by_c = (x or 0.0 for x in inner.agg(shared_s, shared_c).first())
    own_s, own_c = _slopes(
        F.col("ss"),
        F.col("cc"),
        F.col("sc"),
        F.col("st") - by_s * F.col("ss") - by_c * F.col("sc"),
        F.col("ct") - by_s * F.col("sc") - by_c * F.col("cc"),
        steadiness / 2,
    )
    curves = inner.select("id", "n", "s", "c", "temp", (own_s + by_s).alias("by_s"), (own_c + by_c).alias("by_c")).select(
        "id", "by_s", "by_c", (F.col("temp") - F.col("by_s") * F.col("s") - F.col("by_c") * F.col("c")).alias("level")
    )
    return curves, (curves.agg(F.avg("level")).first()[0] or 0.0, by_s, by_c)


def forecast_temperatures(observations: DataFrame, start: int) -> DataFrame:
    """``id``, ``dt``, ``actual_temp`` and ``forecast`` for every reading from ``start`` (epoch seconds) on.

    Only readings before ``start`` are learnt from. A station without any gets the shared
    curve at the stations' average level; without any reading at all the forecast is 0.
    """
    readings = observed(observations)
    curves, unseen = station_curves(readings.where(F.col("dt") < start))
    level, by_s, by_c = (F.coalesce(F.col(name), F.lit(float(x))) for name, x in zip(("level", "by_s", "by_c"), unseen, strict=True))
    later = readings.where(F.col("dt") >= start).join(curves, "id", "left")
    return later.select("id", "dt", F.col("temp").alias("actual_temp"), (level + by_s * F.col("s") + by_c * F.col("c")).alias("forecast"))
