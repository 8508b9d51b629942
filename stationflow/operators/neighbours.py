"""Compare stations with their nearest neighbours on the globe.

Stations are points on a sphere in space, so neither the poles nor the 180th
meridian is a special case. Space is cut into cubic cells. A station looks for
neighbours in its own cell and the 26 around it, which hold everything within one
cell width; if enough are found that near, no others can be nearer. The few
stations that are still short of neighbours look again in cells twice as
wide, until the cells hold the whole globe.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import row_digest
from stationflow.sinks.workspace import shared_root

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
#: The search starts with cells that hold no more stations than this, or are about ten metres wide.
CROWD = 100
FINEST = 20


def half_chord_squared(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The haversine of the angle between two places, which grows with their distance."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    turn = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return F.least(turn, F.lit(1.0))


def on_globe(lat: Column, lon: Column) -> Column:
    """Whether a latitude and a longitude name a place; false for null and NaN."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def _cells(width: float) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"c{axis}") for axis in AXES]


def _nearest(seekers: DataFrame, targets: DataFrame, k: int, width: float) -> DataFrame:
    """For each row of ``seekers`` with neighbours within its 27 cells: their number (up to ``k``),
    the farthest one's half chord squared (``reach``) and their mean ``value``."""
    beside = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    around = seekers.select("id", "day", "lat", "lon", *_cells(width))
    for axis in AXES:
        around = around.withColumn("step", F.explode(beside)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("step")).drop("step")
    others = targets.select(F.col("id").alias("other"), "day", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "value", *_cells(width))
    met = around.join(others, ["day", *(f"c{axis}" for axis in AXES)]).where(F.col("id") != F.col("other"))
    ranked = met.withColumn("reach", half_chord_squared(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))).withColumn(
        "place", F.row_number().over(Window.partitionBy("day", "id").orderBy("reach", "other"))
    )
    nearest = ranked.where(F.col("place") <= k).groupBy("id", "day")
    return nearest.agg(F.count(F.lit(1)).cast("int").alias("neighbours"), F.max("reach").alias("reach"), F.avg("value").alias("neighbour_value"))


def compare_with_neighbours(reports: DataFrame, k: int = 5) -> DataFrame:
    """``reports(id, day, lat, lon, value)`` with ``neighbours``, ``farthest_km`` and ``neighbour_value``.

    Each (id, day) is compared with the ``k`` nearest other ids that reported on that day;
    equal distances go to the smaller id. ``neighbours`` is their number, less than ``k`` only
    if no more exist, ``farthest_km`` the great-circle distance to the farthest and
    ``neighbour_value`` the mean of their values; the last two are null without neighbours.
    Ids and days must be unique together, places on the globe (see :func:`on_globe`).
    """
    shared_root(reports.sparkSession)
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = reports.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}).checkpoint()
    # of many stations in one place, only the first can be among anyone's nearest
    here = Window.partitionBy("day", "lat", "lon").orderBy("id")
    targets = placed.withColumn("place", F.row_number().over(here)).where(F.col("place") <= k + 1).drop("place").checkpoint()
    most, left = placed.groupBy("day").count().agg(F.max("count"), F.sum("count")).first()
    # cells as wide as a circle that holds k others if stations are spread evenly, and smaller where they crowd
    halvings = math.ceil(math.log2((most or 1) / (k + 1) + 1) / 2)
    while left and halvings < FINEST and targets.groupBy("day", *_cells(2 / 2**halvings)).count().agg(F.max("count")).first()[0] > CROWD:
        halvings += 1
    found, seekers = [], placed
    while left and halvings >= 0:
        width = 2 / 2**halvings  # two is the width of the globe
        near = _nearest(seekers, targets, k, width)
        if halvings:
            near = near.where((F.col("neighbours") == k) & (2 * F.sqrt("reach") <= width * (1 - 1e-9)))
        near = near.checkpoint()
        left -= near.count()
        seekers = seekers.join(near, ["id", "day"], "left_anti")
        found.append(near)
        halvings -= 1
    if not found:
        found = [_nearest(placed, targets, k, 2)]
    compared = reports.join(reduce(DataFrame.unionByName, found), ["id", "day"], "left")
    return compared.select(
        *reports.columns,
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        (2 * EARTH_RADIUS_KM * F.asin(F.sqrt("reach"))).alias("farthest_km"),
        "neighbour_value",
    )


def station_days(observations: DataFrame, stations: DataFrame, time: Column) -> DataFrame:
    """The mean temperature of each station and day with the station's registered place:
    ``id``, ``day``, ``lat``, ``lon``, ``value``.

    Exact repeated observations count once. Left out are observations without an id, a
    temperature or a ``time``, and stations that are not registered or not on the globe.
    """
    temp = F.col("main.temp")
    once = (
        observations.where(F.col("id").isNotNull() & temp.isNotNull() & ~F.isnan(temp))
        .select("id", F.to_date(time).alias("day"), temp.alias("temp"), row_digest(*observations.columns).alias("row"))
        .where(F.col("day").isNotNull())
        .dropDuplicates(["id", "day", "row"])
    )
    places = stations.where(on_globe(F.col("lat"), F.col("lon"))).select(F.col("station_id").alias("id"), "lat", "lon")
    return once.groupBy("id", "day").agg(F.avg("temp").alias("value")).join(places, "id").select("id", "day", "lat", "lon", "value")
