"""Join severe observations into storms.

Observations belong together if they are close in place and time, or linked by a
chain of such pairs. Time is cut into slots and the globe into cells so small that all
observations of one cell and slot belong together. Only these blocks are linked, never
the observations in them. Whether two neighbouring blocks belong together is first
asked of the boxes around their stations: if even the farthest corners are near enough
they do, and if the closest are too far they don't. The few left open are asked again
with boxes around smaller parts, and at last around single stations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import round2
from stationflow.operators.components import connected_components
from stationflow.operators.neighbours import AXES, EARTH_RADIUS_KM, on_globe
from stationflow.sinks.workspace import shared_root

SEVERE_CONDITION = "Thunderstorm"
SEVERE_WIND = 15.0
#: Parts of a cell's width in the second comparison.
PARTS = 8


def severe_observations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """``id``, ``dt``, ``wind``, ``lat`` and ``lon`` of each severe observation, one (id, dt) with all its rows.

    Severe is a thunderstorm as first condition, or wind from 15 m/s on. ``wind`` is the highest
    rounded speed, or null. Observations without id or time, and stations that are not
    registered or not on the globe, are left out.
    """
    speed = F.col("wind.speed")
    speed = round2(F.when(~F.isnan(speed), speed))
    stormy = F.get("weather", F.lit(0))["main"] == SEVERE_CONDITION
    seen = observations.where(F.col("id").isNotNull() & F.col("dt").isNotNull()).groupBy("id", "dt")
    severe = seen.agg(F.max(speed).alias("wind"), F.max(F.coalesce(stormy, F.lit(False))).alias("stormy"))
    places = stations.where(on_globe(F.col("lat"), F.col("lon"))).select(F.col("station_id").alias("id"), "lat", "lon")
    return severe.where(F.col("stormy") | (F.col("wind") >= SEVERE_WIND)).drop("stormy").join(places, "id")


def _boxes(spots: DataFrame, whole: str, part: str) -> DataFrame:
    """Each part with the box around its places and its first and last time."""
    edges = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))]
    return spots.groupBy(F.col(whole).alias("whole"), F.col(part).alias("part")).agg(F.min("first").alias("first"), F.max("last").alias("last"), *edges)


def _apart(nearest: bool) -> Column:
    """The squared distance between the nearest or the farthest points of two boxes."""
    total = F.lit(0.0)
    for axis in AXES:
        ahead, behind = F.col(f"p.low_{axis}") - F.col(f"q.high_{axis}"), F.col(f"q.low_{axis}") - F.col(f"p.high_{axis}")
        step = F.greatest(ahead, behind, F.lit(0.0)) if nearest else F.least(ahead, behind)
        total = total + step * step
    return total


def _on_surface(width: float) -> Column:
    """Whether the surface of the globe, of radius 1, passes through a cell."""
    nearest = farthest = F.lit(0.0)
    for axis in AXES:
        low, high = F.col(axis) * width, (F.col(axis) + 1) * width
        nearest = nearest + F.pow(F.greatest(low, -high, F.lit(0.0)), F.lit(2.0))
        farthest = farthest + F.pow(F.greatest(-low, high), F.lit(2.0))
    return (nearest <= 1 + 1e-9) & (farthest >= 1 - 1e-9)


def _links(spots: DataFrame, reach: float, seconds: int, width: float) -> DataFrame:
    """Pairs ``(a, b)`` of blocks that hold observations of one storm."""
    blocks = spots.select("block").distinct()
    steps = F.array(*(F.lit(step) for step in range(-2, 3)))  # a cell is over half as wide as the reach
    around = blocks.select(F.col("block").alias("a"), "block.*").withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    for axis in AXES:
        around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    around = around.where(_on_surface(width)).select("a", F.struct("slot", *AXES).alias("b"))
    around = around.where((F.col("a.slot") < F.col("b.slot")) | (F.col("a") < F.col("b")))
    # every table here grows with the observations, so none is sent whole to all executors
    beside = around.join(blocks.withColumnRenamed("block", "b").hint("merge"), "b")
    open_pairs = beside.select("a", "b", F.col("a").alias("in_a"), F.col("b").alias("in_b"))
    found = []
    for whole, part in (("block", "block"), ("block", "piece"), ("piece", "place")):
        boxes = _boxes(spots, whole, part).hint("merge")
        met = open_pairs.join(boxes.alias("p"), F.col("in_a") == F.col("p.whole")).join(boxes.alias("q"), F.col("in_b") == F.col("q.whole"))
        possible = met.where((F.col("q.first") - F.col("p.last") <= seconds) & (_apart(nearest=True) <= reach * reach))
        judged = possible.select("a", "b", F.col("p.part").alias("in_a"), F.col("q.part").alias("in_b"), (_apart(nearest=False) <= reach * reach).alias("near"))
        judged = judged.checkpoint()
        linked = judged.where("near").select("a", "b").distinct()
        found.append(linked)
        open_pairs = judged.where("not near").drop("near").join(linked.hint("merge"), ["a", "b"], "left_anti")
    return reduce(DataFrame.unionByName, found)


def join_storms(severe: DataFrame, km: float = 500.0, hours: int = 6) -> DataFrame:
    """One row per storm among ``severe(id, dt, wind, lat, lon)``, whose ids and times are unique together.

    Two observations at most ``km`` and ``hours`` apart belong to one storm, and so do all that
    a chain of such pairs links. ``start_dt`` and ``start_id`` are those of the earliest
    observation (the smallest id of several), ``end_dt`` is the latest time; ``observations``,
    ``stations`` and ``max_wind`` describe the whole storm. No observations give no storms.
    """
    shared_root(severe.sparkSession)
    seconds = hours * 3600
    reach = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)  # straight through a globe of radius 1
    width = reach / math.sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = severe.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    cells = {name: [F.floor(F.col(axis) / size).alias(axis) for axis in AXES] for name, size in (("block", width), ("piece", width / PARTS))}
    slot = F.floor(F.col("dt") / seconds).alias("slot")
    # a station's observations in one slot belong together, so a busy station is a single row
    spots = placed.groupBy("id", *AXES, F.struct(slot, *cells["block"]).alias("block")).agg(
        F.min("dt").alias("first"), F.max("dt").alias("last"), F.count(F.lit(1)).alias("n"), F.max("wind").alias("wind")
    )
    spots = spots.withColumn("piece", F.struct("block", *cells["piece"])).withColumn("place", F.struct("block", *AXES)).checkpoint()
    roots = connected_components(_links(spots, reach, seconds, width)).select(F.col("node").alias("block"), "root")
    storms = spots.join(roots.hint("merge"), "block", "left").groupBy(F.coalesce("root", "block").alias("storm"))
    start = F.min(F.struct("first", "id"))
    return storms.agg(
        start["first"].alias("start_dt"),
        start["id"].alias("start_id"),
        F.max("last").alias("end_dt"),
        F.sum("n").alias("observations"),
        F.count_distinct("id").alias("stations"),
        F.max("wind").alias("max_wind"),
    ).drop("storm")
