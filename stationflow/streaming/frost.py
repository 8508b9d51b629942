"""Frost warnings from a stream of observations.

A warning is an unbroken series of a station's observations at or below freezing.
An observation may arrive however late, and can then move, split or join warnings,
closed ones too. The state of a station is therefore its whole series, as two packed
arrays of times and temperatures: 16 bytes for each observation time. Repeated rows add
nothing to it. Stations are spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

WARNING = "id long, start_dt long, last_dt long, end_dt long, min_temp double, observations long, change string"


def merge(times: np.ndarray, temps: np.ndarray, new_times: np.ndarray, new_temps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both series as one, in order of time, with the lowest temperature of each time."""
    times, temps = np.concatenate([times, new_times]), np.concatenate([temps, new_temps])
    order = np.lexsort((temps, times))
    times, temps = times[order], temps[order]
    first = np.ones(len(times), bool)
    first[1:] = times[1:] != times[:-1]
    return times[first], temps[first]


def warnings(times: np.ndarray, temps: np.ndarray, limit: float) -> dict[int, tuple]:
    """The warnings of an ordered series by start: last time, end, lowest temperature and number."""
    turns = np.flatnonzero(np.diff(np.concatenate([[False], temps <= limit, [False]]).astype(np.int8)))
    return {
        int(times[a]): (int(times[b - 1]), int(times[b]) if b < len(times) else None, float(temps[a:b].min()), int(b - a))
        for a, b in zip(turns[::2], turns[1::2])
    }


def frost_warnings(observations: DataFrame, limit: float = 0.0) -> DataFrame:
    """Update-mode stream of what changed: each row is a warning as it now stands.

    ``change`` says whether it ``opened``, ``changed``, ``closed`` (``end_dt`` is the first
    observation above ``limit``) or was ``withdrawn``, because a late observation showed
    that no warning starts there. Observations without id, time or temperature are left out.
    """

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed = state.get if state.exists else (b"", b"")
        times, temps = np.frombuffer(packed[0], "<i8"), np.frombuffer(packed[1], "<f8")
        before = warnings(times, temps, limit)
        for frame in frames:
            times, temps = merge(times, temps, frame["dt"].to_numpy("<i8"), frame["temp"].to_numpy("<f8"))
        state.update((times.tobytes(), temps.tobytes()))
        now = warnings(times, temps, limit)
        rows = [(key[0], start, None, None, None, None, "withdrawn") for start in before.keys() - now.keys()]
        for start, warning in now.items():
            old = before.get(start)
            if warning != old:
                closed = warning[1] is not None and (old is None or old[1] is None)
                rows.append((key[0], start, *warning, "closed" if closed else "opened" if old is None else "changed"))
        columns = ["id", "start_dt", "last_dt", "end_dt", "min_temp", "observations", "change"]
        whole = dict.fromkeys(["id", "start_dt", "last_dt", "end_dt", "observations"], "Int64")
        yield pd.DataFrame(rows, columns=columns).astype({**whole, "min_temp": "float64", "change": "object"})

    temp = F.col("main.temp")
    usable = observations.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & temp.isNotNull() & ~F.isnan(temp))
    readings = usable.select("id", "dt", (temp + 0.0).alias("temp"))
    return readings.groupBy("id").applyInPandasWithState(
        update, WARNING, "times binary, temps binary", "update", GroupStateTimeout.NoTimeout
    )


def standing_warnings(changes: DataFrame) -> DataFrame:
    """The warnings that hold, from the latest change of each start."""
    return changes.where("change <> 'withdrawn'").drop("change")
