"""Keyed fetch of current conditions: one request per key, in parallel tasks.

Requests run inside ``mapInPandas``, so they spread over the executors and a
failed key is recorded as a row (status and error class) instead of failing
the job. Each reply is stamped with its own UTC time from an injectable
clock. Fetching is a side effect: every action on the result would send the
requests again, so callers materialise it once (``checkpoint``) and read
that afterwards.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.schemas import FETCH_LOG

#: Tasks that send requests, one request at a time each.
PARALLEL_REQUESTS = 32

FETCH_COLUMNS = [f.name for f in FETCH_LOG.fields]

# Code here runs in Python workers; ship it with the task so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Reply:
    status: int | None
    body: str | None
    error: str | None


class HttpTransport:
    """GET ``base_url?q=<key>&appid=<api_key>&units=<units>`` with a timeout.

    Errors keep only their class (``HTTPError 404``, ``Timeout``,
    ``URLError``, ``ConnectionResetError``): the URL carries the key and is
    never recorded. A connection that drops, a reply cut off or one that is not
    UTF-8 fails that request alone.
    """

    def __init__(self, base_url: str, api_key: str, units: str = "metric", timeout: float = 10.0):
        self.base_url = base_url
        self.api_key = api_key
        self.units = units
        self.timeout = timeout

    def __call__(self, key: str) -> Reply:
        url = f"{self.base_url}?{urlencode({'q': key, 'appid': self.api_key, 'units': self.units})}"
        try:
            with urlopen(url, timeout=self.timeout) as resp:
                return Reply(resp.status, resp.read().decode("utf-8"), None)
        except HTTPError as err:
            try:
                body = err.read().decode("utf-8", errors="replace") or None
            except (OSError, HTTPException):
                body = None
            return Reply(err.code, body, f"HTTPError {err.code}")
        except (OSError, HTTPException, UnicodeDecodeError) as err:
            timed_out = isinstance(err, TimeoutError) or isinstance(getattr(err, "reason", None), TimeoutError)
            return Reply(None, None, "Timeout" if timed_out else type(err).__name__)


def utc_now_iso() -> str:
    """UTC wall clock as ISO text, microseconds, the fraction left out when zero."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()


def run_stamp(at: dt.datetime, worker: int = 0) -> str:
    """Run id: the run's start hour and worker, e.g. ``20260301T050000Z-w000``."""
    return f"{at:%Y%m%dT%H}0000Z-w{worker:03d}"


def fetch_by_key(
    keys: DataFrame,
    transport: Callable[[str], Reply],
    run_id: str,
    clock: Callable[[], str] = utc_now_iso,
    parallelism: int = PARALLEL_REQUESTS,
) -> DataFrame:
    """One request per distinct ``request_key``; rows shaped like the request log.

    ``parallelism`` sets the number of tasks, which bounds the requests in
    flight at once.
    """
    wanted = keys.select("request_key").filter(F.col("request_key").isNotNull()).distinct().repartition(parallelism)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch["request_key"]:
                reply = transport(key)
                rows.append((run_id, key, reply.status, reply.error, reply.body, clock()))
            out = pd.DataFrame(rows, columns=FETCH_COLUMNS)
            out["status"] = out["status"].astype("Int32")
            yield out

    return wanted.mapInPandas(fetch, FETCH_LOG)
