"""Parsing of ISO extraction times and run stamps.

Times are UTC wall clock kept as TIMESTAMP_NTZ, so neither the session time
zone nor the cluster's clock can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T' or one space, time with an optional 1-6 digit
# fraction, and an optional trailing 'Z'.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
# Characters trimmed around the text: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def parse_iso_ntz(text: Column) -> Column:
    """ISO text -> TIMESTAMP_NTZ, or null when the text is not a valid time.

    Surrounding white space is ignored. Impossible dates such as 30 February
    give null rather than an error (``try_cast``), so a malformed row is kept
    with a null time instead of failing the job under ANSI mode.
    """
    s = F.btrim(text, F.lit(WHITE_SPACE))
    # One anchored match decides; the cast then reads the wall clock and
    # ignores the trailing 'Z'.
    return F.when(s.rlike(ISO_PATTERN), s.try_cast("timestamp_ntz"))


def run_hour(run_id: Column) -> Column:
    """Start hour of a run from its id ``YYYYMMDDTHH...`` (UTC), as TIMESTAMP_NTZ."""
    iso = F.regexp_replace(F.substring(run_id, 1, 11), r"^(\d{4})(\d{2})(\d{2})T(\d{2})$", "$1-$2-$3 $4:00:00")
    return F.when(F.length(iso) == 19, iso.try_cast("timestamp_ntz"))
