"""Column -> Column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation and are shared by batch and streaming."""

from stationflow.functions.digest import row_digest
from stationflow.functions.measures import (
    RAIN_CONDITIONS,
    WIND_THRESHOLDS,
    heat_index,
    is_raining,
    reading_date,
    wind_category,
)
from stationflow.functions.rounding import exact_mean_2dp, hundredths, round2
from stationflow.functions.timeparse import ISO_PATTERN, parse_iso_ntz, run_hour

__all__ = [
    "ISO_PATTERN",
    "RAIN_CONDITIONS",
    "WIND_THRESHOLDS",
    "exact_mean_2dp",
    "heat_index",
    "hundredths",
    "is_raining",
    "parse_iso_ntz",
    "reading_date",
    "round2",
    "row_digest",
    "run_hour",
    "wind_category",
]
