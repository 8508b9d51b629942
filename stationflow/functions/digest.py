"""Row digests: compare or de-duplicate wide rows by a fixed-size value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*cols: Column | str) -> Column:
    """SHA-256 of the columns' JSON form (64 hex characters).

    Equal rows give equal digests; different rows collide only with
    negligible probability. Shuffling a digest instead of wide nested rows
    keeps equality tests cheap.
    """
    return F.sha2(F.to_json(F.struct(*cols)), 256)
